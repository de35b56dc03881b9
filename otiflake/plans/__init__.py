"""Composed jobs: one entry point per analysis, plus the persisted daily load."""
