"""Structured Streaming front ends of the warehouse loads."""
