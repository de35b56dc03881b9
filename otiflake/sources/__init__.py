"""Declared schemas, table readers and warehouse storage."""
