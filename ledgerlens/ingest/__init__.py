"""Validate incoming data against the declared schema and load the valid rows."""
