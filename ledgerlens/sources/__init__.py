"""Readers for the bank's tables and files, and restart-safe output writers."""
