"""Structured Streaming versions of the loads, KPIs and fraud rules."""
