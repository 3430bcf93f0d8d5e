"""Transaction monitoring for a retail bank: ingestion, reporting and fraud detection on Spark."""
