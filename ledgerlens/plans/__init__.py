"""Batch reports and jobs. Each takes a SparkSession and a table source."""
