"""Scoring and segmentation models trained on historical banking data."""
