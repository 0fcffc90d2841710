"""Estimates of metrics that are too expensive to compute exactly or are not available in the source data."""
