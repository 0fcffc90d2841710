"""Headline reports aggregated across all sites."""
