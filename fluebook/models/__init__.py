"""Spark MLlib models trained across all sites. Each job saves its model alongside its evaluation metrics."""
