"""NUTS 2 statistical regions: geometries, statistics and site assignment."""
