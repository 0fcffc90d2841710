"""Spatial proximity analyses of sites."""
