"""Yearly time series of emissions and allocation."""
