"""Queries for user searches, saved selections and drawn areas."""
