"""Analyses of operators of record (account holders) and their sites."""
