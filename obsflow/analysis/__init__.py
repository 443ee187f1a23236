"""Analyses of stored readings, implemented as DataFrame transformations."""
