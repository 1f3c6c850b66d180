"""Routine database operations, implemented as DataFrame transformations."""
