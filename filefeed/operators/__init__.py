"""Reusable DataFrame transformations for file records."""
