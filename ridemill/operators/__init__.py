"""Reusable DataFrame transformations. They do not handle paths or publish tables."""
