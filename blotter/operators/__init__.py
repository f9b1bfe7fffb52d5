"""Reusable DataFrame transformations, parameterised by keys, windows and sizes."""
