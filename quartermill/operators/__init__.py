"""Reusable DataFrame transformations, parameterised by key and column names."""
