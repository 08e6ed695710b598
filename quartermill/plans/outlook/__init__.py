"""Trends, forecasts and their evaluation."""
