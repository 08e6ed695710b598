"""Queries for the dashboard visuals, organised by page.

Visuals take a `quartermill.operators.selection.Selection`, which applies no filters by default.
Head counts are semi-additive: they can be summed across provinces and sectors, but not quarters.
"""
