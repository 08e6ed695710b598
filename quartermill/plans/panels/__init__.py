"""Derived panels: period-over-period comparisons, rollups, gap filling and matrix balancing."""
