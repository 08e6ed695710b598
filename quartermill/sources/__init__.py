"""Readers for the input tables and for folders of XLSX, GeoJSON and CSV files."""
