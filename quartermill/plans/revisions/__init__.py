"""Revision tracking for figures updated by later reports or releases."""
