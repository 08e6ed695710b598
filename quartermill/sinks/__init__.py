"""Writers for dashboard CSV exports and for tables that support upserts."""
