"""File ingestion jobs. Invalid files are quarantined with a reason instead of failing the job.

An input directory may also point to the matching upload table; see `quartermill.sources.folders`.
"""
