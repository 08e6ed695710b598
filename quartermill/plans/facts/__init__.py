"""The ten fact tables built from a release's workbooks."""
