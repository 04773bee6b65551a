"""Raw-table readers, CSV scans, sinks and the shared job workspace."""
