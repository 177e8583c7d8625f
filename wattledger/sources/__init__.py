"""Data sources and sinks: catalog tables, message logs and exported snapshots."""
