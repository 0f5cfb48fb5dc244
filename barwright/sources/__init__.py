"""Data sources and sinks: landed files, the live provider and an external database."""
