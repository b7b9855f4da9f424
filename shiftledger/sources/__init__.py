"""Data sources and sinks: table schemas, files, databases and the warehouse."""
