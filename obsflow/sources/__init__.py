"""Data sources and sinks: the weather API, folders and tables."""
