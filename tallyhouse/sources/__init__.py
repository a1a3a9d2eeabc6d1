"""Data sources and sinks: table definitions, extract directories, delimited files and the warehouse."""
