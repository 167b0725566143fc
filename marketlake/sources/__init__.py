"""Data sources and sinks: declared schemas, landing files, the lake and the warehouse."""
