"""Batch jobs that write data: load, build, validate, publish, refresh and export."""
