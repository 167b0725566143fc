"""Models that are trained on the marketplace tables and stored for scoring new rows."""
