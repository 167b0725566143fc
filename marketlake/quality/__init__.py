"""Data readiness checks, quality checks and audits."""
