"""Read-only data quality checks, audits and profiling for the warehouse."""
