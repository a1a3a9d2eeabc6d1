"""Data quality: row-level validation, table checks, constraints, profiling and reconciliation between layers."""
