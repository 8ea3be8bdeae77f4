"""DataFrame transformations for staging, metrics, reports and data quality checks."""
