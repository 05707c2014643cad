"""Read-only data quality checks on bars, deliveries and published reports."""
