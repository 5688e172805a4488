"""Read-only reports: data quality audits and dashboard metrics."""
