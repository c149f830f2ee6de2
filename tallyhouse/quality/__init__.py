"""Data quality checks: input defects, cleaning metrics and the impact of cleaning on the reports."""
