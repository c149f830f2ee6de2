"""Column expressions for cleaning text, dates, amounts and statuses, using only built-in Spark functions."""
