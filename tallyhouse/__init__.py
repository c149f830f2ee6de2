"""Cleaning, reporting and customer analytics for dirty retail sales data, on Apache Spark."""
