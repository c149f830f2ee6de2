"""Batch processing of the customer and order change feeds, and restatement of historical metrics."""
