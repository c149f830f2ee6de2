"""Detect benchmark contamination in a training corpus with a positional inverted index, using only Spark SQL functions."""
