"""Robust weights that limit the influence of outliers without dropping them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp


def robust_weight(residual: Column, scale: float) -> Column:
    """Return a weight near 1 for residuals up to ``scale / 2``, about 1/3 at ``scale`` and near 0 at ``2 * scale``."""
    return exp(-F.pow(residual / scale, 4))
