"""Email address validation and domain extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring_index, when


def is_valid_email(email: Column) -> Column:
    """Check whether the address contains an at sign and a dot, in any order; never null. Intentionally lenient."""
    return coalesce(email.contains("@") & email.contains("."), lit(False))


def email_domain(email: Column) -> Column:
    """Return the text after the last at sign, or null if there is none."""
    return when(
        email.contains("@") & ~email.endswith("@"), substring_index(email, "@", -1)
    )
