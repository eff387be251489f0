"""Age bands of the user reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_group(age: Column) -> Column:
    """'18-24', '25-35', '36-50' (closed ranges), '+50' above 50.

    Under-18 and unknown ages give NULL, which the reports keep as a band of
    its own.
    """
    return (
        F.when(age.between(18, 24), F.lit("18-24"))
        .when(age.between(25, 35), F.lit("25-35"))
        .when(age.between(36, 50), F.lit("36-50"))
        .when(age > 50, F.lit("+50"))
    )


def age_group_or_over_50(age: Column) -> Column:
    """The same three closed bands, with every other age (NULL too) as '+50'."""
    return (
        F.when(age.between(18, 24), F.lit("18-24"))
        .when(age.between(25, 35), F.lit("25-35"))
        .when(age.between(36, 50), F.lit("36-50"))
        .otherwise(F.lit("+50"))
    )
