"""Numeric helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    """Share of ``part`` in ``total`` as a percentage with two decimals.

    The ratio is scaled by 10,000 and rounded half to even with ``rint`` before
    dividing by 100, which is how a NumPy ``round(x, 4) * 100`` behaves. A zero
    or NULL total gives NULL.
    """
    return F.rint(F.try_divide(part.cast("double"), total.cast("double")) * 10000.0) / 100.0
