"""Values far from what is usual for their key, by exact medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.lookup import with_values_of_key
from streamlens.operators.scan import Running, running_aggregates


def medians(counts: DataFrame, key: str, value: str, count: str, name: str) -> DataFrame:
    """The exact median of every key, from distinct values with their counts: key, ``name``.

    It is the value at rank ceil(n / 2), so always one of them. Ranks come from a running sum over ranges of values, so
    that no task holds all values of a key.
    """
    ranked = running_aggregates(counts, [key], [value], [Running("__upto", "sum", count), Running("__all", "total", count)])
    return ranked.where(2 * F.col("__upto") >= F.col("__all")).groupBy(key).agg(F.min(value).alias(name))


def outliers(readings: DataFrame, factor: float = 6.0, key: str = "id", order: str = "seq", value: str = "temperature") -> DataFrame:
    """Readings farther from their key's median than ``factor`` times the median of all such distances.

    Adds ``median_<value>`` and ``mad``. Null, NaN and infinite values are left out. The medians are taken over distinct values
    with their counts, which tasks reduce before anything is shuffled.
    """
    finite = readings.where(F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf")))
    middle = f"median_{value}"

    def distance() -> Column:
        return F.abs(F.col(value) - F.col(middle))

    values = finite.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    centre = medians(values, key, value, "n", middle)
    distances = with_values_of_key(values, centre, [key], [value]).groupBy(key, distance().alias("distance")).agg(F.sum("n").alias("n"))
    usual = centre.join(medians(distances, key, "distance", "n", "mad"), key)
    return with_values_of_key(finite, usual, [key], [order]).where(distance() > F.lit(float(factor)) * F.col("mad"))
