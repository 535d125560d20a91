"""Analyses of candy counts: one row per counted bag with state, color and
the number of candies.

``Total`` counts the bags of a group that have a recorded count; it does not
add the counts. Pass another aggregate to :func:`per_state_color` for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import count_present, frequency, summary
from tessera.operators.ranking import top_k
from tessera.plans.tables import load
from tessera.sources.catalog import publish_view
from tessera.sources.readers import inferred_schema, read_csv, read_table

TABLE = "candy_counts"

# The colors that candies come in.
COLORS = ("Red", "Blue", "Green", "Yellow", "Orange", "Brown")


def per_state_color(candy: DataFrame, total: Column | None = None) -> DataFrame:
    """Per (State, Color) group, ``Total`` (by default the bags with a count),
    largest first. NULL is a group value like any other."""
    if total is None:
        grouped = count_present(candy, ["State", "Color"], "Count", "Total")
    else:
        grouped = candy.groupBy("State", "Color").agg(total.alias("Total"))
    return grouped.orderBy(F.desc("Total"), F.asc_nulls_first("State"), F.asc_nulls_first("Color"))


def group_count(candy: DataFrame) -> DataFrame:
    """One row: the number of distinct (State, Color) pairs, NULL included."""
    return candy.select("State", "Color").distinct().agg(F.count(F.lit(1)).alias("count"))


def top_groups(candy: DataFrame, states: tuple[str, ...], k: int = 10) -> DataFrame:
    """The ``k`` (State, Color) groups with most bags with a count, among
    rows whose state is exactly one of ``states``."""
    rows = candy.where(F.col("State").isin(list(states)))
    totals = count_present(rows, ["State", "Color"], "Count", "Total")
    return top_k(totals, k, F.desc("Total"), F.asc("State"), F.asc_nulls_first("Color"))


def mean_count(candy: DataFrame) -> DataFrame:
    """One row: the mean of the recorded counts."""
    return candy.agg(F.avg("Count").alias("avg_count"))


def rows_by_state(candy: DataFrame) -> DataFrame:
    """Rows per state, largest first."""
    return frequency(candy, "State").orderBy(F.desc("count"), F.asc_nulls_first("State"))


def count_summary(candy: DataFrame) -> DataFrame:
    """One row: sum, largest, smallest and mean count, and bags with a count."""
    return summary(
        candy,
        sum_count=F.sum("Count"),
        max_count=F.max("Count"),
        min_count=F.min("Count"),
        avg_count=F.avg("Count"),
        bags=F.count("Count"),
    )


def state_color_table(candy: DataFrame, colors: tuple[str, ...] = COLORS) -> DataFrame:
    """One row per state (NULL is one) with its bags that have a count: a column
    for each of ``colors``, compared exactly, and ``Other`` for all other
    values, NULL included. A cell without bags is 0."""
    known = F.coalesce(F.col("Color").isin(*colors), F.lit(False))
    columns = {color: F.coalesce(F.col("Color") == color, F.lit(False)) for color in colors} | {"Other": ~known}
    counted = F.col("Count").isNotNull()
    return candy.groupBy("State").agg(*[F.count_if(test & counted).alias(name) for name, test in columns.items()])


def csv_schema_report(spark: SparkSession, csv_path: str, view: str) -> DataFrame:
    """Read candy-count CSV with a header and types inferred over all rows,
    register it as a session view, and report the schema inference found."""
    candy = read_csv(spark, csv_path, infer=True)
    publish_view(candy, view)
    return inferred_schema(spark, read_table(spark, view))


# ---------------------------------------------------------------- named queries

def candy_state_color(spark: SparkSession, folder: str) -> DataFrame:
    """Bags with a count per (State, Color), largest first."""
    return per_state_color(load(spark, folder, TABLE))


def candy_group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct (State, Color) pairs, NULL included."""
    return group_count(load(spark, folder, TABLE))


def candy_one_state(spark: SparkSession, folder: str) -> DataFrame:
    """The ten colors of California with most bags with a count."""
    return top_groups(load(spark, folder, TABLE), ("CA",))


def candy_some_states(spark: SparkSession, folder: str) -> DataFrame:
    """The ten (State, Color) groups of CA, NV and CO with most bags with a count."""
    return top_groups(load(spark, folder, TABLE), ("CA", "NV", "CO"))


def candy_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean candy count per bag."""
    return mean_count(load(spark, folder, TABLE))


def candy_rows_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per state, largest first."""
    return rows_by_state(load(spark, folder, TABLE))


def candy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sum, largest, smallest and mean count, and bags with a count."""
    return count_summary(load(spark, folder, TABLE))


def candy_state_color_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per state with its bags by color."""
    return state_color_table(load(spark, folder, TABLE))
