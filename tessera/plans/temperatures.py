"""Analyses of temperature series: one row per series with its readings in
degrees Celsius as ARRAY<INT>.

Each analysis keeps ``series_id`` and ``celsius`` and adds one column
computed element by element inside the JVM, so no series leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tessera.functions.arrays import (
    contains_value,
    elements_above,
    exact_sum,
    integer_mean,
    integer_mean_fahrenheit,
    to_fahrenheit,
)
from tessera.plans.tables import load

TABLE = "temperature_series"


def _with(series: DataFrame, value: Column, name: str) -> DataFrame:
    return series.select("series_id", "celsius", value.alias(name))


def fahrenheit(series: DataFrame, offset: int = 32) -> DataFrame:
    """Each reading converted with ``(t * 9) div 5 + offset``."""
    return _with(series, to_fahrenheit("celsius", offset), "Fahrenheit")


def high(series: DataFrame, threshold: int = 38) -> DataFrame:
    """Readings strictly above ``threshold``."""
    return _with(series, elements_above("celsius", threshold), "High")


def has_value(series: DataFrame, value: int = 38) -> DataFrame:
    """Whether some reading equals ``value`` (three-valued)."""
    return _with(series, contains_value("celsius", value), "threshold")


def total(series: DataFrame) -> DataFrame:
    """Exact sum of the readings."""
    return _with(series, exact_sum("celsius"), "Sum")


def mean(series: DataFrame) -> DataFrame:
    """Integer mean of the readings."""
    return _with(series, integer_mean("celsius"), "avgCelsius")


def mean_fahrenheit(series: DataFrame, offset: int = 32) -> DataFrame:
    """Integer mean converted to Fahrenheit."""
    return _with(series, integer_mean_fahrenheit("celsius", offset), "avgFhanrenheit")


# ---------------------------------------------------------------- named queries

def temps_fahrenheit(spark: SparkSession, folder: str) -> DataFrame:
    """Fahrenheit with the offset 31 that this report has always added."""
    return fahrenheit(load(spark, folder, TABLE), offset=31)


def temps_high(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' readings above 38 degrees."""
    return high(load(spark, folder, TABLE))


def temps_has_value(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each series has a reading of exactly 38 degrees."""
    return has_value(load(spark, folder, TABLE))


def temps_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sum of each series' readings."""
    return total(load(spark, folder, TABLE))


def temps_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Integer mean of each series' readings."""
    return mean(load(spark, folder, TABLE))


def temps_mean_fahrenheit(spark: SparkSession, folder: str) -> DataFrame:
    """Integer mean of each series in Fahrenheit (offset 32)."""
    return mean_fahrenheit(load(spark, folder, TABLE))
