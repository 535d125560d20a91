"""Exact round trips: what is read back, turned back into the prepared types,
equals the prepared rows as a multiset (checked both ways inside Spark)."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.plans import fire_calls

# White space the CSV writer trims from both ends of a string by default.
_EDGE_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _same_multiset(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _prepared(spark, folder):
    return fire_calls.prepare(spark.read.parquet(f"{folder}/fire_calls.parquet"))


def test_json_round_trip_is_exact(spark, odd):
    prepared = _prepared(spark, odd)
    back = fire_calls.fire_calls_json_roundtrip(spark, odd)
    restored = back.select(
        *[
            F.to_timestamp(F.col(f.name)).alias(f.name) if f.name in ("IncidentDate", "OnWatchDate", "AvailableDtTS")
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in prepared.schema.fields
        ]
    )
    _same_multiset(restored, prepared)


def test_csv_round_trip_is_exact_up_to_trimming(spark, odd):
    prepared = _prepared(spark, odd)
    back = fire_calls.fire_calls_csv_roundtrip(spark, odd)
    restored = back.select(
        *[
            F.to_timestamp(F.col(f"_c{i}")).alias(f.name) if f.name in ("IncidentDate", "OnWatchDate", "AvailableDtTS")
            else F.col(f"_c{i}").cast(f.dataType).alias(f.name)
            for i, f in enumerate(prepared.schema.fields)
        ]
    )
    trimmed = prepared.select(
        *[
            F.nullif(F.regexp_replace(f.name, _EDGE_SPACE, ""), F.lit("")).alias(f.name)
            if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in prepared.schema.fields
        ]
    )
    _same_multiset(restored, trimmed)


def test_avro_round_trip_is_exact(spark, odd):
    prepared = _prepared(spark, odd)
    back = fire_calls.fire_calls_avro_roundtrip(spark, odd)
    assert back.schema == prepared.schema
    _same_multiset(back, prepared)


def test_round_trips_keeping_the_schema_are_lossless(spark, odd, scratch):
    prepared = _prepared(spark, odd)
    for round_trip in (fire_calls.json_roundtrip, fire_calls.csv_roundtrip):
        back = round_trip(spark, prepared, f"{scratch}/{round_trip.__name__}", keep_schema=True)
        assert back.schema.simpleString() == prepared.schema.simpleString()
        _same_multiset(back, prepared)
