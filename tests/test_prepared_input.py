"""The year analyses give the same rows on prepared calls, in memory or
stored partitioned by year, as on raw calls, and the stored form is pruned."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest

from tessera.plans import fire_calls
from tessera.sources import using_database
from tessera.storage import fresh_name
from tests.compare import assert_same_rows

ANALYSES = [
    fire_calls.years,
    fire_calls.types_in_year,
    fire_calls.by_month,
    fire_calls.by_week,
    fire_calls.top_neighborhoods,
    fire_calls.worst_response,
    fire_calls.slow_responses,
    fire_calls.response_stats,
    fire_calls.top_types,
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def forms(request, spark, sf001, odd):
    folder = {"sf0.01": sf001, "odd": odd}[request.param]
    raw = spark.read.parquet(f"{folder}/fire_calls.parquet")
    work = tempfile.mkdtemp(prefix="tessera-test-")
    with using_database(spark, fresh_name("prep"), location=f"{work}/wh"):
        stored = fire_calls.store_prepared(spark, raw, f"{work}/by_year", "prepared_by_year", by_year=True)
    return raw, fire_calls.prepare(raw), stored


@pytest.mark.parametrize("analysis", ANALYSES, ids=[a.__name__ for a in ANALYSES])
def test_same_rows_on_every_form(forms, analysis):
    raw, prepared, stored = forms
    expected = analysis(raw).collect()
    assert_same_rows(analysis(prepared).collect(), expected)
    assert_same_rows(analysis(stored).collect(), expected)


def test_stored_year_query_reads_one_year(forms):
    _, _, stored = forms
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        fire_calls.by_month(stored).explain(mode="formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(IncidentYear" in plan and "(IncidentYear" in plan and "= 2018)" in plan
    assert "GreaterThanOrEqual(IncidentDate" in plan and "LessThan(IncidentDate" in plan


def test_a_store_by_year_without_calls(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/fire_calls.parquet").limit(0).write.parquet(f"{scratch}/fire_calls.parquet")
    assert fire_calls.fire_by_month_stored(spark, scratch).collect() == []
    assert fire_calls.fire_calls_prepare_by_year(spark, scratch).collect() == []
