"""Operators on small rows built here, checked against brute-force answers."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tessera.operators import (
    frequency,
    hot_keys,
    is_small,
    labelled_pivot,
    lookup_join,
    lookup_outer_join,
    preview,
    salted_join,
    top_k,
    top_n_per_group,
)
from tests.compare import assert_same_rows

FACTS = [("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", 4), (" a", 5)]
LOOKUP = [("a", "A1"), ("a", "A2"), ("b", "B"), ("z", "Z"), (None, "N")]


@pytest.fixture
def facts(spark):
    return spark.createDataFrame(FACTS, "k STRING, v INT")


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(LOOKUP, "key STRING, name STRING")


def _brute(how):
    out = []
    matched_lookup = set()
    for f in FACTS:
        hits = [lk for lk in LOOKUP if f[0] is not None and f[0] == lk[0]]
        for lk in hits:
            matched_lookup.add(LOOKUP.index(lk))
            out.append(f + lk)
        if not hits and how in ("left", "full"):
            out.append(f + (None, None))
    if how in ("right", "full"):
        out += [(None, None) + lk for i, lk in enumerate(LOOKUP) if i not in matched_lookup]
    return out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_brute_force(facts, lookup, how):
    got = lookup_join(facts, lookup, "k", "key", how)
    assert_same_rows(got.collect(), _brute(how))


@pytest.mark.parametrize("how", ["right", "full"])
@pytest.mark.parametrize("max_rows", [100, 1])
def test_lookup_outer_join_matches_brute_force(facts, lookup, how, max_rows):
    got = lookup_outer_join(facts, lookup, "k", "key", how, max_lookup_rows=max_rows)
    assert got.columns == ["k", "v", "key", "name"]
    assert_same_rows(got.collect(), _brute(how))


def test_semi_and_anti_split_the_facts(facts, lookup):
    semi = lookup_join(facts, lookup, "k", "key", "semi").collect()
    anti = lookup_join(facts, lookup, "k", "key", "anti").collect()
    assert_same_rows(semi, [("a", 1), ("a", 1), ("b", 2)])
    assert_same_rows(anti, [(None, 3), ("c", 4), (" a", 5)])


def test_small_lookup_is_broadcast(facts, lookup):
    plan = lookup_join(facts, lookup, "k", "key", "left")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        plan.explain()
    text = out.getvalue()
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_top_n_per_group_keeps_ties(spark):
    df = spark.createDataFrame(
        [("x", "p", 9), ("x", "q", 9), ("x", "r", 5), ("x", "s", 4), ("x", "t", 1), ("y", "p", None), ("y", "q", 3)],
        "g STRING, d STRING, t BIGINT",
    )
    got = top_n_per_group(df, ["g"], [F.desc_nulls_last("t")], 3).collect()
    assert_same_rows(got, [("x", "p", 9, 1), ("x", "q", 9, 1), ("x", "r", 5, 2), ("x", "s", 4, 3),
                           ("y", "q", 3, 1), ("y", "p", None, 2)])


def test_top_k(spark):
    df = spark.createDataFrame([(i % 7,) for i in range(50)], "v INT")
    assert [r["v"] for r in top_k(df, 3, F.desc("v")).collect()] == [6, 6, 6]


def test_labelled_pivot_names_and_missing_cells(spark):
    df = spark.createDataFrame(
        [("d1", 1, 10), ("d1", 2, 20), ("d2", 1, 5), ("d3", 3, 7), (None, 1, 1)],
        "dest STRING, m INT, v INT",
    )
    got = labelled_pivot(df, ["dest"], "m", {1: "JAN", 2: "FEB"}, {"Max": F.max("v"), "N": F.count("v")})
    assert got.columns == ["dest", "JAN_Max", "JAN_N", "FEB_Max", "FEB_N"]
    rows = {r["dest"]: tuple(r)[1:] for r in got.collect()}
    assert rows == {"d1": (10, 1, 20, 1), "d2": (5, 1, None, None), "d3": (None, None, None, None), None: (1, 1, None, None)}


def test_frequency_counts_null_as_a_group(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "k STRING")
    assert_same_rows(frequency(df, "k").collect(), [("a", 2), (None, 1)])


def test_preview_shortens_strings_only(spark):
    df = spark.createDataFrame([("x" * 30, 12345678901234567890 % 1000)], "s STRING, n INT")
    row = preview(df, 5, 20).first()
    assert row["s"] == "x" * 17 + "..." and row["n"] == 12345678901234567890 % 1000


def _skewed(spark):
    # A third of the fact rows carry one key; NULL keys and unmatched keys too.
    rows = [("hot", i) for i in range(300)] + [(f"k{i % 40}", i) for i in range(560)] + [(None, i) for i in range(40)]
    rows += [("nowhere", 1)] * 5
    facts = spark.createDataFrame(rows, "k STRING, v INT")
    lookup = spark.createDataFrame(
        [("hot", "H1"), ("hot", "H2")] + [(f"k{i}", f"K{i}") for i in range(0, 40, 2)] + [("zz", "Z"), (None, "N")],
        "key STRING, name STRING",
    )
    return facts, lookup


def test_hot_keys_finds_the_hot_key(spark):
    facts, _ = _skewed(spark)
    assert "hot" in hot_keys(facts, "k", share=0.2, fraction=1.0)
    assert "k3" not in hot_keys(facts, "k", share=0.2, fraction=1.0)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_equals_plain_join(spark, how):
    facts, lookup = _skewed(spark)
    plain = facts.join(lookup, facts["k"] == lookup["key"], {"semi": "left_semi", "anti": "left_anti"}.get(how, how))
    salted = salted_join(facts, lookup, "k", "key", how, hot=["hot"], buckets=8)
    assert salted.columns == plain.columns
    assert_same_rows(salted.collect(), plain.collect())


@pytest.mark.parametrize("how", ["right", "full"])
def test_outer_join_beyond_broadcast_bound_equals_plain_join(spark, how):
    facts, lookup = _skewed(spark)
    plain = facts.join(lookup, facts["k"] == lookup["key"], how)
    got = lookup_outer_join(facts, lookup, "k", "key", how, max_lookup_rows=1)
    assert_same_rows(got.collect(), plain.collect())


def test_lookup_join_beyond_bound_salts_hot_keys(spark):
    facts, lookup = _skewed(spark)
    got = lookup_join(facts, lookup, "k", "key", "left", max_lookup_rows=1)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        got.explain()
    assert "__salt" in out.getvalue()
    assert_same_rows(got.collect(), facts.join(lookup, facts["k"] == lookup["key"], "left").collect())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_gives_the_same_rows_at_every_size(spark, how):
    facts, lookup = _skewed(spark)
    small = lookup_join(facts, lookup, "k", "key", how)
    assert_same_rows(lookup_join(facts, lookup, "k", "key", how, max_lookup_rows=1).collect(), small.collect())


@pytest.mark.parametrize("how", ["left", "anti"])
def test_rows_without_a_key_are_spread_over_tasks(spark, how):
    facts = spark.range(20_000).selectExpr("if(id % 10 = 0, cast(id as string), null) as k", "id as v")
    lookup = spark.createDataFrame([("10", "x")], "key STRING, name STRING")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = salted_join(facts, lookup, "k", "key", how, hot=[])
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(per_task) < 0.4 * sum(per_task)


def test_small_means_few_rows_and_few_bytes(spark):
    wide = spark.range(20).selectExpr("repeat('x', 1000) as text")
    assert is_small(wide, 20, 30_000) and not is_small(wide, 19, 30_000) and not is_small(wide, 20, 10_000)
    assert is_small(wide.limit(0))
