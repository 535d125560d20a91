"""Joins of a large fact table with a lookup table.

A lookup side is broadcast only after a check proves it small. Beyond the
bound the join is shuffled, and keys that hold a large share of the facts
(found in one pass over a sample) are salted: their fact rows are spread over
several buckets by a hash of the row, and their lookup rows are copied into
every bucket, so no single task receives a hot key's rows.

Outer joins that must keep every lookup row are rewritten so the large side
is never put through an outer join on its own key: matched rows come from an
inner or left join (broadcast or salted), and unmatched lookup rows from an
anti-join against the distinct keys of the facts, which are aggregated before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.guards import row_count_at_most

# A lookup table of up to this many rows and bytes is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 100_000
DEFAULT_BROADCAST_BYTES = 64 << 20

# A key is hot when it holds at least this share of the fact rows.
HOT_SHARE = 0.01
# Fraction of the fact rows sampled to find hot keys.
HOT_SAMPLE = 0.01
# Buckets a hot key's fact rows are spread over.
SALT_BUCKETS = 32

_SALT = "__salt"

_ALIASES = {
    "inner": "inner",
    "left": "left", "left_outer": "left", "leftouter": "left",
    "semi": "left_semi", "left_semi": "left_semi", "leftsemi": "left_semi",
    "anti": "left_anti", "left_anti": "left_anti", "leftanti": "left_anti",
    "right": "right", "right_outer": "right", "rightouter": "right",
    "outer": "full", "full": "full", "full_outer": "full", "fullouter": "full",
}


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and, written as text, at most
    ``max_bytes`` bytes. The size is only worked out if the rows are few."""
    if not row_count_at_most(df, max_rows):
        return False
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= max_bytes


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE, fraction: float = HOT_SAMPLE) -> list:
    """Values of ``key`` that may hold at least ``share`` of the rows.

    One pass of Spark's frequent-items count over a ``fraction`` sample:
    every key above the share is found (a few below it may be too), and at
    most ``1 / share`` keys come back, so the list is small by construction.
    """
    sample = df.select(key).sample(fraction=fraction, seed=7)
    found = sample.stat.freqItems([key], support=share).first()
    return sorted(k for k in (found[0] if found else []) if k is not None)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    how: str = "inner",
    hot: list | None = None,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Shuffled join on ``facts[fact_key] == lookup[lookup_key]`` that spreads
    hot keys, and rows without a key, over ``buckets`` tasks.

    ``how`` is inner, left, semi or anti (the fact side is kept). ``hot``
    defaults to :func:`hot_keys` of the facts. A fact row's bucket is a hash
    of the whole row, so a retried task sends every row to the same bucket.
    """
    kind = _ALIASES.get(how.lower())
    if kind not in {"inner", "left", "left_semi", "left_anti"}:
        raise ValueError(f"salted_join keeps the fact side; {how!r} is not supported")
    hot = hot_keys(facts, fact_key) if hot is None else hot
    if not hot and kind in ("inner", "left_semi"):  # which drop NULL keys before they move
        return facts.join(lookup, facts[fact_key] == lookup[lookup_key], kind)
    spread_out = F.col(fact_key).isNull() | F.col(fact_key).isin(hot)
    spread = facts.withColumn(
        _SALT,
        F.when(spread_out, F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(buckets))).otherwise(0),
    )
    copies = lookup.withColumn(
        _SALT,
        F.explode(
            F.when(F.col(lookup_key).isin(hot), F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint")))
            .otherwise(F.array(F.lit(0).cast("bigint")))
        ),
    )
    left, right = spread.alias("__facts"), copies.alias("__lookup")
    on = (F.col(f"__facts.{fact_key}") == F.col(f"__lookup.{lookup_key}")) & (
        F.col(f"__facts.{_SALT}") == F.col(f"__lookup.{_SALT}")
    )
    joined = left.join(right, on, kind)
    keep = [F.col(f"__facts.{c}") for c in facts.columns]
    if kind in ("inner", "left"):
        keep += [F.col(f"__lookup.{c}") for c in lookup.columns]
    return joined.select(*keep)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    how: str = "inner",
    max_lookup_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``facts`` with a lookup table on ``facts[fact_key] ==
    lookup[lookup_key]``, keeping facts' rows as ``how`` says.

    ``how`` is one of inner, left (left_outer), semi (left_semi) or anti
    (left_anti); for right and full joins use :func:`lookup_outer_join`. A
    small lookup (:func:`is_small`) is broadcast, a larger one shuffled with
    hot keys salted (:func:`salted_join`); the rows are the same either way.
    """
    kind = _ALIASES.get(how.lower())
    if kind not in {"inner", "left", "left_semi", "left_anti"}:
        raise ValueError(f"lookup_join keeps the fact side; use lookup_outer_join for {how!r}")
    if is_small(lookup, max_lookup_rows):
        return facts.join(F.broadcast(lookup), facts[fact_key] == lookup[lookup_key], kind)
    return salted_join(facts, lookup, fact_key, lookup_key, kind)


def lookup_outer_join(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    how: str = "right",
    max_lookup_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Right or full outer join of ``facts`` with a lookup table on
    ``facts[fact_key] == lookup[lookup_key]``.

    The result has the facts' columns followed by the lookup's, whose names
    must differ from the facts'. ``right`` keeps every lookup row (with NULL
    fact columns where nothing matches);
    ``full`` also keeps unmatched facts. The matched part is a broadcast join
    when the lookup is small and a salted join otherwise.
    """
    kind = _ALIASES.get(how.lower())
    if kind not in {"right", "full"}:
        raise ValueError(f"lookup_outer_join handles right and full joins, not {how!r}")
    shared = set(facts.columns) & set(lookup.columns)
    if shared:
        raise ValueError(f"rename the lookup columns that the facts also have: {sorted(shared)}")
    inner_kind = "inner" if kind == "right" else "left"
    if is_small(lookup, max_lookup_rows):
        matched = facts.join(F.broadcast(lookup), facts[fact_key] == lookup[lookup_key], inner_kind)
    else:
        matched = salted_join(facts, lookup, fact_key, lookup_key, inner_kind)
    fact_keys = facts.select(F.col(fact_key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    unmatched_lookup = lookup.join(fact_keys, lookup[lookup_key] == fact_keys["__key"], "left_anti")
    padding = [F.lit(None).cast(f.dataType).alias(f.name) for f in facts.schema.fields]
    unmatched = unmatched_lookup.select(*padding, *[unmatched_lookup[c] for c in lookup.columns])
    return matched.select(*facts.columns, *lookup.columns).unionByName(unmatched)
