"""Orders: revenue in time, and by status from tables arranged by order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.timelines import running_total
from tessera.plans.tables import load
from tessera.sources.catalog import create_database
from tessera.sources.readers import read_table
from tessera.sources.writers import save_bucketed
from tessera.storage import fresh_name, run_folder

# What the analyses return, for DuckDB over the same tables.
RUNNING_TOTAL_SQL = """
select o_orderkey, o_orderdate, o_totalprice,
    coalesce(sum(case when isfinite(o_totalprice) then o_totalprice end)
        over (order by o_orderdate nulls last, o_orderkey rows unbounded preceding), 0) as running_total
from orders
"""

STATUS_REVENUE_SQL = """
with sold as (
    select l_orderkey, count(*) as items,
        sum(case when isfinite(l_extendedprice) and isfinite(l_discount) then l_extendedprice * (1 - l_discount) end) as revenue
    from lineitem group by l_orderkey)
select o_orderstatus, count(*) as orders, coalesce(sum(items), 0)::bigint as items, coalesce(sum(revenue), 0) as revenue
from orders left join sold on l_orderkey = o_orderkey group by o_orderstatus
"""


def orders_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue reached with each order, in order of date (undated orders last)
    and key. Prices that are NULL or not finite add nothing."""
    orders = load(spark, folder, "orders").select("o_orderkey", "o_orderdate", "o_totalprice")
    price = F.when(F.abs("o_totalprice") < float("inf"), F.col("o_totalprice"))
    return running_total(orders, price, ["o_orderdate", "o_orderkey"], "running_total")


def status_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``orders``, ``items`` (line items) and ``revenue`` of every order status, NULL
    included. Line items whose price or discount is NULL or not finite earn nothing."""
    finite = (F.abs("l_extendedprice") < float("inf")) & (F.abs("l_discount") < float("inf"))
    earned = F.when(finite, F.col("l_extendedprice") * (1 - F.col("l_discount")))
    sold = items.groupBy("l_orderkey").agg(F.count("*").alias("items"), F.sum(earned).alias("revenue"))
    return (
        orders.join(sold, F.col("o_orderkey") == F.col("l_orderkey"), "left")
        .groupBy("o_orderstatus")
        .agg(
            F.count("*").alias("orders"),
            F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


def orders_items_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order status, from orders and line items stored by order key in a
    new database of shared storage. Only the sums per status are moved."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    database = create_database(spark, fresh_name("orders"), location=run_folder(spark, "orders_items_stored"))
    save_bucketed(load(spark, folder, "orders"), f"{database}.orders", "o_orderkey", buckets)
    save_bucketed(load(spark, folder, "lineitem"), f"{database}.lineitem", "l_orderkey", buckets)
    return status_revenue(read_table(spark, f"{database}.orders"), read_table(spark, f"{database}.lineitem"))
