"""Analyses of the emergency-call log.

Each row of the log is one unit dispatched to a call, so counts below count
unit dispatches; repeated rows count each time. Dates arrive as text: the
incident date is ``CallDate`` read as ``MM/dd/yyyy``, and text that does not
match gives NULL instead of failing the job.

On raw calls a year filter is a cheap text test that the Parquet reader
applies (the date text must end with the year); the surviving rows are then
counted per distinct date text, and only those few texts are parsed and
tested exactly. The year analyses also accept prepared calls, where a year
is a range on the stored timestamp that row-group statistics can skip by,
and a store partitioned by year lists only that year's folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import parse_date, parse_timestamp
from tessera.operators.aggregates import count_distinct_values, frequency, summary
from tessera.operators.joins import lookup_join
from tessera.operators.ranking import top_k
from tessera.plans.tables import load
from tessera.sources.catalog import create_database
from tessera.sources.readers import (
    read_avro,
    read_csv,
    read_csv_headerless,
    read_csv_sampled,
    read_json,
    read_parquet,
)
from tessera.sources.writers import save_table, write_avro, write_csv, write_json, write_parquet
from tessera.storage import fresh_name, run_folder

TABLE = "fire_calls"

# Declared schema of the call-log CSV files: the 28 columns in file order.
FIRE_CALLS_DDL = (
    "CallNumber BIGINT, UnitID STRING, IncidentNumber BIGINT, CallType STRING, "
    "CallDate STRING, WatchDate STRING, CallFinalDisposition STRING, AvailableDtTm STRING, "
    "Address STRING, City STRING, Zipcode INT, Battalion STRING, StationArea STRING, "
    "Box STRING, OriginalPriority STRING, Priority STRING, FinalPriority INT, "
    "ALSUnit BOOLEAN, CallTypeGroup STRING, NumAlarms INT, UnitType STRING, "
    "UnitSequenceInCallDispatch INT, FirePreventionDistrict STRING, "
    "SupervisorDistrict STRING, Neighborhood STRING, Location STRING, RowID STRING, "
    "Delay FLOAT"
)

# Codes that look like numbers but may start with zeros.
CODE_COLUMNS = ("StationArea", "Box", "FirePreventionDistrict", "SupervisorDistrict")

MEDICAL_INCIDENT = "Medical Incident"
DEFAULT_YEAR = 2018

# Partition column of a prepared store partitioned by incident year.
YEAR_PARTITION = "IncidentYear"


# ---------------------------------------------------------------- preparation

def prepare(raw: DataFrame) -> DataFrame:
    """The prepared call log.

    ``Delay`` is renamed ``ResponseDelayedinMins``; ``CallDate``, ``WatchDate``
    and ``AvailableDtTm`` are dropped and replaced, at the end, by the
    timestamps ``IncidentDate``, ``OnWatchDate`` (both ``MM/dd/yyyy`` at
    midnight) and ``AvailableDtTS`` (``MM/dd/yyyy hh:mm:ss a``). Text that
    does not match its whole pattern gives NULL. All in one projection.
    """
    kept = [
        F.col(c).alias("ResponseDelayedinMins") if c == "Delay" else F.col(c)
        for c in raw.columns
        if c not in ("CallDate", "WatchDate", "AvailableDtTm")
    ]
    return raw.select(
        *kept,
        parse_date("CallDate").alias("IncidentDate"),
        parse_date("WatchDate").alias("OnWatchDate"),
        parse_timestamp("AvailableDtTm").alias("AvailableDtTS"),
    )


def incident_date() -> Column:
    """The incident date of a raw row: ``CallDate`` parsed, or NULL."""
    return parse_date("CallDate")


def is_prepared(calls: DataFrame) -> bool:
    """Whether ``calls`` is in the prepared form (timestamps, renamed delay)
    rather than raw (date text)."""
    return "IncidentDate" in calls.columns


def delay_column(calls: DataFrame) -> str:
    """The response-delay column of raw or prepared calls."""
    return "ResponseDelayedinMins" if is_prepared(calls) else "Delay"


def in_year(calls: DataFrame, year: int) -> DataFrame:
    """Calls whose incident date lies in calendar ``year``, raw or prepared."""
    if is_prepared(calls):
        return calls.where(_year_range(calls, year))
    return calls.where(_year_text(year) & (F.year(incident_date()) == year))


def _year_text(year: int) -> Column:
    """A necessary condition on the date text, pushed down to Parquet."""
    if year < 0:
        raise ValueError("year must not be negative")
    return F.col("CallDate").endswith(f"{year:04d}")


def _year_range(prepared: DataFrame, year: int) -> Column:
    """``IncidentDate`` within ``year`` as a half-open range of constants,
    which Parquet compares with each row group's minimum and maximum; with a
    year partition column, the folder of that year alone is listed."""
    if year < 0:
        raise ValueError("year must not be negative")
    start = F.to_timestamp(F.lit(f"{year:04d}-01-01 00:00:00"))
    end = F.to_timestamp(F.lit(f"{year + 1:04d}-01-01 00:00:00"))
    test = (F.col("IncidentDate") >= start) & (F.col("IncidentDate") < end)
    if YEAR_PARTITION in prepared.columns:
        test = (F.col(YEAR_PARTITION) == year) & test
    return test


def dated_counts(calls: DataFrame, year: int | None, *keys: str) -> DataFrame:
    """Rows per incident date and ``keys``, as ``n``, with the incident date
    as ``date``; with ``year``, only dates in that calendar year.

    On raw calls rows are counted per distinct ``CallDate`` text first, so
    each distinct text is parsed once, not once per row, and the partial
    count collapses a busy date on each executor before the shuffle. The
    parse refers to ``n`` so that the optimizer keeps it above the
    aggregation instead of pushing it back down to every row. Prepared calls
    carry the date already and are filtered by a range on it.
    """
    if is_prepared(calls):
        rows = calls if year is None else calls.where(_year_range(calls, year))
        return rows.groupBy(F.col("IncidentDate").alias("date"), *keys).agg(F.count(F.lit(1)).alias("n"))
    rows = calls if year is None else calls.where(_year_text(year))
    counts = rows.groupBy("CallDate", *keys).agg(F.count(F.lit(1)).alias("n"))
    dated = counts.withColumn("date", F.when(F.col("n") > 0, incident_date()))
    return dated if year is None else dated.where(F.year("date") == year)


# ---------------------------------------------------------------- analyses

def call_count(raw: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return raw.agg(F.count(F.lit(1)).alias("count"))


def non_medical(raw: DataFrame, excluded: str = MEDICAL_INCIDENT) -> DataFrame:
    """Incident number, raw unit-free time and call type of rows whose call
    type is present and differs from ``excluded`` (compared exactly)."""
    return raw.where(F.col("CallType") != excluded).select("IncidentNumber", "AvailableDtTm", "CallType")


def type_count(raw: DataFrame) -> DataFrame:
    """One row: the number of distinct non-NULL call types."""
    return count_distinct_values(raw, "CallType")


def types(raw: DataFrame) -> DataFrame:
    """The distinct non-NULL call types."""
    return raw.where(F.col("CallType").isNotNull()).select("CallType").distinct()


def slow_responses(raw: DataFrame, minutes: float = 5.0) -> DataFrame:
    """The response delay of rows whose delay exceeds ``minutes``."""
    delay = delay_column(raw)
    return raw.where(F.col(delay) > minutes).select(F.col(delay).alias("ResponseDelayedinMins"))


def years(raw: DataFrame) -> DataFrame:
    """Distinct incident years, ascending, NULL first."""
    dated = dated_counts(raw, None)
    return dated.select(F.year("date").alias("year")).distinct().orderBy(F.asc_nulls_first("year"))


def top_types(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest non-NULL call types with their row counts."""
    counts = frequency(raw.where(F.col("CallType").isNotNull()), "CallType")
    return top_k(counts, k, F.desc("count"), F.asc("CallType"))


def top_type_zip(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest (call type, ZIP code) pairs among rows with a type."""
    counts = frequency(raw.where(F.col("CallType").isNotNull()), "CallType", "Zipcode")
    return top_k(counts, k, F.desc("count"), F.asc("CallType"), F.asc_nulls_first("Zipcode"))


def zip_neighborhoods(raw: DataFrame, zipcodes: tuple[int, ...] = (94102, 94103)) -> DataFrame:
    """Distinct (neighborhood, ZIP code) pairs within ``zipcodes``."""
    return raw.where(F.col("Zipcode").isin(list(zipcodes))).select("Neighborhood", "Zipcode").distinct()


def response_stats(raw: DataFrame) -> DataFrame:
    """One row: total alarms, and mean, least and greatest response delay."""
    delay = delay_column(raw)
    return summary(
        raw,
        total_alarms=F.sum("NumAlarms"),
        avg_delay=F.avg(delay),
        min_delay=F.min(delay),
        max_delay=F.max(delay),
    )


def _total(dated: DataFrame, *keys: Column | str) -> DataFrame:
    return dated.groupBy(*keys).agg(F.sum("n").alias("count"))


def types_in_year(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct non-NULL call types among calls dated in ``year``."""
    typed = raw.where(F.col("CallType").isNotNull())
    return dated_counts(typed, year, "CallType").select("CallType").distinct()


def by_month(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows per month of ``year``, busiest first."""
    counts = _total(dated_counts(raw, year), F.month("date").alias("month"))
    return counts.orderBy(F.desc("count"), F.asc("month"))


def by_week(raw: DataFrame, year: int = DEFAULT_YEAR, k: int = 20) -> DataFrame:
    """The ``k`` ISO weeks with most rows among calls dated in ``year``.

    The filter uses the calendar year and the grouping the ISO week, so a
    late-December call can count in week 1.
    """
    counts = _total(dated_counts(raw, year), F.weekofyear("date").alias("week"))
    return top_k(counts, k, F.desc("count"), F.asc("week"))


def top_neighborhoods(raw: DataFrame, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The ``k`` neighborhoods (NULL included) with most rows in ``year``."""
    counts = _total(dated_counts(raw, year, "Neighborhood"), "Neighborhood")
    return top_k(counts, k, F.desc("count"), F.asc_nulls_first("Neighborhood"))


def worst_response(calls: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Neighborhood and delay of one slowest row dated in ``year``; no row if
    none has a delay. Among equally slow rows the first neighborhood in name
    order (NULL first) is taken."""
    delay = delay_column(calls)
    rows = in_year(calls.where(F.col(delay).isNotNull()), year)
    slowest = top_k(rows, 1, F.desc(delay), F.asc_nulls_first("Neighborhood"))
    return slowest.select("Neighborhood", F.col(delay).alias("ResponseDelayedinMins"))


def neighborhood_response(raw: DataFrame, slow_minutes: float = 5.0) -> DataFrame:
    """Per year and neighborhood: distinct calls, responses with a delay, their
    mean and 90th-percentile delay and the share above ``slow_minutes``, ranked
    within the year by the percentile, slowest first.

    Rows equal in ``RowID`` are copies and count once. Rows without a readable
    date are left out; a NaN delay is none.
    """
    delay = F.when(~F.isnan("Delay"), F.col("Delay"))
    year = F.year(incident_date())
    rows = raw.withColumns({"year": year, "Delay": delay}).where("year is not null").dropDuplicates(["RowID"])
    grouped = rows.groupBy("year", "Neighborhood").agg(
        F.count_distinct("CallNumber").alias("calls"),
        F.count("Delay").alias("responses"),
        F.avg(F.col("Delay").cast("double")).alias("avg_delay"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY Delay)").cast("float").alias("p90_delay"),
        F.avg((F.col("Delay") > slow_minutes).cast("int")).alias("slow_share"),
    )
    order = Window.partitionBy("year").orderBy(F.desc_nulls_last("p90_delay"))
    return grouped.withColumn("rank", F.dense_rank().over(order))


def clean(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One trustworthy row per dispatched unit, and the raw rows set aside.

    Rows equal in ``RowID`` are copies; one is kept. A row with a date or time
    text that cannot be read is set aside unchanged. The others are prepared,
    and their call types and cities made uniform (:func:`uniform_labels`).
    """
    once = raw.dropDuplicates(["RowID"])
    texts = {"CallDate": parse_date, "WatchDate": parse_date, "AvailableDtTm": parse_timestamp}
    unreadable = [F.col(c).isNotNull() & parse(c).isNull() for c, parse in texts.items()]
    bad = unreadable[0] | unreadable[1] | unreadable[2]
    return uniform_labels(uniform_labels(prepare(once.where(~bad)), "CallType"), "City"), once.where(bad)


def uniform_labels(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with the spaces around the text in ``column`` removed, and
    spellings that then differ only in case replaced by the commonest of them
    (the first in character order among equals)."""
    trimmed = rows.withColumn(column, F.trim(column))
    counts = frequency(trimmed.where(F.col(column).isNotNull()), column, name="n")
    commonest = F.min(F.struct(F.negative("n"), F.col(column).alias("label"))).getField("label")
    chosen = counts.groupBy(F.lower(column).alias("folded")).agg(commonest.alias("chosen"))
    labels = counts.join(chosen, F.lower(column) == F.col("folded")).select(F.col(column).alias("spelling"), "chosen")
    changed = labels.where("spelling <> chosen")
    joined = lookup_join(trimmed, changed, column, "spelling", "left")
    return joined.withColumn(column, F.coalesce("chosen", column)).select(*rows.columns)


# ---------------------------------------------------------------- stored forms

def load_csv(spark: SparkSession, csv_path: str, parquet_path: str, table: str) -> DataFrame:
    """Read call-log CSV files (header line, declared schema) and store them
    as a new Parquet folder and a new managed Parquet table.

    Fails if the folder or the table exists. The CSV text is parsed once; the
    table is filled from the Parquet folder. Returns the folder's rows.
    """
    raw = read_csv(spark, csv_path, FIRE_CALLS_DDL)
    write_parquet(raw, parquet_path, mode="errorifexists")
    stored = read_parquet(spark, parquet_path)
    save_table(stored, table, mode="errorifexists")
    return stored


def store_prepared(
    spark: SparkSession, raw: DataFrame, parquet_path: str, table: str, by_year: bool = False
) -> DataFrame:
    """Prepare raw calls and store them as a Parquet folder and a managed
    Parquet table, each replacing an earlier one. Returns the folder's rows.

    With ``by_year`` both are partitioned by an added ``IncidentYear``
    column (NULL dates in their own folder), so the year analyses, given the
    stored rows, list one year's folder only. Rows are gathered by year
    before each write, so a year is written in few files; Spark splits the
    years that are too large for one.
    """
    prepared = prepare(raw)
    if by_year:
        prepared = prepared.withColumn(YEAR_PARTITION, F.year("IncidentDate"))
        by_folder = prepared.hint("rebalance", YEAR_PARTITION)
        by_folder.write.mode("overwrite").partitionBy(YEAR_PARTITION).parquet(parquet_path)
        # Without rows there is no file that a schema could be read from.
        stored = spark.read.schema(prepared.schema).parquet(parquet_path)
        by_folder = stored.hint("rebalance", YEAR_PARTITION)
        by_folder.write.mode("overwrite").format("parquet").partitionBy(YEAR_PARTITION).saveAsTable(table)
        return stored
    write_parquet(prepared, parquet_path, mode="overwrite")
    stored = read_parquet(spark, parquet_path)
    save_table(stored, table, mode="overwrite")
    return stored


# How JSON gives back a type when the schema is inferred; anything else is text.
_JSON_TYPES = {"tinyint": "bigint", "smallint": "bigint", "int": "bigint", "bigint": "bigint", "boolean": "boolean",
               "float": "double", "double": "double"}


def json_roundtrip(spark: SparkSession, prepared: DataFrame, path: str, keep_schema: bool = False) -> DataFrame:
    """Write JSON Lines (replacing ``path``) and read them back.

    By default the schema is inferred: columns come back sorted by name,
    integers as BIGINT, FLOAT as the equal DOUBLE and timestamps as text.
    Inference does not see a column that is NULL in every row and takes NaN for
    text; such columns are put right afterwards. ``keep_schema=True`` reads with
    the written schema instead, which gives the rows back unchanged.
    """
    if keep_schema:
        write_json(prepared, path, mode="overwrite")
        return read_json(spark, path, schema=prepared.schema)
    wide = {name: F.col(name).cast("double") for name, kind in prepared.dtypes if kind == "float"}
    write_json(prepared.withColumns(wide), path, mode="overwrite")
    # A folder without any row has no schema to infer.
    back = read_json(spark, path) if prepared.take(1) else prepared.limit(0)
    return back.select(
        *[
            (F.col(name) if name in back.columns else F.lit(None)).cast(_JSON_TYPES.get(kind, "string")).alias(name)
            for name, kind in sorted(prepared.dtypes)
        ]
    )


def csv_roundtrip(spark: SparkSession, prepared: DataFrame, path: str, keep_schema: bool = False) -> DataFrame:
    """Write CSV (replacing ``path``) and read it back.

    By default no header is written and the files are read with no options:
    STRING columns ``_c0`` ... and strings trimmed of edge white space.
    ``keep_schema=True`` writes a header and every string as it is, and
    reads with the written schema, which gives the rows back unchanged.
    """
    if keep_schema:
        write_csv(prepared, path, mode="overwrite", header=True, keep_spaces=True)
        return read_csv(spark, path, prepared.schema, multi_line=True)
    write_csv(prepared, path, mode="overwrite", header=False)
    return read_csv_headerless(spark, path)


def avro_roundtrip(spark: SparkSession, prepared: DataFrame, path: str) -> DataFrame:
    """Write Avro (replacing ``path``) and read it back without loss."""
    write_avro(prepared, path, mode="overwrite")
    return read_avro(spark, path)


def sampled_read(spark: SparkSession, csv_path: str, ratio: float = 0.1) -> DataFrame:
    """Call-log CSV with column types inferred from a ``ratio`` sample of rows.
    Area codes stay text; lines that do not fit the types are in ``unparsed``."""
    return read_csv_sampled(spark, csv_path, ratio, text_columns=CODE_COLUMNS)


# ---------------------------------------------------------------- named queries

def fire_call_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of call rows (unit dispatches), repeats included."""
    return call_count(load(spark, folder, TABLE))


def fire_non_medical(spark: SparkSession, folder: str) -> DataFrame:
    """Incident number, raw unit-free time and call type of rows whose type
    is present and not exactly 'Medical Incident'."""
    return non_medical(load(spark, folder, TABLE))


def fire_type_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct non-NULL call types, compared exactly."""
    return type_count(load(spark, folder, TABLE))


def fire_types(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct non-NULL call types, compared exactly."""
    return types(load(spark, folder, TABLE))


def fire_slow_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Response delay of every row whose delay exceeds five minutes."""
    return slow_responses(load(spark, folder, TABLE))


def fire_years(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct incident years, ascending, NULL (unparseable date) first."""
    return years(load(spark, folder, TABLE))


def fire_top_types(spark: SparkSession, folder: str) -> DataFrame:
    """The ten commonest call types with their row counts."""
    return top_types(load(spark, folder, TABLE))


def fire_top_type_zip(spark: SparkSession, folder: str) -> DataFrame:
    """The ten commonest (call type, ZIP code) pairs with their row counts."""
    return top_type_zip(load(spark, folder, TABLE))


def fire_zip_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (neighborhood, ZIP code) pairs in ZIP codes 94102 and 94103."""
    return zip_neighborhoods(load(spark, folder, TABLE))


def fire_response_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Total alarms and mean, least and greatest response delay over all rows."""
    return response_stats(load(spark, folder, TABLE))


def fire_types_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct call types of calls dated in 2018."""
    return types_in_year(load(spark, folder, TABLE))


def fire_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per month of 2018, busiest first."""
    return by_month(load(spark, folder, TABLE))


def fire_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty ISO weeks with most rows among calls dated in 2018."""
    return by_week(load(spark, folder, TABLE))


def fire_top_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """The ten neighborhoods with most rows in 2018 (NULL is a neighborhood)."""
    return top_neighborhoods(load(spark, folder, TABLE))


def fire_worst_response(spark: SparkSession, folder: str) -> DataFrame:
    """Neighborhood and delay of the slowest row dated in 2018."""
    return worst_response(load(spark, folder, TABLE))


def fire_calls_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the call log and store it as a Parquet folder and a managed
    table in a new run folder of shared storage; return the stored rows."""
    work = run_folder(spark, "fire_calls_prepare")
    db = create_database(spark, fresh_name("fire_calls"), location=f"{work}/warehouse")
    return store_prepared(spark, load(spark, folder, TABLE), f"{work}/prepared", f"{db}.fire_calls_prepared")


def fire_calls_prepare_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared calls stored as a Parquet folder and a managed table, both
    partitioned by incident year (an added IncidentYear column), so the year
    analyses given the stored rows read one year's folder."""
    work = run_folder(spark, "fire_calls_prepare_by_year")
    db = create_database(spark, fresh_name("fire_calls"), location=f"{work}/warehouse")
    raw = load(spark, folder, TABLE)
    return store_prepared(spark, raw, f"{work}/prepared", f"{db}.fire_calls_prepared_by_year", by_year=True)


def fire_by_month_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per month of 2018, answered from a store kept by incident year."""
    return by_month(fire_calls_prepare_by_year(spark, folder))


def fire_neighborhood_response(spark: SparkSession, folder: str) -> DataFrame:
    """How slowly units responded in each year and neighborhood."""
    return neighborhood_response(load(spark, folder, TABLE))


def fire_calls_clean(spark: SparkSession, folder: str) -> DataFrame:
    """One uniform row per dispatched unit; rows with unreadable dates go to a
    quarantine table in the same new database."""
    work = run_folder(spark, "fire_calls_clean")
    db = create_database(spark, fresh_name("fire_calls"), location=f"{work}/warehouse")
    good, unreadable = clean(load(spark, folder, TABLE))
    save_table(unreadable, f"{db}.fire_calls_quarantine")
    return good


def fire_calls_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared calls written as JSON Lines and read back with an inferred schema."""
    prepared = prepare(load(spark, folder, TABLE))
    return json_roundtrip(spark, prepared, f"{run_folder(spark, 'fire_calls_json')}/json")


def fire_calls_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared calls written as header-less CSV and read back with no options."""
    prepared = prepare(load(spark, folder, TABLE))
    return csv_roundtrip(spark, prepared, f"{run_folder(spark, 'fire_calls_csv')}/csv")


def fire_calls_avro_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared calls written as Avro and read back unchanged."""
    prepared = prepare(load(spark, folder, TABLE))
    return avro_roundtrip(spark, prepared, f"{run_folder(spark, 'fire_calls_avro')}/avro")
