"""Checks on raw lines before and after parsing: repeats, field counts, file skew,
misfiled events, malformed lines, conflicting event ids and the latest event versions."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.fields import DECIMAL_TOKEN, INTEGER_TOKEN, field
from eventide.operators.parse import FIELDS_COL, flat_events, read_events_flat, with_fields
from eventide.operators.schema import (
    EVENT_FLAT, Field, flat_number_kind, load_positional_schema,
)
from eventide.plans.events import (
    count_rows, event_lines, field_specs, flat_event_table,
)
from eventide.plans.flat_events_sql import EVENT_FLAT_LAYOUT, SPLIT_LINES_SQL, with_flat_events
from eventide.session import scratch_dir
from eventide.sources.storage import write_owned


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts that occur two or more times anywhere in the archive, with the number of
    copies and of distinct files holding them. Lines compare exactly, blanks included."""
    lines = event_lines(spark, data_dir)
    return (lines.groupBy("line")
            .agg(count_rows().alias("copies"), F.countDistinct("file_name").alias("files"))
            .filter(F.col("copies") >= 2))


DUPLICATE_LINES_SQL = (
    "SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files FROM event_lines "
    "GROUP BY line HAVING count(*) >= 2")


def field_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and files by the number of tab-separated fields (trailing empty ones kept)."""
    lines = event_lines(spark, data_dir)
    counted = lines.select(F.size(F.split("line", "\t", -1)).alias("fields"), "file_name")
    return counted.groupBy("fields").agg(count_rows().alias("lines"),
                                         F.countDistinct("file_name").alias("files"))


FIELD_COUNT_PROFILE_SQL = (
    "SELECT CAST(len(string_split(line, chr(9))) AS INTEGER) AS fields, count(*) AS lines, "
    "count(DISTINCT file_name) AS files FROM event_lines GROUP BY 1")


def file_year(file_name: Column) -> Column:
    """The year a file name starts with, as a number (NULL when it does not start with
    four digits)."""
    return F.substring(file_name, 1, 4).try_cast("int")


def file_volume_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per event file and each file's share of all lines, to spot files that dominate
    a load. The grand total is a scalar subquery over the per-file rows (reusing their
    shuffle), so no window spans all files."""
    lines = event_lines(spark, data_dir)
    per_file = lines.groupBy("file_name").agg(count_rows().alias("lines"))
    total = per_file.agg(F.sum("lines")).scalar()
    return per_file.select("file_name", file_year(F.col("file_name")).alias("year"),
                           F.col("file_name").endswith(".gz").alias("compressed"),
                           "lines", (F.col("lines") / total).alias("share"))


FILE_VOLUME_SKEW_SQL = (
    "SELECT file_name, TRY_CAST(substr(file_name, 1, 4) AS INTEGER) AS year, "
    "ends_with(file_name, '.gz') AS compressed, count(*) AS lines, "
    "count(*) / (SELECT count(*) FROM event_lines) AS share FROM event_lines GROUP BY file_name")


def misfiled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose own year differs from the year their file name starts with: rows that a
    selection of files by year gets wrong."""
    flat = flat_event_table(spark, data_dir, keep=["file_name"])
    tagged = flat.select("file_name", file_year(F.col("file_name")).alias("file_year"),
                         "EventId", "Day", "Year")
    return tagged.filter(F.col("Year").isNotNull() & (F.col("Year") != F.col("file_year")))


MISFILED_EVENTS_SQL = with_flat_events(
    "SELECT file_name, TRY_CAST(substr(file_name, 1, 4) AS INTEGER) AS file_year, EventId, Day, "
    "Year FROM flat_events WHERE Year IS NOT NULL "
    "AND Year <> TRY_CAST(substr(file_name, 1, 4) AS INTEGER)")


KEY_POSITIONS = (0, 1, 2, 3)


def line_problem(fields: list[Field], max_fields: int | None = None) -> Column:
    """Why a line of the given layout is malformed, or NULL when it is well formed.

    Reasons, first that applies: ``empty`` (no field left after trailing empty fields are
    dropped), ``extra_fields``, ``missing_key`` (a key field among the first four missing
    or not a whole integer) and ``bad_number`` (another non-empty number field that does
    not parse as its kind).
    """
    arr = F.col(FIELDS_COL)
    max_fields = max_fields or len(fields)
    keys = [f for f in fields if f.position in KEY_POSITIONS]
    key_bad = F.lit(False)
    for f in keys:
        tok = field(arr, f.position)
        key_bad = key_bad | tok.isNull() | ~tok.rlike(INTEGER_TOKEN)
    num_bad = F.lit(False)
    for f in fields:
        if f.kind != "number" or f.position in KEY_POSITIONS:
            continue
        tok = field(arr, f.position)
        pattern = INTEGER_TOKEN if flat_number_kind(f.name) == "bigint" else DECIMAL_TOKEN
        num_bad = num_bad | (F.coalesce(tok != "", F.lit(False)) & ~tok.rlike(pattern))
    return (F.when(F.size(arr) == 0, "empty")
            .when(F.size(arr) > max_fields, "extra_fields")
            .when(key_bad, "missing_key")
            .when(F.coalesce(num_bad, F.lit(False)), "bad_number"))


def classify_lines(lines: DataFrame, fields: list[Field]) -> DataFrame:
    """Lines with the split fields and a ``reason`` column (NULL for a good line)."""
    return with_fields(lines).withColumn("reason", line_problem(fields))


def quarantine_malformed(lines: DataFrame, specs: DataFrame, events_path: str,
                         quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write well-formed lines, flat-parsed, to ``events_path`` and the malformed ones with
    their reason to ``quarantine_path`` (both Parquet; a rerun replaces what this job wrote
    before). Returns both tables read back from storage.

    The classified lines are persisted so that the input is scanned once for both writes;
    a lost block is recomputed from the source.
    """
    spark = lines.sparkSession
    fields = load_positional_schema(specs, EVENT_FLAT)
    classified = classify_lines(lines, fields).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = read_events_flat(classified.filter(F.col("reason").isNull())
                                .drop("reason", FIELDS_COL), fields, keep=["file_name"])
        bad = classified.filter(F.col("reason").isNotNull()).select("file_name", "line",
                                                                     "reason")
        write_owned(lambda mode: good.write.mode(mode).parquet(events_path), events_path,
                    "well-formed-events")
        write_owned(lambda mode: bad.write.mode(mode).parquet(quarantine_path),
                    quarantine_path, "malformed-lines")
    finally:
        classified.unpersist()
    return spark.read.parquet(events_path), spark.read.parquet(quarantine_path)


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set malformed raw lines aside with a reason; the good ones go to the event table."""
    out = scratch_dir(spark, "quarantine")
    _, bad = quarantine_malformed(event_lines(spark, data_dir), field_specs(spark, data_dir),
                                  f"{out}/events", f"{out}/quarantine")
    return bad


def _malformed_sql() -> str:
    int_re = "[+-]?[0-9]+"
    dec_re = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    keys = " OR ".join(f"f[{i + 1}] IS NULL OR NOT regexp_full_match(f[{i + 1}], '{int_re}')"
                       for i in KEY_POSITIONS)
    nums = []
    for i, (name, kind) in enumerate(EVENT_FLAT_LAYOUT):
        if kind == "string" or i in KEY_POSITIONS:
            continue
        pat = int_re if kind == "bigint" else dec_re
        nums.append(f"(coalesce(f[{i + 1}] <> '', false) "
                    f"AND NOT regexp_full_match(f[{i + 1}], '{pat}'))")
    return (
        f"WITH {SPLIT_LINES_SQL} "
        "SELECT file_name, line, reason FROM (SELECT file_name, line, CASE "
        "WHEN len(f) = 0 THEN 'empty' WHEN len(f) > 58 THEN 'extra_fields' "
        f"WHEN {keys} THEN 'missing_key' WHEN {' OR '.join(nums)} THEN 'bad_number' END "
        "AS reason FROM split_lines) WHERE reason IS NOT NULL")


MALFORMED_LINE_QUARANTINE_SQL = _malformed_sql()


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids carried by two or more distinct raw lines (later updates or re-issues),
    with the number of versions and rows and the first and last date added.

    Distinct lines are counted by their SHA-256 digest, so the shuffle that counts versions
    carries 32 bytes per line instead of the whole line.
    """
    flat = flat_event_table(spark, data_dir, keep=["line"]).filter(F.col("EventId").isNotNull())
    digest = F.unhex(F.sha2(F.col("line"), 256))
    return (flat.groupBy("EventId")
            .agg(F.countDistinct(digest).alias("versions"), count_rows().alias("rows"),
                 F.min("DATEADDED").alias("first_added"), F.max("DATEADDED").alias("last_added"))
            .filter(F.col("versions") >= 2))


EVENT_ID_CONFLICTS_SQL = with_flat_events(
    "SELECT EventId, count(DISTINCT line) AS versions, count(*) AS rows, "
    "min(DATEADDED) AS first_added, max(DATEADDED) AS last_added FROM flat_events "
    "WHERE EventId IS NOT NULL GROUP BY EventId HAVING count(DISTINCT line) >= 2")


def latest_versions(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """One current version per event id: the line with the greatest date added (as text),
    then the most mentions, then the greatest raw text; NULLs rank lowest.

    Only the id, the two ranking fields and the raw line travel through the shuffle, as a
    ``max`` of a struct that aggregates partially on the map side (a hot id collapses within
    each task). The winning lines are parsed after the shuffle.
    """
    fields = load_positional_schema(specs, EVENT_FLAT)
    keyed = flat_events(lines, specs, keep=["line"]).select("EventId", "DATEADDED",
                                                           "NumMentions", "line")
    winners = (keyed.filter(F.col("EventId").isNotNull())
               .groupBy("EventId")
               .agg(F.max(F.struct("DATEADDED", "NumMentions", "line")).alias("w"))
               .select(F.col("w.line").alias("line")))
    return read_events_flat(winners, fields)


def latest_event_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one current version of each event id: its most recently added line."""
    return latest_versions(event_lines(spark, data_dir), field_specs(spark, data_dir))


LATEST_EVENT_VERSION_SQL = with_flat_events(
    "SELECT * EXCLUDE (file_name, line, rn) FROM (SELECT *, row_number() OVER ("
    "PARTITION BY EventId ORDER BY DATEADDED DESC NULLS LAST, NumMentions DESC NULLS LAST, "
    "line DESC) AS rn FROM flat_events WHERE EventId IS NOT NULL) WHERE rn = 1")


# ---------------------------------------------------------------- profile of the fields


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the event files: gaps, malformed numbers, distinct values and the most
    common value, which shows skew.

    All fields are counted in one pass by position and text, so a hot value is summed up before
    the shuffle and numbers are checked once for each different text.
    """
    fields = load_positional_schema(field_specs(spark, data_dir), EVENT_FLAT)
    numbers = {kind: [f.position for f in fields
                      if f.kind != "string" and flat_number_kind(f.name) == kind]
               for kind in ("bigint", "double")}
    # The first cell of every line stands for the line itself.
    cells = F.posexplode(F.concat(F.array(F.lit("")), F.slice(FIELDS_COL, 1, len(fields))))
    counts = (with_fields(event_lines(spark, data_dir).select("line")).select(cells)
              .select((F.col("pos") - 1).alias("position"), F.nullif("col", F.lit("")).alias("text"))
              .groupBy("position", "text").agg(count_rows().alias("n")))
    is_number = (F.when(F.col("position").isin(numbers["bigint"]), F.col("text").rlike(INTEGER_TOKEN))
                 .when(F.col("position").isin(numbers["double"]), F.col("text").rlike(DECIMAL_TOKEN)))
    filled = F.col("text").isNotNull()
    profile = (counts.groupBy("position").agg(
        F.sum("n").alias("cells"), F.sum(F.when(filled, F.col("n"))).alias("filled"),
        F.sum(F.when(~is_number, F.col("n"))).alias("malformed"),
        F.count("text").alias("distinct_values"),
        F.min(F.when(filled, F.struct((-F.col("n")).alias("n"), "text"))).alias("top")))
    names = spark.createDataFrame([(-1, None), *[(f.position, f.name) for f in fields]],
                                  "position int, field_name string")
    lines = F.max(F.when(F.col("position") == -1, F.col("cells"))).over(Window.partitionBy())

    def or_zero(c):
        return F.coalesce(c, F.lit(0)).cast("bigint")

    return (names.join(profile, "position", "left").withColumn("lines", lines)
            .where("position >= 0")
            .select("position", "field_name",
                    (or_zero(F.col("lines")) - or_zero(F.col("filled"))).alias("empty"),
                    or_zero(F.col("malformed")).alias("malformed"),
                    or_zero(F.col("distinct_values")).alias("distinct_values"),
                    F.col("top.text").alias("top_value"),
                    or_zero(-F.col("top.n")).alias("top_rows")))


EVENT_COLUMN_PROFILE_SQL = (
    "WITH " + SPLIT_LINES_SQL + r""", fields AS (
    SELECT position, field_name, CASE WHEN field_type = 'string' THEN '(?s).*'
        WHEN field_name IN ('FractionDate', 'GoldsteinScale', 'AvgTone')
             OR field_name LIKE '%\_Lat' ESCAPE '\' OR field_name LIKE '%\_Long' ESCAPE '\'
        THEN '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?' ELSE '[+-]?[0-9]+' END AS form
    FROM field_specs WHERE schema_name = 'event_flat'
), cells AS (
    SELECT position, nullif(f[position + 1], '') AS v, count(*) AS n
    FROM split_lines, fields GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY position ORDER BY v IS NULL, n DESC, v) AS place
    FROM cells
)
SELECT position, field_name, coalesce(sum(n) FILTER (v IS NULL), 0) AS empty,
       coalesce(sum(n) FILTER (NOT regexp_full_match(v, form)), 0) AS malformed,
       count(v) AS distinct_values, max(v) FILTER (place = 1) AS top_value,
       coalesce(max(n) FILTER (place = 1 AND v IS NOT NULL), 0) AS top_rows
FROM fields LEFT JOIN ranked USING (position) GROUP BY position, field_name
""")
