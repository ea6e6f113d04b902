"""The field conversions and table operations as whole-table jobs.

Each conversion is a ``Column`` expression; these jobs apply one across every event line,
next to the raw token it reads, so that a conversion can be inspected (and checked) over
the whole archive: splitting, the flat number reader, the nested defaulting readers, and
the actor and place structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import fields as conv
from eventide.operators import parse
from eventide.plans import loading
from eventide.plans.events import event_lines, flat_event_table
from eventide.plans.flat_events_sql import SPLIT_LINES_SQL, with_flat_events
from eventide.plans.nested import IMPORT_EVENTS_NESTED_SQL
from eventide.sources.tables import read_table


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.with_fields(event_lines(spark, data_dir))


def _tok(i: int):
    return conv.field(F.col(parse.FIELDS_COL), i)


def _over_split(select: str) -> str:
    return f"WITH {SPLIT_LINES_SQL} SELECT {select} FROM split_lines"


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its fields: split at tabs, trailing empty fields dropped."""
    return _fields(spark, data_dir).select("file_name", "line",
                                           F.col(parse.FIELDS_COL).alias("fields"))


SPLIT_FIELDS_SQL = _over_split("file_name, line, f AS fields")

_BIGINT_SQL = ("CASE WHEN regexp_full_match(f[{i}], '[+-]?[0-9]+') "
               "THEN TRY_CAST(f[{i}] AS BIGINT) END")
_DOUBLE_SQL = ("CASE WHEN regexp_full_match(f[{i}], "
               r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
               "THEN TRY_CAST(f[{i}] AS DOUBLE) END")
_INT_SQL = ("coalesce(CASE WHEN regexp_full_match(f[{i}], '[+-]?[0-9]+') "
            "THEN TRY_CAST(f[{i}] AS INTEGER) END, 0)")
_FLOAT_SQL = ("coalesce(CASE WHEN regexp_full_match(trim(f[{i}], ' '), "
              r"'[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)') "
              "THEN TRY_CAST(trim(f[{i}], ' ') AS FLOAT) END, CAST(0 AS FLOAT))")


def number_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat number reader on the event id (bigint) and the tone (double) of every line,
    beside their raw tokens."""
    return _fields(spark, data_dir).select(
        _tok(0).alias("event_id_token"),
        conv.number_or_null(_tok(0), "bigint").alias("EventId"),
        _tok(34).alias("tone_token"),
        conv.number_or_null(_tok(34), "double").alias("AvgTone"))


NUMBER_OR_NULL_SQL = _over_split(
    f"f[1] AS event_id_token, {_BIGINT_SQL.format(i=1)} AS EventId, "
    f"f[35] AS tone_token, {_DOUBLE_SQL.format(i=35)} AS AvgTone")


def string_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested string reader on the first actor code: '' when the field is missing."""
    return _fields(spark, data_dir).select(
        _tok(5).alias("token"), conv.string_or_empty(_tok(5)).alias("Actor1Code"))


STRING_OR_EMPTY_SQL = _over_split("f[6] AS token, coalesce(f[6], '') AS Actor1Code")


def int_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested 32-bit integer reader on the mention count: 0 when blank, missing,
    malformed or out of range."""
    return _fields(spark, data_dir).select(
        _tok(31).alias("token"), conv.int_or_zero(_tok(31)).alias("NumMentions"))


INT_OR_ZERO_SQL = _over_split(f"f[32] AS token, {_INT_SQL.format(i=32)} AS NumMentions")


def float_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested 32-bit float reader on the tone: 0.0 on any failure."""
    return _fields(spark, data_dir).select(
        _tok(34).alias("token"), conv.float_or_zero(_tok(34)).alias("AvgTone"))


FLOAT_OR_ZERO_SQL = _over_split(f"f[35] AS token, {_FLOAT_SQL.format(i=35)} AS AvgTone")


def byte_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested 8-bit reader on the root-event flag: the low 8 bits of the integer."""
    return _fields(spark, data_dir).select(
        _tok(25).alias("token"), conv.byte_or_zero(_tok(25)).alias("IsRootEvent"))


BYTE_OR_ZERO_SQL = _over_split(
    f"f[26] AS token, CAST((({_INT_SQL.format(i=26)}::BIGINT + 128) % 256 + 256) % 256 - 128 "
    "AS TINYINT) AS IsRootEvent")


def actor_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both actor blocks of every line packed into structs of ten strings."""
    arr = F.col(parse.FIELDS_COL)
    return _fields(spark, data_dir).select(conv.actor_struct(arr, 5).alias("Actor1"),
                                           conv.actor_struct(arr, 15).alias("Actor2"))


ACTOR_STRUCT_SQL = f"SELECT Actor1, Actor2 FROM ({IMPORT_EVENTS_NESTED_SQL})"


def geo_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three place blocks of every line packed into structs."""
    arr = F.col(parse.FIELDS_COL)
    return _fields(spark, data_dir).select(conv.geo_struct(arr, 35).alias("Actor1Geo"),
                                           conv.geo_struct(arr, 42).alias("Actor2Geo"),
                                           conv.geo_struct(arr, 49).alias("ActionGeo"))


GEO_STRUCT_SQL = f"SELECT Actor1Geo, Actor2Geo, ActionGeo FROM ({IMPORT_EVENTS_NESTED_SQL})"


def read_events_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 58-column flat event table of every line."""
    return flat_event_table(spark, data_dir)


READ_EVENTS_FLAT_SQL = with_flat_events("SELECT * EXCLUDE (file_name, line) FROM flat_events")


def read_events_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-column nested record of every line."""
    return parse.read_events_nested(event_lines(spark, data_dir))


READ_EVENTS_NESTED_SQL = IMPORT_EVENTS_NESTED_SQL


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of both event tables: the flat parse of the raw lines and the saved nested
    archive, as two scalar subqueries of one row."""
    flat = flat_event_table(spark, data_dir).agg(F.count(F.lit(1))).scalar()
    archive = read_table(spark, data_dir, "event_archive").agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(flat.alias("flat_rows"), archive.alias("archive_rows"))


COUNT_ROWS_SQL = ("SELECT (SELECT count(*) FROM event_lines) AS flat_rows, "
                  "(SELECT count(*) FROM event_archive) AS archive_rows")


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the flat events for SQL as ``world_events`` and read them back by name."""
    loading.register_table(spark, flat_event_table(spark, data_dir), loading.DEFAULT_TABLE)
    return spark.table(loading.DEFAULT_TABLE)


def cache_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the flat events as ``world_events``, cache them and fill the cache."""
    loading.register_table(spark, flat_event_table(spark, data_dir), loading.DEFAULT_TABLE)
    loading.cache_table(spark, loading.DEFAULT_TABLE)
    return spark.table(loading.DEFAULT_TABLE)


REGISTER_TABLE_SQL = READ_EVENTS_FLAT_SQL
CACHE_TABLE_SQL = READ_EVENTS_FLAT_SQL
