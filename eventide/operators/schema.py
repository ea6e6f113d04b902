"""Positional schemas and the flat and nested event record types.

A positional schema is an ordered list of ``(name, kind)`` pairs, where ``kind`` is
``string`` or ``number``. Schemas live in a table with one row per field
(``schema_name, position, field_name, field_type``). A schema is small metadata that defines
the columns of a plan, so it is the one thing we read to the driver, with its size checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.fields import ACTOR_FIELDS

# Largest schema we accept; a schema is metadata, never data.
MAX_SCHEMA_FIELDS = 10_000

EVENT_FLAT = "event_flat"

# Number fields of the flat event layout that hold fractions; every other number is bigint.
EVENT_FLAT_DOUBLE_FIELDS = frozenset([
    "FractionDate", "GoldsteinScale", "AvgTone",
    "Actor1Geo_Lat", "Actor1Geo_Long",
    "Actor2Geo_Lat", "Actor2Geo_Long",
    "ActionGeo_Lat", "ActionGeo_Long",
])


@dataclass(frozen=True)
class Field:
    """One field of a positional schema."""

    position: int
    name: str
    kind: str  # 'string' or 'number'


class SchemaError(ValueError):
    """A positional schema that cannot be used to read lines."""


def schema_problem(fields: list[Field]) -> str | None:
    """The first problem of a positional schema, or None when it is usable.

    Problems, in the order they are checked: ``position_gap`` (positions are not exactly
    0..n-1), ``padded_name`` (a name that is empty or has outer white space),
    ``duplicate_name`` and ``bad_type`` (a type other than ``string`` or ``number``).
    """
    positions = sorted(f.position for f in fields)
    if positions != list(range(len(fields))):
        return "position_gap"
    if any(f.name is None or f.name == "" or f.name != f.name.strip() for f in fields):
        return "padded_name"
    names = [f.name for f in fields]
    if len(set(names)) != len(names):
        return "duplicate_name"
    if any(f.kind not in ("string", "number") for f in fields):
        return "bad_type"
    return None


def load_positional_schema(field_specs: DataFrame, schema_name: str) -> list[Field]:
    """Read one named schema from a field-spec table and reject it if it is unusable."""
    rows = (field_specs.filter(F.col("schema_name") == schema_name)
            .select("position", "field_name", "field_type")
            .limit(MAX_SCHEMA_FIELDS + 1).collect())
    if not rows:
        raise SchemaError(f"schema {schema_name!r} not found")
    if len(rows) > MAX_SCHEMA_FIELDS:
        raise SchemaError(f"schema {schema_name!r} has more than {MAX_SCHEMA_FIELDS} fields")
    fields = sorted((Field(r.position, r.field_name, r.field_type) for r in rows),
                    key=lambda f: f.position)
    problem = schema_problem(fields)
    if problem:
        raise SchemaError(f"schema {schema_name!r} is invalid: {problem}")
    return fields


def read_field_specs(spark: SparkSession, path: str) -> DataFrame:
    """Read a field-spec table stored as Parquet."""
    return spark.read.parquet(path)


def flat_number_kind(name: str) -> str:
    """Spark type of a number field of the flat event layout."""
    return "double" if name in EVENT_FLAT_DOUBLE_FIELDS else "bigint"


def flat_event_type(fields: list[Field]) -> T.StructType:
    """Flat event table type: strings stay strings, numbers are bigint or double."""
    out = []
    for f in fields:
        if f.kind == "string":
            out.append(T.StructField(f.name, T.StringType()))
        elif flat_number_kind(f.name) == "double":
            out.append(T.StructField(f.name, T.DoubleType()))
        else:
            out.append(T.StructField(f.name, T.LongType()))
    return T.StructType(out)


ACTOR_TYPE = T.StructType([T.StructField(n, T.StringType()) for n in ACTOR_FIELDS])
GEO_TYPE = T.StructType([
    T.StructField("Type", T.IntegerType()),
    T.StructField("FullName", T.StringType()),
    T.StructField("CountryCode", T.StringType()),
    T.StructField("ADM1Code", T.StringType()),
    T.StructField("Lat", T.FloatType()),
    T.StructField("Long", T.FloatType()),
    T.StructField("FeatureID", T.IntegerType()),
])

# The 21-column nested event record, in file order.
NESTED_EVENT_TYPE = T.StructType([
    T.StructField("EventId", T.IntegerType()),
    T.StructField("Day", T.IntegerType()),
    T.StructField("MonthYear", T.IntegerType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("FractionDate", T.FloatType()),
    T.StructField("Actor1", ACTOR_TYPE),
    T.StructField("Actor2", ACTOR_TYPE),
    T.StructField("IsRootEvent", T.ByteType()),
    T.StructField("EventCode", T.StringType()),
    T.StructField("EventBaseCode", T.StringType()),
    T.StructField("EventRootCode", T.StringType()),
    T.StructField("QuadClass", T.IntegerType()),
    T.StructField("GoldsteinScale", T.FloatType()),
    T.StructField("NumMentions", T.IntegerType()),
    T.StructField("NumSources", T.IntegerType()),
    T.StructField("NumArticles", T.IntegerType()),
    T.StructField("AvgTone", T.FloatType()),
    T.StructField("Actor1Geo", GEO_TYPE),
    T.StructField("Actor2Geo", GEO_TYPE),
    T.StructField("ActionGeo", GEO_TYPE),
    T.StructField("DateAdded", T.StringType()),
])


def schema_paths(schema: T.StructType) -> list[tuple[str, str]]:
    """Every column of a table type as ``(path, type name)``, struct leaves as
    ``parent.child`` right after their parent."""
    out: list[tuple[str, str]] = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            out.append((f.name, "struct"))
            out.extend((f"{f.name}.{child}", t) for child, t in schema_paths(f.dataType))
        else:
            out.append((f.name, f.dataType.simpleString()))
    return out


def describe_schema(spark: SparkSession, field_specs: DataFrame) -> DataFrame:
    """List every field of the flat and nested event tables with its Spark type."""
    flat = flat_event_type(load_positional_schema(field_specs, EVENT_FLAT))
    rows = ([("flat", p, t) for p, t in schema_paths(flat)]
            + [("nested", p, t) for p, t in schema_paths(NESTED_EVENT_TYPE)])
    return spark.createDataFrame(rows, "schema string, path string, type string")


def schema_validation(field_specs: DataFrame) -> DataFrame:
    """Check every schema of a field-spec table and report the first problem of each.

    The checks run as one Spark aggregation per schema name, so a table holding many
    schemas never passes through the driver.
    """
    name = F.col("field_name")
    padded = name.isNull() | (name == "") | (name != F.trim(name)) | name.rlike(r"^\s|\s$")
    per_name = (field_specs.groupBy("schema_name", "field_name")
                .agg(F.count(F.lit(1)).alias("uses"),
                     F.count(F.lit(1)).alias("rows"),
                     F.max(padded.cast("int")).alias("padded"),
                     F.max((~F.col("field_type").isin("string", "number")
                            | F.col("field_type").isNull()).cast("int")).alias("bad_type"),
                     F.collect_set("position").alias("positions")))
    per_schema = (per_name.groupBy("schema_name")
                  .agg(F.sum("rows").alias("fields"),
                       F.max("padded").alias("padded"),
                       F.max((F.col("uses") > 1).cast("int")).alias("duplicate"),
                       F.max("bad_type").alias("bad_type"),
                       F.array_distinct(F.flatten(F.collect_list("positions")))
                       .alias("positions")))
    gap = ~((F.size("positions") == F.col("fields"))
            & (F.array_min("positions") == 0)
            & (F.array_max("positions") == F.col("fields") - 1))
    problem = (F.when(gap, "position_gap")
               .when(F.col("padded") == 1, "padded_name")
               .when(F.col("duplicate") == 1, "duplicate_name")
               .when(F.col("bad_type") == 1, "bad_type"))
    return (per_schema.select("schema_name", F.col("fields").cast("bigint").alias("fields"),
                              problem.alias("problem"))
            .select("schema_name", "fields", F.col("problem").isNull().alias("valid"),
                    "problem"))
