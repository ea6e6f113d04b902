"""Parsers from raw lines to typed event tables.

Each parser is one projection over a DataFrame of lines: the line is split once into an
array column, and every output column reads one element of it. Catalyst prunes the
projections of columns a query does not use, so a report that needs three fields pays for
three conversions, not 58.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.fields import (
    actor_struct, byte_or_zero, field, float_or_zero, geo_struct, int_or_zero,
    number_or_null, split_fields, string_or_empty,
)
from eventide.operators.schema import (
    EVENT_FLAT, Field, flat_number_kind, load_positional_schema,
)

FIELDS_COL = "_fields"


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the split fields of each line as an array column.

    The array is emitted by a one-row generator (``inline`` of a one-element array). A
    filter on a parsed field then stays above the split: Catalyst cannot push it below a
    generator's output, whereas through a plain projection it would inline the split into
    every predicate and split each line once per predicate plus once more for the output
    (three times slower on filtered reports). Filters on the other input columns, such as
    the file name, are still pushed down to the scan.
    """
    split = F.struct(split_fields(F.col(line_col)).alias(FIELDS_COL))
    return lines.select("*", F.inline(F.array(split)))


def positional_columns(fields: list[Field], number_kind=lambda name: "double",
                       source: Column | None = None) -> list[Column]:
    """Typed columns for a positional schema over the split-fields column.

    A missing field is NULL, a string is its text (``''`` included) and a number is NULL
    unless its whole text is a number of the kind that ``number_kind(name)`` returns.
    """
    arr = F.col(FIELDS_COL) if source is None else source
    cols = []
    for f in fields:
        token = field(arr, f.position)
        if f.kind == "string":
            cols.append(token.alias(f.name))
        else:
            cols.append(number_or_null(token, number_kind(f.name)).alias(f.name))
    return cols


def read_tsv(lines: DataFrame, fields: list[Field], line_col: str = "line",
             keep: list[str] | None = None) -> DataFrame:
    """Generic reader: type tab-delimited lines by position with a caller's schema.

    Every number is a double. One row per input line; an empty line gives all NULLs.
    """
    keep = keep or []
    return with_fields(lines, line_col).select(*keep, *positional_columns(fields))


def read_events_flat(lines: DataFrame, fields: list[Field], line_col: str = "line",
                     keep: list[str] | None = None) -> DataFrame:
    """Flat event reader: the 58-column event table with NULL for blank or bad numbers.

    ``keep`` names input columns (such as ``file_name`` or the raw line) to carry along in
    front of the parsed ones.
    """
    keep = keep or []
    return with_fields(lines, line_col).select(
        *keep, *positional_columns(fields, flat_number_kind))


def flat_events(lines: DataFrame, field_specs: DataFrame, line_col: str = "line",
                keep: list[str] | None = None) -> DataFrame:
    """Flat event table over lines, typed by the ``event_flat`` schema of a spec table."""
    return read_events_flat(lines, load_positional_schema(field_specs, EVENT_FLAT),
                            line_col, keep)


def nested_columns(source: Column | None = None) -> list[Column]:
    """The 21 columns of the nested event record, none of which is ever NULL."""
    f = F.col(FIELDS_COL) if source is None else source

    def s(i):
        return string_or_empty(field(f, i))

    def n(i):
        return int_or_zero(field(f, i))

    def x(i):
        return float_or_zero(field(f, i))

    return [
        n(0).alias("EventId"), n(1).alias("Day"), n(2).alias("MonthYear"), n(3).alias("Year"),
        x(4).alias("FractionDate"),
        actor_struct(f, 5).alias("Actor1"), actor_struct(f, 15).alias("Actor2"),
        byte_or_zero(field(f, 25)).alias("IsRootEvent"),
        s(26).alias("EventCode"), s(27).alias("EventBaseCode"), s(28).alias("EventRootCode"),
        n(29).alias("QuadClass"), x(30).alias("GoldsteinScale"),
        n(31).alias("NumMentions"), n(32).alias("NumSources"), n(33).alias("NumArticles"),
        x(34).alias("AvgTone"),
        geo_struct(f, 35).alias("Actor1Geo"), geo_struct(f, 42).alias("Actor2Geo"),
        geo_struct(f, 49).alias("ActionGeo"),
        s(56).alias("DateAdded"),
    ]


def read_events_nested(lines: DataFrame, line_col: str = "line",
                       keep: list[str] | None = None) -> DataFrame:
    """Nested event reader: one 21-column record per line, never failing or dropping one."""
    keep = keep or []
    return with_fields(lines, line_col).select(*keep, *nested_columns())
