"""Shared inputs of the event reports: the raw lines and their flat parse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.parse import flat_events, read_events_nested
from eventide.sources.tables import read_table


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event lines: ``file_name, line``, one row per physical line of a file."""
    return read_table(spark, data_dir, "event_lines")


def field_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positional schemas of the event layouts."""
    return read_table(spark, data_dir, "field_specs")


def flat_event_table(spark: SparkSession, data_dir: str,
                     keep: list[str] | None = None) -> DataFrame:
    """Flat parse of every event line; repeated lines count every time."""
    return flat_events(event_lines(spark, data_dir), field_specs(spark, data_dir), keep=keep)


def nested_event_table(spark: SparkSession, data_dir: str,
                       keep: list[str] | None = None) -> DataFrame:
    """Nested parse of every event line, 21 columns, no NULLs."""
    return read_events_nested(event_lines(spark, data_dir), keep=keep)


def present(c: str) -> Column:
    """A code that is neither NULL nor empty."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def count_rows() -> Column:
    """Count of rows, NULLs included."""
    return F.count(F.lit(1))


def count_when(cond: Column) -> Column:
    """Count of rows for which ``cond`` is true."""
    return F.count(F.when(cond, F.lit(1)))
