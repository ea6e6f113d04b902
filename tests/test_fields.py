"""Field-level parsing: splitting, flat and nested conversions, golden nested rows."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from eventide.functions.fields import (
    byte_or_zero, float_or_zero, int_or_zero, number_or_null, split_fields,
)
from eventide.operators.parse import read_events_flat, read_events_nested, read_tsv
from eventide.operators.schema import Field


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


# Token, int, float, byte as the nested reader must read them.
DEFAULTING = [
    ("12", 12, 12.0, 12),
    ("+5", 5, 5.0, 5),
    ("007", 7, 7.0, 7),
    (" 5", 0, 5.0, 0),
    ("1.5", 0, 1.5, 0),
    ("1e3", 0, 1000.0, 0),
    ("300", 300, 300.0, 44),
    ("2147483648", 0, 2147483648.0, 0),
    ("NaN", 0, float("nan"), 0),
    ("inf", 0, 0.0, 0),
    ("nan", 0, 0.0, 0),
    ("US", 0, 0.0, 0),
    ("", 0, 0.0, 0),
    (None, 0, 0.0, 0),
    ("-Infinity", 0, float("-inf"), 0),
    ("-129", -129, -129.0, 127),
]


def test_nested_number_defaults(spark):
    tokens = [t for t, *_ in DEFAULTING]
    ints = _one_column(spark, tokens, int_or_zero)
    floats = _one_column(spark, tokens, float_or_zero)
    bytes_ = _one_column(spark, tokens, byte_or_zero)
    for (tok, i, f, b), gi, gf, gb in zip(DEFAULTING, ints, floats, bytes_):
        assert gi == i, tok
        assert gb == b, tok
        assert (math.isnan(gf) and math.isnan(f)) or gf == pytest.approx(f), tok


def test_flat_numbers_are_null_unless_whole_token(spark):
    tokens = ["12", "+5", "007", " 5", "12 ", "1.5", "1e3", "NaN", "inf", "US", "-", "N/A",
              "0x1F", "", None, "-2.5E-3"]
    longs = _one_column(spark, tokens, lambda c: number_or_null(c, "bigint"))
    doubles = _one_column(spark, tokens, lambda c: number_or_null(c, "double"))
    assert longs == [12, 5, 7, None, None, None, None, None, None, None, None, None, None,
                     None, None, None]
    assert doubles == [12.0, 5.0, 7.0, None, None, 1.5, 1000.0, None, None, None, None, None,
                       None, None, None, -0.0025]


def test_split_drops_trailing_empty_fields(spark):
    lines = ["a\tb", "a\t\tb\t\t", "", "\t\t\t", "\ta", "a\t\r"]
    got = _one_column(spark, lines, split_fields)
    assert got == [["a", "b"], ["a", "", "b"], [], [], ["", "a"], ["a", "\r"]]


GENERIC = [Field(0, "id", "number"), Field(1, "s", "string"), Field(2, "n", "number"),
           Field(3, "t", "string")]


def test_generic_reader_edge_cases(spark):
    lines = ["1\ta\t2.5\tz", "2\t\t\tz", "3\tb\t\t", "4\tb", '5\t"q\t1\tz', "6\tc\tx\tz",
             "7\tc\t1\tz\textra", "8\t a \t1\tz", "", "\t\t\t"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in read_tsv(df, GENERIC).collect()]
    assert got == [
        (1.0, "a", 2.5, "z"), (2.0, "", None, "z"), (3.0, "b", None, None),
        (4.0, "b", None, None), (5.0, '"q', 1.0, "z"), (6.0, "c", None, "z"),
        (7.0, "c", 1.0, "z"), (8.0, " a ", 1.0, "z"), (None, None, None, None),
        (None, None, None, None),
    ]


# Three made-up lines in the event layout ('|' stands for a tab): an all-empty first actor,
# codes with leading zeros, a negative score and defaulted coordinates.
GOLDEN = [
    "0|19790101|197901|1979|1979.0027|||||||||||AFR|AFRICA|AFR||||||||1|040|040|04|1|1.0|9|1|9|"
    "5.5263157|0|||||||0|||||||0|||||||20130203",
    "1|19790101|197901|1979|1979.0027|||||||||||AGR|FARMER||||||AGR|||1|030|030|03|1|4.0|10|1|"
    "10|10.979228|0|||||||1|Nigeria|NI|NI|10.0|8.0||1|Nigeria|NI|NI|10.0|8.0||20130203",
    "2|19790101|197901|1979|1979.0027|||||||||||AGR|FARMER||||||AGR|||1|100|100|10|3|-5.0|10|1|"
    "10|10.979228|0|||||||1|Nigeria|NI|NI|10.0|8.0||1|Nigeria|NI|NI|10.0|8.0||20130203",
]


def test_golden_nested_rows(spark):
    df = spark.createDataFrame([(g.replace("|", "\t"),) for g in GOLDEN], "line string")
    rows = read_events_nested(df).orderBy("EventId").collect()
    first, second, third = rows
    assert first.EventId == 0 and first.Day == 19790101 and first.Year == 1979
    assert first.FractionDate == pytest.approx(1979.0027, abs=1e-3)
    assert first.Actor1.Code == "" and first.Actor2.Code == "AFR" and first.Actor2.Name == "AFRICA"
    assert first.EventCode == "040" and first.EventRootCode == "04"
    assert first.AvgTone == pytest.approx(5.5263157, rel=1e-6)
    assert first.ActionGeo.Lat == 0.0 and first.ActionGeo.FullName == ""
    assert second.ActionGeo.FullName == "Nigeria" and second.ActionGeo.Lat == 10.0
    assert second.Actor2.Type1Code == "AGR" and second.IsRootEvent == 1
    assert third.EventBaseCode == "100" and third.GoldsteinScale == -5.0
    assert third.QuadClass == 3 and third.DateAdded == "20130203"


def _all_leaves_present(row) -> bool:
    for v in row:
        if v is None:
            return False
        if hasattr(v, "asDict") and not _all_leaves_present(v):
            return False
    return True


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("\t 0123456789.-+eENa\"\\xé")),
                        max_size=80), min_size=1, max_size=30))
def test_readers_keep_one_row_per_line(spark, lines):
    """For arbitrary lines both readers give one row per line, and the nested reader
    never yields NULL."""
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    fields = [Field(i, f"c{i}", "number" if i % 2 else "string") for i in range(58)]
    assert read_events_flat(df, fields).count() == len(lines)
    nested = read_events_nested(df).collect()
    assert len(nested) == len(lines)
    assert all(_all_leaves_present(r) for r in nested)


def test_flat_table_has_the_declared_columns_and_types(spark, small_dir):
    from eventide.plans.events import flat_event_table
    from eventide.plans.flat_events_sql import EVENT_FLAT_LAYOUT
    schema = flat_event_table(spark, small_dir).schema
    assert [(f.name, f.dataType.simpleString()) for f in schema.fields] == EVENT_FLAT_LAYOUT


def test_nested_table_has_the_declared_type(spark):
    from eventide.operators.schema import NESTED_EVENT_TYPE
    df = spark.createDataFrame([("1\t2",)], "line string")
    got = read_events_nested(df).schema
    assert [(f.name, f.dataType.simpleString()) for f in got.fields] == \
        [(f.name, f.dataType.simpleString()) for f in NESTED_EVENT_TYPE.fields]


def test_a_final_line_end_is_not_part_of_a_number(spark):
    from pyspark.sql import functions as F

    from eventide.functions.fields import int_or_zero, number_or_null
    row = spark.createDataFrame([("5\r",)], "t string").select(
        number_or_null(F.col("t"), "bigint"), number_or_null(F.col("t")),
        int_or_zero(F.col("t"))).first()
    assert tuple(row) == (None, None, 0)
