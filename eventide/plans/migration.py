"""Moving the legacy JSON export into the flat event table.

The old converter put texts between quotes without escaping them, so a quote or a backslash in a
name makes a record invalid JSON. No JSON parser can read those records, but the keys come in a
known order: a value ends where the next key begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.parse import FIELDS_COL, positional_columns
from eventide.operators.schema import (
    EVENT_FLAT, Field, flat_event_type, flat_number_kind, load_positional_schema,
)
from eventide.plans.events import field_specs
from eventide.plans.formats import save_flat_parquet
from eventide.session import scratch_dir
from eventide.sources.storage import write_owned
from eventide.sources.tables import read_table


def values_by_key_order(record: Column, names: list[str]) -> Column:
    """The values of a record ``{"a":1,"b":"x"}`` as an array of texts, quotes included. Keys come
    in the order of ``names``, without gaps; a value ends at the first place where the next key
    follows, and the last one where the record ends."""
    first = f'{{"{names[0]}":'
    body = F.substring(record, F.lit(len(first) + 1), F.length(record) - len(first) - 1)
    start = F.struct(F.array().cast("array<string>").alias("values"), body.alias("rest"),
                     F.lit(True).alias("more"))

    def cut(state: Column, key: Column) -> Column:
        at = F.when(state["more"], F.position(key, state["rest"])).otherwise(0)
        found = at > 0
        value = F.left(state["rest"], at - 1)
        return F.struct(
            F.when(found, F.concat(state["values"], F.array(value))).otherwise(state["values"])
            .alias("values"),
            F.when(found, F.substring(state["rest"], at + F.length(key), F.length(state["rest"])))
            .otherwise(state["rest"]).alias("rest"), found.alias("more"))

    keys = F.array(*[F.lit(f',"{name}":') for name in names[1:]])
    read = F.aggregate(keys, start, cut, lambda end: F.concat(end["values"], F.array(end["rest"])))
    return F.when(record == "{}", F.array().cast("array<string>")).otherwise(read)


def with_export_values(export: DataFrame, fields: list[Field]) -> DataFrame:
    """The lines of an export with the texts of their fields, without outer quotes, and the
    ``reason`` why a line is not of the converter's form, or null."""
    names = [f.name for f in fields]
    texts = F.array(*[F.lit(f.kind == "string") for f in fields])
    line = F.col("line")
    formed = (line == "{}") | (line.startswith(f'{{"{names[0]}":') & line.endswith("}"))

    def quoted(value: Column) -> Column:
        return (F.length(value) > 1) & value.startswith('"') & value.endswith('"')

    def given(values: Column, body) -> Column:
        return F.zip_with(values, F.slice(texts, 1, F.size(values)), body)

    # A generator's output is computed once, however many columns read it.
    read = export.select("*", F.inline(F.array(F.struct(
        F.when(formed, values_by_key_order(line, names)).alias("_values")))))
    bare = F.exists(given(F.col("_values"), lambda v, text: text & ~quoted(v)), lambda bad: bad)
    plain = given(F.col("_values"), lambda v, text: F.when(
        text, F.substring(v, F.lit(2), F.length(v) - 2)).otherwise(v))
    return read.select("*", F.inline(F.array(F.struct(
        plain.alias(FIELDS_COL), F.when(F.col("_values").isNull(), "not a record of the converter")
        .when(bare, "a text without quotes").alias("reason"))))).drop("_values")


def migrate_json_export(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Move the legacy JSON export into the flat event table, with the records that the old
    converter wrote as invalid JSON.

    Returns ``file_name`` and the flat event columns, one row per record, as saved in
    ``out_dir/events``. Texts are as they went in, omitted fields are NULL, and so are numbers that
    are none. Lines of another form are saved in ``out_dir/left_out`` with the reason.
    """
    root = (out_dir or scratch_dir(spark, "migrated-export")).rstrip("/")
    fields = load_positional_schema(field_specs(spark, data_dir), EVENT_FLAT)
    rows = with_export_values(read_table(spark, data_dir, "event_json"), fields)
    left_out = rows.where("reason IS NOT NULL").select("file_name", "line", "reason")
    write_owned(lambda mode: left_out.write.mode(mode).parquet(f"{root}/left_out"),
                f"{root}/left_out", "left-out-records")
    save_flat_parquet(rows.where("reason IS NULL").select(
        "file_name", *positional_columns(fields, flat_number_kind)), f"{root}/events")
    schema = flat_event_type(fields)
    return (spark.read.schema(flat_event_type(fields).add("file_name", "string"))
            .parquet(f"{root}/events").select("file_name", *schema.fieldNames()))
