"""Data folders with a few made-up events."""

from __future__ import annotations

import os

from eventide.plans.flat_events_sql import EVENT_FLAT_LAYOUT


def flat_lines(spark, folder: str, *events: dict) -> str:
    """A data folder whose event lines hold the given fields (made up for the test)."""
    names = [name for name, _ in EVENT_FLAT_LAYOUT]
    lines = ["\t".join(str(event.get(name, "")) for name in names) for event in events]
    spark.createDataFrame([("2000.csv", line) for line in lines], "file_name string, line string"
                          ).write.parquet(os.path.join(folder, "event_lines.parquet"))
    spark.createDataFrame([("event_flat", i, name, "string" if kind == "string" else "number")
                           for i, (name, kind) in enumerate(EVENT_FLAT_LAYOUT)],
                          "schema_name string, position int, field_name string, field_type string"
                          ).write.parquet(os.path.join(folder, "field_specs.parquet"))
    return folder
