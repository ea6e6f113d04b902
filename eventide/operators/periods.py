"""A saved table whose periods are replaced one at a time.

Every load is written to a folder of its own, split by period, and is never changed again. A
manifest, a small file, says from which load each period is read. It is written last: a run that is
stopped before leaves the table as it was, and readers that began earlier keep their files. Loads
that no manifest names any more stay until somebody removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.sources.storage import list_names, publish_text, read_text

MANIFESTS = "_manifests"


def manifest(root: str) -> tuple[int, dict[str, dict]]:
    """Number and content of the newest manifest: for each period its ``load`` and what is known
    of its origin. A table that was never saved has number 0."""
    names = [n for n in list_names(f"{root}/{MANIFESTS}") if n.endswith(".json") and n[0] != "."]
    if not names:
        return 0, {}
    newest = max(names)
    return int(newest.partition(".")[0]), json.loads(read_text(f"{root}/{MANIFESTS}/{newest}"))


def replace_periods(rows: DataFrame, root: str, origins: dict[str, dict]) -> None:
    """Save ``rows``, which have a column ``period``, in place of what the table at ``root`` holds
    for the periods of ``origins``; all other periods stay. Of two runs at once, the later one
    fails and changes nothing.

    Rows are dealt out by period first, and adaptive execution splits a large one over several
    tasks, so a period gets few files of useful size.
    """
    number, periods = manifest(root)
    load = uuid.uuid4().hex[:12]
    # The letter keeps empty names and names that look like numbers as they are.
    parts = rows.withColumn("part", F.concat(F.lit("p"), "period")).hint("rebalance", "part")
    parts.write.partitionBy("part").option("compression", "zstd").parquet(f"{root}/load={load}")
    periods |= {period: {"load": load, **origin} for period, origin in origins.items()}
    publish_text(f"{root}/{MANIFESTS}/{number + 1:08d}.json", json.dumps(periods, indent=1))


def read_periods(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current rows of the table at ``root``. Only folders of current periods are read."""
    loads: dict[str, list[str]] = {}
    for period, origin in manifest(root)[1].items():
        loads.setdefault(origin["load"], []).append(f"p{period}")
    if not loads:
        return spark.createDataFrame([], schema)
    current = F.lit(False)
    for load, parts in loads.items():
        current = current | ((F.col("load") == load) & F.col("part").isin(parts))
    folders = T.StructType([*schema, T.StructField("load", T.StringType()),
                            T.StructField("part", T.StringType())])
    return (spark.read.schema(folders).option("basePath", root)
            .parquet(*[f"{root}/load={load}" for load in loads])
            .where(current).select(*schema.fieldNames()))
