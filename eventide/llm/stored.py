"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back. Later steps
    then start from files that survive the loss of any executor."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(documents: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others by their numbers inside one column ``kept``, so that
    no name of the caller's meets one that an operator adds."""
    rest = [F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(documents.columns) if c not in used]
    return documents.select(*used, F.struct(F.lit(True).alias("row"), *rest).alias("kept"))


def unpacked(rows: DataFrame, documents: DataFrame, *used: str) -> DataFrame:
    """Packed rows with the columns of ``documents`` again, in their order."""
    return rows.select(*[F.col(c) if c in used else F.col("kept").getField(str(i)).alias(c)
                         for i, c in enumerate(documents.columns)])
