"""What the text classifiers share: reading a bounded labelled sample and naming the rows
that are held out of training."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column,
                    per_class: int, max_chars: int) -> pd.DataFrame:
    """Distinct texts with a 0/1 ``label``: at most ``per_class`` of each class.

    Only labels that satisfy ``learn`` are read. Ids with contradicting labels are left out.
    The choice is by a hash of the id, so a rerun takes the same rows. Texts are whole, as their
    labels are. A class whose chosen texts have more than ``max_chars`` characters together goes
    without the longest of them, which bounds what reaches the driver.
    """
    agreed = (labels.where(learn & F.col(label).isin(0, 1)).groupBy("doc_id")
              .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("_most"))
              .where(F.col("label") == F.col("_most")).select("doc_id", "label"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = [agreed.where(F.col("label") == c).orderBy(order, "doc_id").limit(per_class)
              for c in (0, 1)]
    upto = Window.partitionBy("label").orderBy(F.length("text"), "doc_id", F.xxhash64("text"))
    texts = (documents.select("doc_id", "text").where(F.length("text") <= max_chars)
             .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").distinct()
             .withColumn("_chars", F.sum(F.length("text")).over(
                 upto.rowsBetween(Window.unboundedPreceding, 0)))
             .where(F.col("_chars") <= max_chars).drop("_chars"))
    rows = pd.DataFrame([r.asDict() for r in texts.toLocalIterator()],
                        columns=["doc_id", "text", "label"])
    return (rows.sort_values(["doc_id", "text"]).drop_duplicates("text")
            .reset_index(drop=True))
