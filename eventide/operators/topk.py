"""Top-k reports that keep every row tied at the cut.

``rank`` is 1 plus the number of rows with a strictly larger measure, and every row with
``rank <= k`` is returned. The plan never sorts the whole input into one partition:

1. the k-th largest measure is found with a bounded top-k (``TakeOrderedAndProject`` keeps
   k rows per partition) and used as a scalar threshold;
2. rows at or above the threshold are kept; they hold at most k distinct measure values;
3. ranks are computed over those distinct values (at most k rows) and joined back with a
   broadcast, whose size is bounded by k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, measure: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose rank by descending ``measure`` is at most ``k``.

    Rows with a NULL measure are left out.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valued = df.filter(F.col(measure).isNotNull())
    threshold = (valued.select(measure).orderBy(F.col(measure).desc()).limit(k)
                 .agg(F.min(measure)).scalar())
    kept = valued.filter(F.col(measure) >= threshold)
    # At most k distinct values sit at or above the k-th largest value.
    per_value = kept.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.orderBy(F.col(measure).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranks = per_value.select(
        measure,
        (F.coalesce(F.sum("_n").over(ordered), F.lit(0)) - F.col("_n") + 1)
        .cast("int").alias(rank_col))
    return kept.join(F.broadcast(ranks), measure).filter(F.col(rank_col) <= k)
