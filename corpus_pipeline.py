"""From raw documents to training sequences.

Documents that are toxic go, lines that repeat go, one document of each group of near duplicates
stays, the sources are mixed to their target weights, and the result is packed into sequences.
Each stage reads what its predecessor has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.line_dedup import without_repeated_lines
from eventide.llm.mixing import mixed_documents
from eventide.llm.near_duplicates import without_near_duplicates
from eventide.llm.packing import packed_sequences
from eventide.llm.stored import stored
from eventide.llm.toxicity import add_toxicity, fit_toxicity
from eventide.sources.tables import read_table


def _with_size(documents: DataFrame) -> DataFrame:
    """Bring ``n_chars``, where there is such a column, in line with a changed text."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"]
                                                                 .dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity is below 0.5. The labels of ``sf_dir`` train the score."""
    model = fit_toxicity(read_table(spark, sf_dir, "documents"),
                         read_table(spark, sf_dir, "labels"))
    return add_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of the texts that repeat an earlier line. All documents stay."""
    return _with_size(without_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take as much of each source as its weight asks for; a document may be taken twice."""
    return _with_size(mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir`` and return the sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
