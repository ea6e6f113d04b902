"""Parquet tables kept as numbered, immutable versions.

Each version is a complete Parquet folder ``<root>/v<number>``. A version counts only once
Spark's commit has written its ``_SUCCESS`` marker, so a job that dies half-way leaves no
visible version, and readers always see the latest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.storage import OWNER_MARKER, exists, list_names, mark_output, read_text

PREFIX = "v"
KIND = "versioned-table"


def _number(name: str) -> int | None:
    if name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
        return int(name[len(PREFIX):])
    return None


def versions(root: str) -> list[int]:
    """Complete versions of a table, oldest first."""
    out = []
    for name in list_names(root):
        n = _number(name)
        if n is not None and exists(f"{root.rstrip('/')}/{name}/_SUCCESS"):
            out.append(n)
    return sorted(out)


def version_path(root: str, n: int) -> str:
    """Folder of version ``n`` of the table at ``root``."""
    return f"{root.rstrip('/')}/{PREFIX}{n:08d}"


def latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest complete version, or None for an empty table."""
    vs = versions(root)
    return spark.read.parquet(version_path(root, vs[-1])) if vs else None


def commit(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version and return its number.

    The table root is marked as a versioned table on first use; a root holding anything
    else is refused. Complete versions are never rewritten; only an incomplete folder left
    by a failed commit of this table (no ``_SUCCESS``) is replaced.
    """
    if not exists(root):
        mark_output(root, KIND)
    elif read_text(f"{root.rstrip('/')}/{OWNER_MARKER}") != KIND:
        raise FileExistsError(f"{root} is not a versioned table of this library")
    vs = versions(root)
    n = (vs[-1] + 1) if vs else 1
    path = version_path(root, n)
    df.write.mode("overwrite" if exists(path) else "errorifexists").parquet(path)
    return n
