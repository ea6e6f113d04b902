"""Small filesystem helpers for folders that jobs manage themselves (table versions, progress
markers). They use the filesystems of the running Spark session, so a path means the same here as
in ``spark.read``: one without a scheme lies on Spark's default filesystem."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(path: str):
    """The filesystem of a path, and the path in it."""
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def qualified(path: str) -> str:
    """The path with its scheme, for tasks that open it without Spark."""
    filesystem, found = _fs(path)
    return filesystem.makeQualified(found).toString()


def s3_uri(path: str) -> str:
    """A URI with Spark's names for S3 replaced by the common one."""
    scheme, sep, rest = path.partition("://")
    return f"s3://{rest}" if sep and scheme in ("s3a", "s3n") else path


def exists(path: str) -> bool:
    """Whether a file or folder exists."""
    filesystem, found = _fs(path)
    return filesystem.exists(found)


def list_names(path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it does not exist."""
    filesystem, found = _fs(path)
    if not filesystem.exists(found):
        return []
    return sorted(entry.getPath().getName() for entry in filesystem.listStatus(found))


def write_text(path: str, text: str) -> None:
    """Write a small text file (markers), creating parent folders."""
    filesystem, found = _fs(path)
    _fill(filesystem.create(found, True), text)


def publish_text(path: str, text: str) -> None:
    """Write a new small text file that gets its name only when it is complete. A file of that
    name is an error, so of two writers one loses."""
    filesystem, final = _fs(path)
    folder, name = path.rpartition("/")[::2]
    _, draft = _fs(f"{folder}/.{name}.{uuid.uuid4().hex}")
    _fill(filesystem.create(draft, False), text)
    if filesystem.exists(final) or not filesystem.rename(draft, final):
        filesystem.delete(draft, False)
        raise FileExistsError(path)


def _fill(out, text: str) -> None:
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(path: str) -> str | None:
    """Contents of a small text file, or None when it is missing."""
    filesystem, found = _fs(path)
    if not filesystem.exists(found):
        return None
    data = filesystem.open(found)
    try:
        return bytes(data.readAllBytes()).decode("utf-8")
    finally:
        data.close()


OWNER_MARKER = "_WRITTEN_BY_EVENTIDE"


def mark_output(path: str, kind: str) -> None:
    """Mark a folder as written by this library for ``kind`` output."""
    write_text(f"{path.rstrip('/')}/{OWNER_MARKER}", kind)


def write_owned(writer, path: str, kind: str) -> None:
    """Run ``writer(mode)``, a DataFrame writer call, without touching data of others.

    A missing folder is written fresh. What this library wrote to ``path`` as the same ``kind``
    is replaced, so a rerun overwrites its own copy. A file beside the folder holds the mark of
    the output, and a finished folder holds it too: a folder that somebody put in its place lacks
    the mark and is refused. So is any other existing folder, except for what a write that was
    stopped has left, which is empty or holds Spark's temporary files.
    """
    path = path.rstrip("/")
    beside, inside = f"{path}{OWNER_MARKER}", f"{path}/{OWNER_MARKER}"
    mark = read_text(beside) or ""
    ours = mark.startswith(f"{kind} ")
    if exists(path):
        names = list_names(path)
        stopped = OWNER_MARKER not in names and (not names or "_temporary" in names)
        if not ours or not (stopped or read_text(inside) == mark):
            raise FileExistsError(f"{path} exists and was not written by this library as {kind}")
        mode = "overwrite"
    else:
        mode = "errorifexists"
    if not ours:
        mark = f"{kind} {uuid.uuid4().hex}"
        write_text(beside, mark)
    try:
        writer(mode)
    finally:
        if exists(path):
            write_text(inside, mark)
