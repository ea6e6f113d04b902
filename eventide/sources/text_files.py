"""Raw event files on any storage Spark reads (local disk, HDFS, S3), plain or compressed.

File names start with the year of their events: yearly ``YYYY.csv[.gz]`` files and monthly
``YYYYMM.csv[.gz]`` files, or per-year folders ``YYYY/`` of repacked archives. A year range
is selected by file name alone, with one glob per year.

Gzip files do not split, so a large gzip file is read by one task; ``scan_text`` can spread
the lines over more partitions before parsing when the caller asks for it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST_YEAR = 1979


def scan_text(spark: SparkSession, paths: str | list[str],
              min_partitions: int | None = None) -> DataFrame:
    """Every line of the files under the given paths or globs, with its bare file name.

    A line ends at a newline, a carriage return or both, so a carriage return at the end of
    a line is not part of it. Empty lines are rows; nothing is trimmed or parsed.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = (spark.read.option("recursiveFileLookup", "true").text(paths)
             .select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("value").alias("line")))
    if min_partitions and lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(min_partitions)
    return lines


def check_year_range(prefix: str, start_year: int, end_year: int) -> None:
    """Reject arguments the year-range loader cannot serve."""
    if not prefix.endswith("/"):
        raise ValueError("prefix must end with '/'")
    if end_year < start_year:
        raise ValueError(f"end year {end_year} is before start year {start_year}")
    if start_year < FIRST_YEAR:
        raise ValueError(f"the first year of the event archive is {FIRST_YEAR}")


def year_globs(prefix: str, start_year: int, end_year: int) -> list[str]:
    """One glob per year of the inclusive range: ``{prefix}{year}*``."""
    check_year_range(prefix, start_year, end_year)
    return [f"{prefix}{year}*" for year in range(start_year, end_year + 1)]


def scan_year_range(spark: SparkSession, prefix: str, start_year: int, end_year: int,
                    min_partitions: int | None = None) -> DataFrame:
    """Lines of the files whose names start with a year in ``[start_year, end_year]``.

    The selection is by file name only; the years inside the lines play no part. A year
    without any file fails, naming the year.
    """
    globs = year_globs(prefix, start_year, end_year)
    try:
        return scan_text(spark, globs, min_partitions)
    except AnalysisException:
        for year, glob in zip(range(start_year, end_year + 1), globs):
            try:
                spark.read.text(glob)
            except AnalysisException as exc:
                raise FileNotFoundError(f"no event file for year {year} ({glob})") from exc
        raise


def select_year_range(lines: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Rows of a lines table whose ``file_name`` starts with a year in the range: the same
    selection as ``scan_year_range``, applied to lines already in a table."""
    if end_year < start_year:
        raise ValueError(f"end year {end_year} is before start year {start_year}")
    year = F.substring("file_name", 1, 4)
    return lines.filter(year.rlike("^[0-9]{4}$")
                        & year.cast("int").between(start_year, end_year))
