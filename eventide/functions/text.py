"""Text helpers: Unicode normalization of names and news-source hosts of URLs.

Spark SQL has no Unicode normalization function, so names are normalized by a vectorized
pandas UDF. Callers apply it to *distinct* names after a JVM-side pre-aggregation, so
Python sees each spelling once per task rather than once per event.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import ship_with_tasks

ship_with_tasks(__name__)


def _nfc(s):
    return None if s is None else unicodedata.normalize("NFC", s)


def _name_key(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).upper()


@F.pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each string."""
    return names.map(_nfc)


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Normalized name: NFC, outer white space trimmed, inner runs collapsed to one space,
    Unicode upper case. Quotes and backslashes are kept."""
    return names.map(_name_key)


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL: the text after the first ``://`` up to the first ``/``,
    ``?``, ``#`` or the end. NULL when the URL has no ``://``."""
    start = F.instr(url, "://")
    after = F.when(start > 0, url.substr(start + F.lit(3), F.length(url) + F.lit(1)))
    return F.lower(F.regexp_extract(after, r"^[^/?#]*", 0))
