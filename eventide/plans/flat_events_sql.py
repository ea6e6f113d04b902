"""Reference SQL (DuckDB dialect) for the flat parse of raw event lines.

The reports in this package carry reference SQL that states, without Spark, what each
report returns. They all start from ``flat_events``: every row of the ``event_lines`` table
split at tabs, trailing empty fields dropped, typed by the flat event layout. The layout is
spelled out here on its own, independent of the Spark reader, so that the two check each
other.
"""

from __future__ import annotations

# The flat event layout: field names in file order, with their flat types.
EVENT_FLAT_LAYOUT = [
    ("EventId", "bigint"), ("Day", "bigint"), ("MonthYear", "bigint"), ("Year", "bigint"),
    ("FractionDate", "double"),
    ("Actor1Code", "string"), ("Actor1Name", "string"), ("Actor1CountryCode", "string"),
    ("Actor1KnownGroupCode", "string"), ("Actor1EthnicCode", "string"),
    ("Actor1Religion1Code", "string"), ("Actor1Religion2Code", "string"),
    ("Actor1Type1Code", "string"), ("Actor1Type2Code", "string"), ("Actor1Type3Code", "string"),
    ("Actor2Code", "string"), ("Actor2Name", "string"), ("Actor2CountryCode", "string"),
    ("Actor2KnownGroupCode", "string"), ("Actor2EthnicCode", "string"),
    ("Actor2Religion1Code", "string"), ("Actor2Religion2Code", "string"),
    ("Actor2Type1Code", "string"), ("Actor2Type2Code", "string"), ("Actor2Type3Code", "string"),
    ("IsRootEvent", "bigint"), ("EventCode", "string"), ("EventBaseCode", "string"),
    ("EventRootCode", "string"), ("QuadClass", "bigint"), ("GoldsteinScale", "double"),
    ("NumMentions", "bigint"), ("NumSources", "bigint"), ("NumArticles", "bigint"),
    ("AvgTone", "double"),
    ("Actor1Geo_Type", "bigint"), ("Actor1Geo_FullName", "string"),
    ("Actor1Geo_CountryCode", "string"), ("Actor1Geo_ADM1Code", "string"),
    ("Actor1Geo_Lat", "double"), ("Actor1Geo_Long", "double"), ("Actor1Geo_FeatureID", "bigint"),
    ("Actor2Geo_Type", "bigint"), ("Actor2Geo_FullName", "string"),
    ("Actor2Geo_CountryCode", "string"), ("Actor2Geo_ADM1Code", "string"),
    ("Actor2Geo_Lat", "double"), ("Actor2Geo_Long", "double"), ("Actor2Geo_FeatureID", "bigint"),
    ("ActionGeo_Type", "bigint"), ("ActionGeo_FullName", "string"),
    ("ActionGeo_CountryCode", "string"), ("ActionGeo_ADM1Code", "string"),
    ("ActionGeo_Lat", "double"), ("ActionGeo_Long", "double"), ("ActionGeo_FeatureID", "bigint"),
    ("DATEADDED", "string"), ("SOURCEURL", "string"),
]

_INT_RE = "[+-]?[0-9]+"
_DEC_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def flat_column_sql(i: int, name: str, kind: str) -> str:
    """DuckDB expression typing field ``i`` of the split line as the flat reader does."""
    cell = f"f[{i + 1}]"
    if kind == "string":
        return f'{cell} AS "{name}"'
    if kind == "bigint":
        return (f"CASE WHEN regexp_full_match({cell}, '{_INT_RE}') "
                f'THEN TRY_CAST({cell} AS BIGINT) END AS "{name}"')
    return (f"CASE WHEN regexp_full_match({cell}, '{_DEC_RE}') "
            f'THEN TRY_CAST({cell} AS DOUBLE) END AS "{name}"')


SPLIT_LINES_SQL = (
    "split_lines AS (SELECT file_name, line, "
    "CASE WHEN rtrim(line, chr(9)) = '' THEN CAST([] AS VARCHAR[]) "
    "ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f FROM event_lines)"
)

FLAT_EVENTS_SQL = (
    SPLIT_LINES_SQL + ", flat_events AS (SELECT file_name, line, "
    + ", ".join(flat_column_sql(i, n, k) for i, (n, k) in enumerate(EVENT_FLAT_LAYOUT))
    + " FROM split_lines)"
)


def with_flat_events(select_sql: str) -> str:
    """Prefix a query over ``flat_events`` with the flat parse of ``event_lines``."""
    return f"WITH {FLAT_EVENTS_SQL} {select_sql}"
