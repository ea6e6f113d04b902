"""Column builders that turn one raw tab-delimited line into typed values.

Everything here is a plain ``Column`` expression, so parsing stays inside whole-stage code
generation on the JVM: no row ever passes through Python.

Two readers share the same splitting rule and differ in how they treat bad values:

* the *flat* reader yields NULL for a missing field or a number that does not parse;
* the *nested* reader never yields NULL: a missing string is ``''`` and a number that does
  not parse, overflows or is missing is ``0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-token patterns for numbers. They end in \z, as $ would also match before a final line end.
INTEGER_TOKEN = r"^[+-]?[0-9]+\z"
DECIMAL_TOKEN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A 32-bit float token of the nested reader: a decimal literal, NaN or Infinity.
FLOAT_TOKEN = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"

TAB = "\t"


def split_fields(line: Column | str) -> Column:
    """Split a line at every tab, with no quoting or trimming, and drop trailing empty fields.

    A line that is empty or holds only tabs has no fields at all.
    """
    line = F.col(line) if isinstance(line, str) else line
    kept = F.rtrim(line, F.lit(TAB))
    return F.when(kept == "", F.array().cast("array<string>")).otherwise(F.split(kept, TAB, -1))


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (from 0) of a split line, or NULL when the line is shorter."""
    return F.get(fields, i)


def number_or_null(token: Column, kind: str = "double") -> Column:
    """Flat reader number: NULL unless the whole token is a number of the given kind.

    ``bigint`` accepts an optional sign and digits; ``double`` a decimal literal with
    optional fraction and exponent. Blanks around the token make it invalid.
    """
    if kind in ("bigint", "long"):
        return F.when(token.rlike(INTEGER_TOKEN), token.try_cast("bigint"))
    if kind == "double":
        return F.when(token.rlike(DECIMAL_TOKEN), token.try_cast("double"))
    raise ValueError(f"unknown number kind {kind!r}")


def string_or_empty(token: Column) -> Column:
    """Nested reader string: the text, or ``''`` when the field is missing."""
    return F.coalesce(token, F.lit(""))


def int_or_zero(token: Column) -> Column:
    """Nested reader 32-bit integer: a signed digit string within range, else 0."""
    return F.coalesce(F.when(token.rlike(INTEGER_TOKEN), token.try_cast("int")),
                      F.lit(0))


def float_or_zero(token: Column) -> Column:
    """Nested reader 32-bit float: outer blanks trimmed, a decimal literal, NaN or
    Infinity, else 0.0."""
    trimmed = F.trim(token)
    return F.coalesce(F.when(trimmed.rlike(FLOAT_TOKEN), trimmed.try_cast("float")),
                      F.lit(0.0).cast("float"))


def byte_or_zero(token: Column) -> Column:
    """Nested reader 8-bit integer: the low 8 bits of ``int_or_zero`` (300 becomes 44)."""
    n = int_or_zero(token).cast("bigint")
    return (F.pmod(n + F.lit(128), F.lit(256)) - F.lit(128)).cast("tinyint")


# Nested record layout: field names of an actor block and of a place block, in file order.
ACTOR_FIELDS = ["Code", "Name", "CountryCode", "KnownGroupCode", "EthnicCode",
                "Religion1Code", "Religion2Code", "Type1Code", "Type2Code", "Type3Code"]
GEO_FIELDS = ["Type", "FullName", "CountryCode", "ADM1Code", "Lat", "Long", "FeatureID"]


def actor_struct(fields: Column, start: int) -> Column:
    """Pack the 10 actor fields that begin at position ``start`` into a struct of strings."""
    return F.struct(*[string_or_empty(field(fields, start + k)).alias(name)
                      for k, name in enumerate(ACTOR_FIELDS)])


def geo_struct(fields: Column, start: int) -> Column:
    """Pack the 7 place fields that begin at position ``start`` into a struct."""
    f = [field(fields, start + k) for k in range(7)]
    return F.struct(int_or_zero(f[0]).alias("Type"),
                    string_or_empty(f[1]).alias("FullName"),
                    string_or_empty(f[2]).alias("CountryCode"),
                    string_or_empty(f[3]).alias("ADM1Code"),
                    float_or_zero(f[4]).alias("Lat"),
                    float_or_zero(f[5]).alias("Long"),
                    int_or_zero(f[6]).alias("FeatureID"))
