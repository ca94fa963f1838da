"""Loose dates in listings: years and release dates from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_space

_YEAR = r"^([0-9]{4})$"
_DATE = r"^([0-9]{4})([-/.])([0-9]{2})\2([0-9]{2})$"
_RELEASE = r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})$"


def _valid_date(text: Column, pattern: str) -> Column:
    y = F.regexp_extract(text, pattern, 1)
    m = F.regexp_extract(text, pattern, 3)
    d = F.regexp_extract(text, pattern, 4)
    iso = F.concat_ws("-", y, m, d)
    return F.when(text.rlike(pattern) & (y != "0000"), F.try_to_date(iso, "yyyy-MM-dd"))


def year_of(col: Column) -> Column:
    """Year of a loose date: 'YYYY', or 'YYYY?MM?DD' with one separator of
    '-', '/' or '.' used twice and forming a real calendar date.  Outer white
    space is ignored; anything else gives NULL.
    """
    text = strip_space(col)
    return (F.when(text.rlike(_YEAR), text.cast("bigint"))
            .otherwise(F.year(_valid_date(text, _DATE)).cast("bigint")))


def release_date(col: Column) -> Column:
    """A calendar date written YYYY-MM-DD or YYYY/MM/DD (outer space ignored)."""
    return _valid_date(strip_space(col), _RELEASE)


def utc_day(at: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))
