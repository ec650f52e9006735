"""Date decoding that does not depend on the session time zone.

ERP dates arrive as OData text, ``/Date(<ms since epoch>)/`` or
``/Date(<ms>+hhmm)/``.  The millisecond count is already UTC, so the day is
``floor(ms / 86_400_000)`` days after 1970-01-01, whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from proculus.functions.sqltext import ident, literal

#: One OData date pattern: optional sign, digits, optional zone offset.
ODATA_PATTERN = r"^/Date\((-?\d+)(?:[+-]\d{4})?\)/$"

MS_PER_DAY = 86_400_000

#: The first and last millisecond of the years 1 to 9999, the range of a date.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def odata_millis_sql(name: str) -> str:
    """SQL text: milliseconds since the epoch of the OData date in column ``name``, NULL when it does not match or is no date."""
    t = f"trim({ident(name)})"
    pattern = literal(ODATA_PATTERN)
    millis = f"try_cast(regexp_extract({t}, {pattern}, 1) AS BIGINT)"
    return f"CASE WHEN {t} RLIKE {pattern} AND {millis} BETWEEN {FIRST_MS} AND {LAST_MS} THEN {millis} END"


def odata_date_sql(name: str) -> str:
    """SQL text: the UTC calendar day of the OData date in column ``name``."""
    return f"date_from_unix_date(CAST(floor(({odata_millis_sql(name)}) / {MS_PER_DAY}) AS INT))"


def odata_millis(c: str | Column) -> Column:
    """Milliseconds since the epoch of an OData date, NULL when it does not match."""
    if isinstance(c, str):
        return F.expr(odata_millis_sql(c))
    c = F.trim(c)
    millis = F.regexp_extract(c, ODATA_PATTERN, 1).try_cast("bigint")
    return F.when(c.rlike(ODATA_PATTERN) & millis.between(FIRST_MS, LAST_MS), millis)


def odata_date(c: str | Column) -> Column:
    """OData date text to the UTC calendar day."""
    if isinstance(c, str):
        return F.expr(odata_date_sql(c))
    ms = odata_millis(c)
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def odata_timestamp(c: str | Column) -> Column:
    """OData date text to the instant it names."""
    if isinstance(c, str):
        return F.expr(f"timestamp_millis({odata_millis_sql(c)})")
    return F.timestamp_millis(odata_millis(c))


def iso_date(c: str | Column) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date; anything else gives NULL."""
    if isinstance(c, str):
        return F.expr(f"try_cast(trim({ident(c)}) AS DATE)")
    return F.trim(c).try_cast("date")

