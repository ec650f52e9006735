"""Column expressions shared by every layer (all JVM-side, no Python UDFs)."""

from proculus.functions.dates import (
    iso_date,
    odata_date,
    odata_millis,
    odata_timestamp,
)
from proculus.functions.numbers import exact_sum, pct, safe_div

__all__ = [
    "exact_sum",
    "iso_date",
    "odata_date",
    "odata_millis",
    "odata_timestamp",
    "pct",
    "safe_div",
]
