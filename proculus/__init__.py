"""Procurement and supply-chain analytics on Spark.

Raw ERP, vendor-master, freight, FX and chat extracts are conformed into typed,
deduplicated tables (``plans.conform``), aggregated into marts (``plans.marts``)
and served as dashboard datasets, standard questions, reports, profiles and
conversation analytics.  Every step is a DataFrame transformation, so one lazy
Catalyst plan runs from the raw files to each result.
"""

__all__ = ["AS_OF"]

import datetime as _dt

#: Default business date of the extracts; every job takes it as a parameter.
AS_OF = _dt.date(2025, 6, 30)
