"""Vendor records that carry the same company name, for merging and consolidation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def decomposed(text: pd.Series) -> pd.Series:
    """Canonical decomposition (NFD), which splits a letter from its accents; Spark has no function for it."""
    return text.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")


def duplicate_vendors(vendors: DataFrame, spend: DataFrame) -> DataFrame:
    """One row per company name that two or more vendor ids share, with their joint spend.

    Case, accents, punctuation and white space do not matter; word order and
    legal form do.  Spend is added up per vendor before the join.
    """
    bare = F.lower(F.regexp_replace(decomposed("vendor_name"), r"\p{M}+", ""))
    name = F.trim(F.regexp_replace(bare, r"[^\p{L}\p{Nd}]+", " "))
    spent = spend.groupBy("vendor_id").agg(F.expr("sum(CAST(total_spend_usd AS DECIMAL(28,2))) AS spend"))
    named = vendors.select("vendor_id", name.alias("name")).where("name <> ''")
    return (named.join(spent, "vendor_id", "left").groupBy("name")
            .agg(F.sort_array(F.collect_set("vendor_id")).alias("vendor_ids"), F.coalesce(F.sum("spend").cast("double"), F.lit(0.0)).alias("total_spend_usd"))
            .where("size(vendor_ids) > 1")
            .selectExpr("vendor_ids[0] AS first_vendor_id", "vendor_ids", "CAST(size(vendor_ids) AS BIGINT) AS vendor_count", "total_spend_usd"))
