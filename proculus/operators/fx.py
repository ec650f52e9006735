"""Currency conversion to USD through a size-checked broadcast of the rate table.

The rate table is reduced to one row per currency before it is joined, and it
is broadcast only after a count proves it is below a bound; otherwise the join
shuffles like any other.  Lines never shuffle for conversion when the bound
holds, so a hot vendor or currency costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows a rate table may hold and still be broadcast (ISO 4217 lists under 200 codes).
MAX_BROADCAST_RATES = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the bound does not hold.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def usd_rates(fx: DataFrame, base: str = "USD") -> DataFrame:
    """One rate per currency: units of the currency per USD, the highest listed.

    Only rows whose upper-cased base is USD count; USD itself is 1.
    """
    rates = (fx.where(F.upper(F.trim("base_currency")) == base)
             .groupBy(F.upper(F.trim("target_currency")).alias("currency"))
             .agg(F.max("exchange_rate").alias("usd_rate"))
             .where(F.col("currency") != base))
    one = rates.sparkSession.range(1).select(F.lit(base).alias("currency"), F.lit(1.0).alias("usd_rate"))
    return rates.unionByName(one)


def with_usd_rate(df: DataFrame, currency: str | Column, fx: DataFrame, *, fallback: str = "INR",
                  out: str = "usd_rate") -> DataFrame:
    """Add the USD rate of each row's currency; NULL or unknown currencies use ``fallback``'s rate."""
    currency = F.col(currency) if isinstance(currency, str) else currency
    rates = bounded_broadcast(usd_rates(fx), MAX_BROADCAST_RATES)
    # The fallback table has at most one row by construction (one currency), so it always broadcasts.
    fb = F.broadcast(usd_rates(fx).where(F.col("currency") == fallback)
                     .select(F.col("currency").alias("_fx_fb_key"), F.col("usd_rate").alias("_fx_fb_rate")))
    keyed = df.withColumn("_fx_key", F.upper(currency)).withColumn("_fx_fb_key", F.lit(fallback))
    joined = (keyed.join(rates.withColumnRenamed("currency", "_fx_key").withColumnRenamed("usd_rate", "_fx_rate"),
                         "_fx_key", "left")
              .join(fb, "_fx_fb_key", "left"))
    return joined.withColumn(out, F.coalesce(F.col("_fx_rate"), F.col("_fx_fb_rate"))).drop(
        "_fx_key", "_fx_rate", "_fx_fb_key", "_fx_fb_rate")


def usd_rate_periods(fx: DataFrame) -> DataFrame:
    """currency, valid_from, valid_to (exclusive), usd_rate: which rate applied when, without gaps.

    A rate holds from its date to the next one; the first also holds before its
    date.  Of several rates of one date the highest counts.  USD itself is 1.
    """
    dated = (fx.where("upper(trim(base_currency)) = 'USD' AND upper(trim(target_currency)) <> 'USD'")
             .groupBy(F.expr("upper(trim(target_currency)) AS currency"), "rate_date").agg(F.max("exchange_rate").alias("usd_rate")))
    in_order = Window.partitionBy("currency").orderBy("rate_date")
    periods = dated.select(
        "currency",
        F.when(F.lag("rate_date").over(in_order).isNull(), F.expr("DATE'0001-01-01'")).otherwise(F.col("rate_date")).alias("valid_from"),
        F.coalesce(F.lead("rate_date").over(in_order), F.expr("DATE'9999-12-31'")).alias("valid_to"), "usd_rate")
    return periods.unionByName(fx.sparkSession.range(1).selectExpr(
        "'USD' AS currency", "DATE'0001-01-01' AS valid_from", "DATE'9999-12-31' AS valid_to", "1.0D AS usd_rate"))


def with_usd_rate_on(df: DataFrame, currency: str, day: str, fx: DataFrame, *, fallback: str = "INR", out: str = "usd_rate") -> DataFrame:
    """Add the USD rate of each row's currency on the row's day; NULL or unknown currencies use ``fallback``'s rate of that day."""
    periods = usd_rate_periods(fx)
    known = bounded_broadcast(periods.select(F.col("currency").alias("_fx_known")).distinct(), MAX_BROADCAST_RATES)
    keyed = df.join(known, F.upper(currency) == F.col("_fx_known"), "left").withColumn("_fx_key", F.coalesce("_fx_known", F.lit(fallback)))
    rates = bounded_broadcast(periods.selectExpr("currency AS _fx_currency", "valid_from AS _fx_from", "valid_to AS _fx_to", f"usd_rate AS {out}"), MAX_BROADCAST_RATES)
    of_day = (F.col("_fx_key") == F.col("_fx_currency")) & (F.col(day) >= F.col("_fx_from")) & (F.col(day) < F.col("_fx_to"))
    return keyed.join(rates, of_day, "left").drop("_fx_known", "_fx_key", "_fx_currency", "_fx_from", "_fx_to")
