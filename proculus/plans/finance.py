"""Budget, general-ledger journal, budget against actuals, and accruals of goods received but not invoiced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proculus.functions.dates import odata_date_sql
from proculus.operators import keep_first, with_usd_rate
from proculus.plans.conform import _b, _num


def budget(lines: DataFrame, fx: DataFrame) -> DataFrame:
    """Budget lines with a cost centre and a month, in local currency and USD. Equal lines are separate budgets."""
    typed = lines.selectExpr(
        f"{_b('cost_center')} AS cost_center",
        f"{_b('cost_center_name')} AS cost_center_name",
        f"{_b('gl_account')} AS gl_account",
        f"{_b('gl_description')} AS gl_description",
        "try_cast(concat(trim(fiscal_period), '-01') AS DATE) AS fiscal_period",
        f"{_num('budget_amount')} AS budget_amount",
        f"upper({_b('currency')}) AS currency",
        f"{_b('plant')} AS plant",
        f"{_b('company_code')} AS company_code",
    ).where("cost_center IS NOT NULL AND fiscal_period IS NOT NULL")
    return with_usd_rate(typed, "currency", fx).selectExpr(
        *typed.columns, "year(fiscal_period) AS fiscal_year", "month(fiscal_period) AS fiscal_month",
        "round(budget_amount / usd_rate, 2) AS budget_amount_usd")


def budget_file_lines(records: DataFrame) -> DataFrame:
    """Budget lines read from CSV, typed, each with the first reason why it can't be loaded.

    ``records`` are text columns with ``raw_line`` and ``is_malformed``.  A
    rejected line keeps its text in ``raw_line``; lines without a
    ``reject_reason`` are the budget.  Codes stay text, leading zeros included.
    """
    month = "CASE WHEN trim(fiscal_period) RLIKE '^[0-9]{4}-[0-9]{2}$' THEN try_cast(concat(trim(fiscal_period), '-01') AS DATE) END"
    amount = f"CASE WHEN lower(trim(budget_amount)) NOT IN ('nan', 'inf', '-inf', '+inf', 'infinity', '-infinity', '+infinity') THEN {_num('budget_amount')} END"
    texts = [f"{_b(c)} AS {c}" for c in ("cost_center", "cost_center_name", "gl_account", "gl_description")]
    typed = records.selectExpr(*texts, f"{month} AS fiscal_month", f"{amount} AS budget_amount",
                               *[f"{_b(c)} AS {c}" for c in ("currency", "plant", "company_code")], "raw_line", "is_malformed")
    reason = ("CASE WHEN is_malformed THEN 'MALFORMED' WHEN cost_center IS NULL THEN 'NO COST CENTER' "
              "WHEN fiscal_month IS NULL THEN 'BAD PERIOD' WHEN budget_amount IS NULL THEN 'BAD AMOUNT' END")
    return typed.withColumn("reject_reason", F.expr(reason)).selectExpr(
        *typed.columns[:-2], "reject_reason", "CASE WHEN reject_reason IS NOT NULL THEN raw_line END AS raw_line")


JOURNAL_KEYS = ("CompanyCode", "FiscalYear", "AccountingDocument", "LedgerGLLineItem")


def journal_entries(lines: DataFrame, fx: DataFrame) -> DataFrame:
    """One row per company, year, document and line; debits are positive and credits negative.

    A line that is neither keeps its local amount but counts as 0 USD.
    """
    typed = keep_first(lines.where(f"{_b('AccountingDocument')} IS NOT NULL"), list(JOURNAL_KEYS)).selectExpr(
        f"{_b('CompanyCode')} AS company_code",
        "try_cast(trim(FiscalYear) AS INT) AS fiscal_year",
        f"{_b('AccountingDocument')} AS accounting_document",
        f"{_b('LedgerGLLineItem')} AS line_item",
        "try_cast(trim(FiscalPeriod) AS INT) AS fiscal_period",
        f"{odata_date_sql('PostingDate')} AS posting_date",
        f"{_b('GLAccount')} AS gl_account",
        f"{_b('CostCenter')} AS cost_center",
        f"{_b('Supplier')} AS vendor_id",
        f"upper({_b('DebitCreditCode')}) AS debit_credit_code",
        f"upper({_b('TransactionCurrency')}) AS currency",
        f"{_num('AmountInTransactionCurrency')} AS amount",
    )
    return with_usd_rate(typed, "currency", fx).selectExpr(
        *typed.columns,
        "round(amount / usd_rate, 2) AS amount_usd",
        "CASE WHEN debit_credit_code = 'H' THEN -amount ELSE amount END AS signed_amount",
        "CASE debit_credit_code WHEN 'S' THEN round(amount / usd_rate, 2) WHEN 'H' THEN -round(amount / usd_rate, 2) "
        "ELSE 0.0D END AS signed_amount_usd",
        "year(posting_date) AS posting_year", "month(posting_date) AS posting_month",
        "CAST(date_trunc('MONTH', posting_date) AS DATE) AS posting_month_date")


def budget_vs_actuals(budget_lines: DataFrame, journal: DataFrame) -> DataFrame:
    """Each budget line with the postings of its cost centre, account and month, the variance and a status.

    Closing periods (13 to 16) belong to no month.  Postings without a budget
    line do not appear, and two budget lines of one cost centre, account and
    month show the same actuals.  The local amount is NULL where currencies
    mix.  ``budget_status`` calls anything from half to 110 % of a budget
    significantly under, as existing reports do; ``budget_band`` has the bands
    in order: under 50 %, under 80 %, on track, over 110 %.
    """
    keys = ["cost_center", "gl_account", "fiscal_period"]
    month = "CASE WHEN fiscal_period BETWEEN 1 AND 12 AND fiscal_year BETWEEN 1 AND 9999 THEN make_date(fiscal_year, fiscal_period, 1) END"
    posted = (journal.withColumn("fiscal_period", F.expr(month)).where("cost_center IS NOT NULL AND fiscal_period IS NOT NULL")
              .groupBy(*keys).agg(
                  F.expr("sum(CAST(signed_amount AS DECIMAL(28,2))) AS _local"),
                  F.expr("CAST(sum(CAST(signed_amount_usd AS DECIMAL(28,2))) AS DOUBLE) AS _usd"),
                  F.expr("count(DISTINCT company_code, fiscal_year, accounting_document) AS _documents"),
                  F.expr("count(DISTINCT vendor_id) AS _vendors"),
                  F.expr("CASE WHEN min(coalesce(currency, '')) = max(coalesce(currency, '')) THEN max(currency) END AS actual_currency")))
    actual, planned = "actual_amount_usd", "budget_amount_usd"
    rows = budget_lines.join(posted, keys, "left").selectExpr(
        *budget_lines.columns,
        "CASE WHEN _usd IS NULL THEN 0.0D WHEN actual_currency IS NOT NULL THEN CAST(_local AS DOUBLE) END AS actual_amount_local",
        f"coalesce(_usd, 0.0D) AS {actual}", "actual_currency", "coalesce(_documents, 0L) AS distinct_documents",
        "coalesce(_vendors, 0L) AS distinct_vendors", "_usd IS NOT NULL AS has_actuals")
    return rows.selectExpr(
        "*",
        f"round({actual} - {planned}, 2) AS variance_usd",
        f"round(try_divide({actual} - {planned}, abs({planned})) * 100, 2) AS variance_pct",
        f"round(try_divide({actual}, abs({planned})) * 100, 2) AS utilisation_pct",
        f"CASE WHEN {actual} > {planned} * 1.1D THEN 'OVER BUDGET' WHEN {actual} > {planned} * 0.5D THEN 'SIGNIFICANTLY UNDER' "
        f"WHEN {actual} > {planned} * 0.8D THEN 'UNDER BUDGET' WHEN {actual} = 0 AND {planned} > 0 THEN 'NO ACTUALS YET' "
        "ELSE 'ON TRACK' END AS budget_status",
        f"CASE WHEN {actual} = 0 THEN 'NO ACTUALS YET' WHEN {actual} > {planned} * 1.1D THEN 'OVER BUDGET' "
        f"WHEN {actual} < {planned} * 0.5D THEN 'SIGNIFICANTLY UNDER' WHEN {actual} < {planned} * 0.8D THEN 'UNDER BUDGET' "
        "ELSE 'ON TRACK' END AS budget_band")


def received_not_invoiced(po: DataFrame, fx: DataFrame) -> DataFrame:
    """Value of order lines received in full but not finally invoiced, per company, vendor and currency.

    Lines are added up first, so only one row per group meets the exchange rates.
    """
    owed = (po.where("is_fully_received AND NOT coalesce(is_fully_invoiced, false)")
            .groupBy("company_code", "vendor_id", "currency").agg(
                F.expr("count(DISTINCT po_number) AS po_count"), F.expr("count(*) AS line_count"),
                F.expr("CAST(sum(CAST(line_total_amount AS DECIMAL(28,2))) AS DOUBLE) AS accrual_amount"),
                F.expr("min(po_date) AS oldest_po_date")))
    return with_usd_rate(owed, "currency", fx).selectExpr(
        "company_code", "vendor_id", "currency", "po_count", "line_count", "accrual_amount",
        "round(accrual_amount / usd_rate, 2) AS accrual_usd", "oldest_po_date")


# --------------------------------------------------------------------------- reports

def _money(column: str, name: str):
    return F.expr(f"CAST(sum(CAST({column} AS DECIMAL(28,2))) AS DOUBLE) AS {name}")


def budget_period_report(budget_lines: DataFrame) -> DataFrame:
    """Cost centres, accounts, local and USD budget per month and currency."""
    return budget_lines.groupBy("fiscal_period", "currency").agg(
        F.countDistinct("cost_center").alias("cost_centers"), F.countDistinct("gl_account").alias("gl_accounts"),
        _money("budget_amount", "budget_amount"), _money("budget_amount_usd", "budget_amount_usd"),
    ).orderBy("fiscal_period", "currency")


def journal_control_totals(journal: DataFrame) -> DataFrame:
    """One row: lines, documents, companies, cost centres, accounts, years, date range, USD debits and credits.

    Lines are first added up per document, company, cost centre, account and
    year, so the distinct counts run over far fewer rows.
    """
    groups = journal.groupBy("company_code", "fiscal_year", "accounting_document", "cost_center", "gl_account").agg(
        F.count(F.lit(1)).alias("n"), F.min("posting_date").alias("first"), F.max("posting_date").alias("last"),
        F.expr("sum(CASE WHEN debit_credit_code = 'S' THEN CAST(amount_usd AS DECIMAL(28,2)) END) AS debit"),
        F.expr("sum(CASE WHEN debit_credit_code = 'H' THEN CAST(amount_usd AS DECIMAL(28,2)) END) AS credit"))
    return groups.agg(
        F.sum("n").alias("lines"), F.expr("count(DISTINCT struct(company_code, fiscal_year, accounting_document)) AS documents"),
        *[F.countDistinct(c).alias(name) for c, name in (("company_code", "companies"), ("cost_center", "cost_centers"),
                                                         ("gl_account", "gl_accounts"), ("fiscal_year", "fiscal_years"))],
        F.min("first").alias("earliest_posting"), F.max("last").alias("latest_posting"),
        F.expr("CAST(sum(debit) AS DOUBLE) AS total_debit_usd"), F.expr("CAST(sum(credit) AS DOUBLE) AS total_credit_usd"))


def budget_status_report(bva: DataFrame) -> DataFrame:
    """Cost centres, lines, budget, actual, variance and utilisation per status, actuals flag and year."""
    return bva.groupBy("budget_status", "has_actuals", "fiscal_year").agg(
        F.countDistinct("cost_center").alias("cost_centers"), F.count(F.lit(1)).alias("lines"),
        _money("budget_amount_usd", "budget_usd"), _money("actual_amount_usd", "actual_usd"), _money("variance_usd", "variance_usd"),
        F.expr("round(avg(utilisation_pct), 2) AS avg_utilisation_pct")).orderBy("budget_status", "has_actuals", "fiscal_year")
