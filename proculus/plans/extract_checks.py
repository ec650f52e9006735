"""Checks of the purchasing extracts before a refresh: unusable values and references that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proculus.functions.dates import odata_date_sql
from proculus.functions.sqltext import ident, literal
from proculus.operators.fx import MAX_BROADCAST_RATES, bounded_broadcast
from proculus.plans.conform import _b, _num

#: Extract -> rule -> when a row fails it.  ``_vendor``, ``_currency``, ``_header`` and ``_line`` say whether what the row refers to exists.
RULES = {
    "po_headers": {
        "NO VENDOR": f"{_b('Supplier')} IS NULL",
        "UNKNOWN VENDOR": f"{_b('Supplier')} IS NOT NULL AND _vendor IS NULL",
        "BAD CREATION DATE": f"{odata_date_sql('CreationDate')} IS NULL",
        "UNKNOWN CURRENCY": f"{_b('DocumentCurrency')} IS NULL OR (upper(DocumentCurrency) <> 'USD' AND _currency IS NULL)",
    },
    "po_lines": {
        "NO HEADER": "_header IS NULL",
        # NaN sorts above every number, so the upper bound shuts it out too.
        "BAD QUANTITY": f"NOT coalesce({_num('OrderQuantity')} > 0 AND {_num('OrderQuantity')} < double('infinity'), false)",
    },
    "po_schedule_lines": {"NO LINE": "_line IS NULL"},
    "inspection_lots": {"UNKNOWN VENDOR": f"{_b('Supplier')} IS NOT NULL AND _vendor IS NULL"},
}


def _with_references(extracts) -> dict[str, DataFrame]:
    """The checked extracts with a mark for each reference that exists; NULL marks one that doesn't."""
    vendors = extracts["supplier_accounts"].selectExpr("Supplier AS _vendor").union(extracts["vendor_feed"].selectExpr("vendor_id")).distinct()
    currencies = bounded_broadcast(
        extracts["fx_rates"].where("upper(base_currency) = 'USD'").selectExpr("upper(target_currency) AS _currency").distinct(), MAX_BROADCAST_RATES)
    headers = extracts["po_headers"].selectExpr("PurchaseOrder AS _header").distinct()
    lines = extracts["po_lines"].selectExpr("PurchaseOrder AS _line", "PurchaseOrderItem AS _item").distinct()
    known_vendor = F.col("Supplier") == F.col("_vendor")
    return {
        "po_headers": extracts["po_headers"].join(vendors, known_vendor, "left").join(currencies, F.expr("upper(DocumentCurrency) = _currency"), "left"),
        "po_lines": extracts["po_lines"].join(headers, F.expr("PurchaseOrder = _header"), "left"),
        "po_schedule_lines": extracts["po_schedule_lines"].join(lines, F.expr("PurchasingDocument = _line AND PurchasingDocumentItem = _item"), "left"),
        "inspection_lots": extracts["inspection_lots"].join(vendors, known_vendor, "left"),
    }


def failing_rows(extracts) -> DataFrame:
    """table_name, rule, row_values: every row that fails a rule, once for each, with its columns by name as they arrived."""
    def failing(table: str, rows: DataFrame) -> DataFrame:
        broken = ", ".join(f"CASE WHEN {fails} THEN {literal(rule)} END" for rule, fails in RULES[table].items())
        values = ", ".join(f"{literal(c)}, CAST({ident(c)} AS STRING)" for c in extracts[table].columns)
        return (rows.withColumn("_rules", F.expr(f"array_compact(array({broken}))")).where("size(_rules) > 0")
                .selectExpr(f"{literal(table)} AS table_name", "explode(_rules) AS rule", f"map({values}) AS row_values"))

    return reduce(DataFrame.unionByName, [failing(table, rows) for table, rows in _with_references(extracts).items()])


def gate_report(extracts, failed: DataFrame) -> DataFrame:
    """One row per extract and rule with the rows checked and those among ``failed``, also where none failed."""
    counts = failed.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("rows_failed"))
    checked = [extracts[table].agg(F.count(F.lit(1)).alias("rows_checked")).selectExpr(
        f"{literal(table)} AS table_name", f"explode(array({', '.join(map(literal, rules))})) AS rule", "rows_checked") for table, rules in RULES.items()]
    return reduce(DataFrame.unionByName, checked).join(counts, ["table_name", "rule"], "left").selectExpr(
        "table_name", "rule", "rows_checked", "coalesce(rows_failed, 0L) AS rows_failed").orderBy("table_name", "rule")
