"""The warehouse of one landing folder: raw extracts, conformed tables and marts.

``Warehouse`` builds every conformed (silver) table and mart (gold) as a lazy
DataFrame over the raw extracts, each at most once per instance, so a job that
needs several marts shares one plan per table.  ``refresh`` writes the layers
in dependency order: each conformed table is written and read back before the
marts that use it are built, so every mart reads committed rows and its plan
starts at those files, not at the raw extracts.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from proculus import AS_OF
from proculus.plans import conform, finance, maintenance, marts, orders
from proculus.session import ensure_checkpoint_dir, new_run_id, shared_root
from proculus.sources import (
    RAW_SCHEMAS,
    WAREHOUSE_EXTRACTS,
    Extracts,
    ensure_layers,
    register_extract,
    write_table,
)
from proculus.sources.extracts import extract_path

#: Conformed tables in build order.
SILVER_TABLES = ("purchase_orders", "vendors", "material_documents", "inventory", "inventory_from_movements",
                 "material_master", "inspection_lots", "logistics_rates", "planned_orders")

#: Marts in build order.
GOLD_TABLES = ("spend_analytics", "spend_pareto", "po_cycle_time", "vendor_scorecard", "inventory_health")

#: Refresh order: each wave reads only tables written by earlier waves (or raw extracts).
REFRESH_WAVES = (
    ("purchase_orders", "vendors", "material_documents", "inventory", "inspection_lots", "logistics_rates",
     "planned_orders"),
    ("inventory_from_movements", "material_master", "spend_analytics", "po_cycle_time", "vendor_scorecard",
     "inventory_health"),
    ("spend_pareto",),
)


class Warehouse:
    """Conformed tables and marts over the raw extracts in ``landing``, built lazily and always from the extracts."""

    def __init__(self, spark: SparkSession, landing: str, as_of: dt.date | str = AS_OF, fmt: str = "parquet"):
        self.spark = spark
        self.landing = landing
        self.as_of = as_of
        self.raw = Extracts(spark, landing, fmt)

    # ------------------------------------------------------------------ silver
    @cached_property
    def purchase_orders(self) -> DataFrame:
        r = self.raw
        return conform.purchase_orders(
            r.po_headers, r.po_lines, r.po_schedule_lines, self.as_of)

    @cached_property
    def vendors(self) -> DataFrame:
        return conform.vendors(self.raw.supplier_accounts, self.raw.vendor_feed)

    @cached_property
    def vendor_sources(self) -> DataFrame:
        return conform.vendor_sources(self.raw.supplier_accounts, self.raw.vendor_feed)

    @cached_property
    def material_documents(self) -> DataFrame:
        return conform.material_documents(self.raw.goods_movements)

    @cached_property
    def inventory(self) -> DataFrame:
        return conform.inventory_snapshot(self.raw.stock_positions)

    @cached_property
    def inventory_from_movements(self) -> DataFrame:
        return conform.inventory_from_movements(
            self.material_documents, self.as_of)

    @cached_property
    def material_master(self) -> DataFrame:
        return conform.material_master(self.material_documents)

    @cached_property
    def inspection_lots(self) -> DataFrame:
        return conform.inspection_lots(self.raw.inspection_lots)

    @cached_property
    def logistics_rates(self) -> DataFrame:
        return conform.logistics_rates(self.raw.freight_quotes)

    @cached_property
    def planned_orders(self) -> DataFrame:
        return conform.planned_orders(self.raw.planned_orders, self.as_of)

    @cached_property
    def production_orders(self) -> DataFrame:
        return orders.production_orders(self.raw.production_orders, self.as_of)

    @cached_property
    def production_order_items(self) -> DataFrame:
        return orders.production_order_items(self.raw.production_order_items)

    @cached_property
    def sales_orders(self) -> DataFrame:
        r = self.raw
        return orders.sales_orders(r.sales_orders, r.sales_order_items, r.sales_schedule_lines)

    @cached_property
    def sales_orders_by_delivery(self) -> DataFrame:
        r = self.raw
        return orders.sales_orders_by_delivery(r.sales_orders, r.sales_order_items, r.sales_schedule_lines)

    @cached_property
    def budget(self) -> DataFrame:
        return finance.budget(self.raw.budget_lines, self.raw.fx_rates)

    @cached_property
    def journal_entries(self) -> DataFrame:
        return finance.journal_entries(self.raw.journal_lines, self.raw.fx_rates)

    @cached_property
    def maintenance_notifications(self) -> DataFrame:
        return maintenance.maintenance_notifications(self.raw.maintenance_notifications)

    @cached_property
    def maintenance_orders(self) -> DataFrame:
        return maintenance.maintenance_orders(self.raw.maintenance_orders)

    @cached_property
    def maintenance_order_lines(self) -> DataFrame:
        return maintenance.maintenance_order_lines(self.raw.maintenance_order_lines)

    @cached_property
    def info_records(self) -> DataFrame:
        return maintenance.info_records(self.raw.info_records, self.as_of)

    # ------------------------------------------------------------------ gold
    @cached_property
    def spend_analytics(self) -> DataFrame:
        return marts.spend_analytics(
            self.purchase_orders, self.vendors, self.raw.fx_rates)

    @cached_property
    def spend_pareto(self) -> DataFrame:
        return marts.spend_pareto(self.spend_analytics)

    @cached_property
    def po_cycle_time(self) -> DataFrame:
        return marts.po_cycle_time(self.purchase_orders, self.vendors)

    @cached_property
    def vendor_scorecard(self) -> DataFrame:
        return marts.vendor_scorecard(
            self.vendors, self.purchase_orders, self.inspection_lots, self.logistics_rates, self.planned_orders,
            self.raw.fx_rates)

    @cached_property
    def inventory_health(self) -> DataFrame:
        return marts.inventory_health(
            self.inventory, self.material_documents, self.planned_orders, self.purchase_orders,
            self.logistics_rates, self.as_of)

    @cached_property
    def manufacturing_analytics(self) -> DataFrame:
        return orders.manufacturing_analytics(
            self.production_orders, self.sales_orders, self.inventory, self.planned_orders, self.inspection_lots)

    @cached_property
    def budget_vs_actuals(self) -> DataFrame:
        return finance.budget_vs_actuals(self.budget, self.journal_entries)

    # ------------------------------------------------------------------ writes
    def write(self, layer: str, name: str, df: DataFrame, root: str | None = None,
              run_id: str | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``layer.name`` and return the committed table."""
        ensure_layers(self.spark)
        root = root or f"{shared_root(self.spark)}/warehouse"
        run_id = run_id or new_run_id()
        out = write_table(df, layer, name, root, run_id)
        self.__dict__[name] = out
        return out

    def materialize(self, *names: str) -> None:
        """Compute the named tables once and cut their lineage (reliable checkpoint in the shared folder).

        For jobs that read one mart several times; later reads scan the
        checkpointed rows instead of recomputing the mart from the extracts.
        """
        ensure_checkpoint_dir(self.spark)
        for name in names:
            self.__dict__[name] = getattr(self, name).checkpoint(eager=True)

    def register_raw(self) -> None:
        """Register each raw extract as an external table ``raw.<name>`` with its declared schema."""
        ensure_layers(self.spark)
        for name in WAREHOUSE_EXTRACTS:
            register_extract(self.spark, "raw", name, extract_path(self.spark, self.landing, name), RAW_SCHEMAS[name])

    def refresh(self, root: str | None = None, parallel: int = 4) -> dict[str, DataFrame]:
        """Rebuild every conformed table, then every mart, each written before its readers are built.

        Tables of one dependency wave are written concurrently (Spark runs the
        jobs side by side and shares the cores); a wave starts only after the
        tables it reads have committed.  Every table goes to a fresh version
        folder and the catalog is re-pointed only after the write commits, so a
        rerun after a stop rebuilds the same rows and no reader ever sees a
        partial table.
        """
        run_id = new_run_id()
        self.register_raw()
        layer = {name: "silver" for name in SILVER_TABLES} | {name: "gold" for name in GOLD_TABLES}
        written = {}
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for wave in REFRESH_WAVES:
                # Build every plan of the wave on this thread, then run the writes side by side.
                plans = {name: getattr(self, name) for name in wave}
                base = root or f"{shared_root(self.spark)}/warehouse"
                futures = {name: pool.submit(write_table, df, layer[name], name, base, run_id)
                           for name, df in plans.items()}
                for name, future in futures.items():
                    written[name] = self.__dict__[name] = future.result()
        return {name: written[name] for name in SILVER_TABLES + GOLD_TABLES}
