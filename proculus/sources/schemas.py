"""Declared schemas of the raw extracts, so no read needs an inference scan.

ERP fields are text exactly as the source sends them; flags that the source
sends as booleans stay booleans.  The field lists follow the extracts' own
column order, which the dedupe rules ("the copy sorting first by its columns
left to right") depend on.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


def _flags(*names: str) -> list[StructField]:
    return [StructField(n, BooleanType(), True) for n in names]


PO_HEADERS = StructType(_text(
    "PurchaseOrder", "PurchaseOrderType", "Supplier", "CompanyCode", "PurchasingOrganization",
    "PurchasingGroup", "DocumentCurrency", "PaymentTerms", "IncotermsClassification", "AddressCountry",
    "AddressCityName", "PurchasingProcessingStatus", "CreationDate", "PurchaseOrderDate",
    "LastChangeDateTime"))

PO_LINES = StructType(
    _text("PurchaseOrder", "PurchaseOrderItem", "Material", "MaterialGroup", "Plant", "StorageLocation",
          "OrderQuantity", "PurchaseOrderQuantityUnit", "NetPriceAmount", "NetPriceQuantity")
    + _flags("IsCompletelyDelivered", "IsFinallyInvoiced")
    + _text("PurchaseOrderItemText"))

PO_SCHEDULE_LINES = StructType(_text(
    "PurchasingDocument", "PurchasingDocumentItem", "ScheduleLine", "ScheduleLineDeliveryDate",
    "ScheduleLineOrderQuantity", "ScheduleLineCommittedQuantity"))

SUPPLIER_ACCOUNTS = StructType(
    _text("Supplier", "SupplierName", "SupplierFullName")
    + _flags("DeletionIndicator", "PaymentIsBlockedForSupplier", "PurchasingIsBlocked", "PostingIsBlocked")
    + _text("SuplrQualityManagementSystem", "SuplrQltyInProcmtCertfnValidTo", "CreationDate"))

VENDOR_FEED = StructType(_text(
    "vendor_id", "vendor_name", "country", "city", "payment_terms", "currency", "vendor_category",
    "is_active", "created_date"))

FX_RATES = StructType([
    StructField("base_currency", StringType(), True),
    StructField("target_currency", StringType(), True),
    StructField("exchange_rate", DoubleType(), True),
    StructField("rate_date", DateType(), True),
])

FREIGHT_QUOTES = StructType(
    [StructField("shipment_id", LongType(), True)]
    + _text("carrier", "service", "vendor_id", "plant_code", "rate_usd", "est_delivery_days",
            "delivery_guaranteed", "run_date"))

STOCK_POSITIONS = StructType(_text(
    "Material", "Plant", "StorageLocation", "Batch", "MaterialBaseUnit", "InventoryStockType",
    "MatlWrhsStkQtyInMatlBaseUnit"))

GOODS_MOVEMENTS = StructType(
    _text("MaterialDocument", "MaterialDocumentYear", "MaterialDocumentItem", "Material", "Plant",
          "StorageLocation", "MaterialBaseUnit", "GoodsMovementType", "QuantityInBaseUnit",
          "GdsMvtExtAmtInCoCodeCrcy", "CompanyCodeCurrency", "Supplier", "CostCenter")
    + _flags("GoodsMovementIsCancelled")
    + _text("PostingDate", "DocumentDate", "CreatedByUser")
    + [StructField("ExtractedAt", TimestampType(), True)])

INSPECTION_LOTS = StructType(_text(
    "InspectionLot", "Material", "Plant", "Supplier", "InspectionLotType", "InspectionLotQuantity",
    "InspectionLotDefectiveQuantity", "InspLotQtyToScrap", "InspLotQtyReturnedToSupplier",
    "InspectionLotCreatedOn", "InspectionLotStartDate", "InspectionLotEndDate",
    "InspLotUsageDecisionValuation", "InspectionLotQualityScore", "InspectionLotUsageDecidedOn",
    "InspectionNumberOfDefects"))

PLANNED_ORDERS = StructType(
    _text("PlannedOrder", "BOMItem", "Material", "Plant", "TotalQuantity", "GoodsReceiptQty",
          "FixedSupplier", "MaterialProcurementCategory")
    + _flags("PlannedOrderIsFirm", "PlannedOrderIsConvertible")
    + _text("PlndOrderPlannedStartDate", "PlndOrderPlannedEndDate"))

#: What users did in the portal; times carry no zone.
EVENTS = StructType([
    StructField("event_id", LongType()), StructField("ts", TimestampNTZType()), StructField("user_id", LongType()),
    StructField("event_type", StringType()), StructField("value", DoubleType()), StructField("props", StringType()),
])

CHAT_MESSAGES = StructType([
    StructField("session_id", StringType(), True),
    StructField("user_id", StringType(), True),
    StructField("turn", IntegerType(), True),
    StructField("role", StringType(), True),
    StructField("content", StringType(), True),
    StructField("ts", TimestampType(), True),
])

#: Fields of each kind of row in the landing tables that hold several entities, in source order.
ENTITY_FIELDS: dict[str, dict[str, list[StructField]]] = {
    "order_extracts": {
        "production_orders": _text(
            "ManufacturingOrder", "LastChangeDateTime", "ManufacturingOrderType", "Material", "Plant", "TotalQuantity",
            "MfgOrderConfirmedYieldQty", "MfgOrderPlannedScrapQty", "ProductionUnit", "OrderIsCreated", "OrderIsReleased",
            "OrderIsPartiallyDelivered", "OrderIsDelivered", "OrderIsConfirmed", "OrderIsTechnicallyCompleted",
            "OrderIsClosed", "OrderIsLocked", "OrderIsDeleted", "OrderIsMarkedForDeletion", "MfgOrderPlannedStartDate",
            "MfgOrderPlannedEndDate", "MfgOrderScheduledStartDate", "MfgOrderScheduledEndDate", "MfgOrderCreationDate"),
        "production_order_items": _text(
            "ManufacturingOrder", "ManufacturingOrderItem", "Material", "Plant", "WorkCenter", "MfgOrderItemPlannedTotalQty",
            "MfgOrderConfirmedYieldQty", "MfgOrderItemGoodsReceiptQty", "OrderIsCreated", "OrderIsReleased",
            "OrderIsPartiallyDelivered", "OrderIsDelivered", "OrderIsConfirmed", "OrderIsTechnicallyCompleted",
            "OrderIsClosed", "MfgOrderPlannedStartDate", "MfgOrderPlannedEndDate", "MfgOrderItemActualDeliveryDate"),
        "sales_orders": _text(
            "SalesOrder", "LastChangeDateTime", "SalesOrderType", "SalesOrganization", "SoldToParty", "TransactionCurrency",
            "TotalNetAmount", "CreationDate", "RequestedDeliveryDate"),
        "sales_order_items": _text(
            "SalesOrder", "SalesOrderItem", "Material", "MaterialGroup", "OriginalPlant", "OrderQuantityUnit",
            "RequestedQuantity", "ConfdDelivQtyInOrderQtyUnit", "NetAmount", "SalesDocumentRjcnReason"),
        "sales_schedule_lines": _text(
            "SalesOrder", "SalesOrderItem", "ScheduleLine", "ConfirmedDeliveryDate", "ScheduleLineOrderQuantity",
            "DeliveredQtyInOrderQtyUnit"),
    },
    "maintenance_extracts": {
        "maintenance_notifications": (
            _text("MaintenanceNotification", "NotificationType", "TechnicalObject", "MaintenancePlant", "MaintPriority",
                  "MaintPriorityDesc")
            + _flags("MaintenanceObjectIsDown")
            + _text("MaintObjectDowntimeDuration", "MaintObjDowntimeDurationUnit")
            + _flags("IsDeleted")
            + _text("NotificationCreationDate", "NotificationCompletionDate")),
        "maintenance_orders": _text(
            "MaintenanceOrder", "MaintenanceOrderType", "TechnicalObject", "Equipment", "MaintenancePlant",
            "SystemStatusText", "ScheduledBasicStartDate", "ScheduledBasicEndDate", "MaintOrderCreationDateTime"),
        "maintenance_order_lines": (
            _text("MaintenanceOrder", "MaintenanceOrderOperation", "MaintenanceOrderComponent", "TechnicalObject",
                  "MaintenancePlant", "Material", "Supplier", "MaintOrdOpCompRequiredQuantity", "MaintOrderOpComponentPrice",
                  "ActualWorkQuantity", "Currency", "SystemStatusText")
            + _flags("IsMarkedForDeletion")
            + _text("ScheduledBasicStartDate", "ScheduledBasicEndDate")),
        "info_records": (
            _text("PurchasingInfoRecord", "Supplier", "Material", "MaterialGroup", "Manufacturer")
            + _flags("IsRegularSupplier", "IsDeleted")
            + _text("AvailabilityStartDate", "AvailabilityEndDate", "CreationDate")),
    },
}


def _all_fields(table: str) -> StructType:
    """The union of a table's entity fields behind ``Entity``, the name of each row's kind."""
    fields = {f.name: f for kind in ENTITY_FIELDS[table].values() for f in kind}
    return StructType(_text("Entity") + list(fields.values()))


JOURNAL_LINES = StructType(_text(
    "CompanyCode", "FiscalYear", "AccountingDocument", "LedgerGLLineItem", "FiscalPeriod", "PostingDate", "GLAccount",
    "CostCenter", "Supplier", "DebitCreditCode", "TransactionCurrency", "AmountInTransactionCurrency"))

BUDGET_LINES = StructType(_text(
    "cost_center", "cost_center_name", "gl_account", "gl_description", "fiscal_period", "budget_amount", "currency",
    "plant", "company_code"))

#: Every raw extract the warehouse reads, by table name.
RAW_SCHEMAS: dict[str, StructType] = {
    "po_headers": PO_HEADERS,
    "po_lines": PO_LINES,
    "po_schedule_lines": PO_SCHEDULE_LINES,
    "supplier_accounts": SUPPLIER_ACCOUNTS,
    "vendor_feed": VENDOR_FEED,
    "fx_rates": FX_RATES,
    "freight_quotes": FREIGHT_QUOTES,
    "stock_positions": STOCK_POSITIONS,
    "goods_movements": GOODS_MOVEMENTS,
    "inspection_lots": INSPECTION_LOTS,
    "planned_orders": PLANNED_ORDERS,
    "chat_messages": CHAT_MESSAGES,
    "order_extracts": _all_fields("order_extracts"),
    "maintenance_extracts": _all_fields("maintenance_extracts"),
    "journal_lines": JOURNAL_LINES,
    "budget_lines": BUDGET_LINES,
}

#: The extracts the warehouse refresh registers in the raw layer.
WAREHOUSE_EXTRACTS = (
    "po_headers", "po_lines", "po_schedule_lines", "supplier_accounts", "vendor_feed", "fx_rates",
    "freight_quotes", "stock_positions", "goods_movements", "inspection_lots", "planned_orders",
)
