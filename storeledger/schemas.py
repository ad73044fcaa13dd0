"""Declared schemas of the eleven raw tables.

Raw dates arrive as text (see :mod:`storeledger.functions.dates`); money is
decimal with two places; ids are 64-bit integers.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

RAW_DDL = {
    "categories": "category_id bigint, category_name string, parent_category string",
    "suppliers": "supplier_id bigint, supplier_name string, city string, contact string, lead_time_days int",
    "stores": "store_id bigint, store_name string, city string, province string, store_type string, open_date string",
    "customers": (
        "customer_id bigint, full_name string, gender string, birth_year int, city string, "
        "join_date string, member_tier string"
    ),
    "products": (
        "product_id bigint, sku string, product_name string, category_id bigint, brand string, size string, "
        "color string, cost_price decimal(12,2), sell_price decimal(12,2), supplier_id bigint, is_active boolean"
    ),
    "sales_transactions": (
        "transaction_id bigint, store_id bigint, customer_id bigint, channel string, transaction_date string, "
        "payment_method string, total_amount decimal(14,2), discount_amount decimal(14,2)"
    ),
    "sales_details": (
        "detail_id bigint, transaction_id bigint, product_id bigint, quantity int, unit_price decimal(12,2), "
        "unit_cost decimal(12,2), line_total decimal(14,2)"
    ),
    "purchase_orders": (
        "po_id bigint, supplier_id bigint, store_id bigint, order_date string, received_date string, "
        "status string, total_cost decimal(14,2)"
    ),
    "po_details": "po_detail_id bigint, po_id bigint, product_id bigint, quantity int, unit_cost decimal(12,2)",
    "inventory_movements": (
        "movement_id bigint, store_id bigint, product_id bigint, movement_date string, movement_type string, "
        "quantity int, reference string"
    ),
    "marketing_campaigns": (
        "campaign_id bigint, campaign_name string, channel string, start_date string, end_date string, "
        "budget decimal(14,2), discount_pct decimal(5,2)"
    ),
}

# Exports that single jobs read; they are no part of the raw load.
JOB_DDL = {
    "customer_snapshots": "entry_id bigint, snapshot_date string, customer_id bigint, city string, member_tier string",
    "member_exports": "export_id bigint, export_date string, table_name string",
    "member_forms": "customer_id bigint, typed_name string, birth_date string, phone string, postcode string",
    "delivery_lots": (
        "lot_id bigint, po_id bigint, store_id bigint, product_id bigint, arrived_date string, quantity int, "
        "unit_cost decimal(12,2)"
    ),
}

# A till message holds a whole basket; the last one sent counts.
TILL_MESSAGES = (
    "message_id long, sent_at timestamp_ntz, transaction_id long, is_void boolean, store_id long, customer_id long, "
    "channel string, transaction_date string, payment_method string, discount_amount decimal(14,2), "
    "lines array<struct<product_id: long, quantity: int, unit_price: decimal(12,2), unit_cost: decimal(12,2)>>"
)

# Load order: referenced tables before the tables that refer to them.
RAW_TABLES = tuple(RAW_DDL)

# Date columns of each raw table (text in raw, date once cleaned).
DATE_COLUMNS = {
    "stores": ("open_date",),
    "customers": ("join_date",),
    "sales_transactions": ("transaction_date",),
    "purchase_orders": ("order_date", "received_date"),
    "inventory_movements": ("movement_date",),
    "marketing_campaigns": ("start_date", "end_date"),
}

# Columns allowed to be null; every other column is declared NOT NULL.
NULLABLE = {
    "suppliers": ("contact",),
    "products": ("supplier_id",),
    "customers": ("gender", "birth_year", "city"),
    "sales_transactions": ("customer_id", "payment_method"),
    "purchase_orders": ("received_date",),
    "inventory_movements": ("reference",),
}

# Declared foreign keys: (table, column, referenced table, referenced column).
FOREIGN_KEYS = (
    ("products", "category_id", "categories", "category_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("sales_transactions", "store_id", "stores", "store_id"),
    ("sales_transactions", "customer_id", "customers", "customer_id"),
    ("sales_details", "transaction_id", "sales_transactions", "transaction_id"),
    ("sales_details", "product_id", "products", "product_id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("purchase_orders", "store_id", "stores", "store_id"),
    ("po_details", "po_id", "purchase_orders", "po_id"),
    ("po_details", "product_id", "products", "product_id"),
    ("inventory_movements", "store_id", "stores", "store_id"),
    ("inventory_movements", "product_id", "products", "product_id"),
)


_SIMPLE = {"bigint": LongType(), "int": IntegerType(), "string": StringType(), "boolean": BooleanType(), "date": DateType()}


def _type(name: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[name]


def _struct(ddl: str) -> StructType:
    pairs = re.findall(r"(\w+) (decimal\(\d+,\d+\)|\w+)", ddl)
    return StructType([StructField(n, _type(t), True) for n, t in pairs])


def raw_schema(table: str) -> StructType:
    return _struct((RAW_DDL | JOB_DDL)[table])


def clean_schema(table: str) -> StructType:
    """Schema of a cleaned table: the raw one with date columns as dates."""
    dates = set(DATE_COLUMNS.get(table, ()))
    parts = []
    for field in raw_schema(table).fields:
        t = "date" if field.name in dates else field.dataType.simpleString()
        parts.append(f"{field.name} {t}")
    return _struct(", ".join(parts))


def key_column(table: str) -> str:
    """The declared primary key: the first column."""
    return raw_schema(table).fields[0].name
