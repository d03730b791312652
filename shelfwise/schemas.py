"""Declared tables of the chain: column types, keys and constraint metadata.

All ids are ``bigint``; money is decimal, never floating point.  The same
definitions drive typed reads of Parquet and delimited files, the quality
checks and the audit images.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
SHORT = T.ShortType()
TEXT = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


TABLES: dict[str, T.StructType] = {
    "city": _schema(
        ("city_id", LONG), ("city_name", TEXT), ("city_name_ascii", TEXT),
        ("lat", _dec(9, 6)), ("long", _dec(9, 6)), ("population_number", LONG),
        ("country_id", LONG), ("country_name", TEXT), ("country_code_iso2", TEXT),
        ("country_code_iso3", TEXT), ("currency", TEXT), ("currency_code_iso", TEXT)),
    "category": _schema(
        ("code", LONG), ("level", TEXT), ("parent_code", LONG), ("name", TEXT)),
    "product_supplier": _schema(("supplier_id", LONG), ("supplier_name", TEXT)),
    "product_brand": _schema(
        ("brand_id", LONG), ("brand_name", TEXT), ("supplier_id", LONG)),
    "product": _schema(
        ("product_id", LONG), ("product_name", TEXT), ("grp", LONG),
        ("brand_id", LONG), ("supplier_id", LONG)),
    "product_price": _schema(
        ("product_id", LONG), ("country_id", LONG), ("price", _dec(9, 2))),
    "stores": _schema(
        ("stores_id", LONG), ("stores_name", TEXT), ("format_id", LONG),
        ("format_type_1", TEXT), ("format_type_2", TEXT), ("city_id", LONG)),
    "product_range": _schema(
        ("stores_id", LONG), ("product_id", LONG), ("range", TEXT)),
    "scanned_gap": _schema(
        ("scanned_date", DATE), ("stores_id", LONG), ("product_id", LONG),
        ("gap", BOOL), ("modified_date", TS)),
    "sales_header": _schema(
        ("sales_id", LONG), ("stores_id", LONG), ("sales_date", DATE),
        ("sub_total", _dec(19, 4)), ("modified_date", TS)),
    "sales_detail": _schema(
        ("detail_id", LONG), ("sales_id", LONG), ("product_id", LONG),
        ("unit", SHORT), ("unit_price", _dec(10, 4)),
        ("unit_price_discount", _dec(10, 4)), ("modified_date", TS)),
    "baskets": _schema(
        ("basket_id", LONG), ("stores_id", LONG), ("sales_date", DATE),
        ("received_at", TS), ("basket", TEXT)),
}

AUDIT_LOG = _schema(
    ("Auditlog_id", LONG), ("TableName", TEXT), ("OldRowData", TEXT),
    ("NewRowData", TEXT), ("DmlType", TEXT), ("DmlTimestamp", TS),
    ("DmlCreatedBy", TEXT), ("TrxTimestamp", TS))

# The eleven tables a full load replaces; the audit table is never emptied.
BUSINESS_TABLES = [
    "city", "category", "product_supplier", "product_brand", "product",
    "product_price", "stores", "product_range", "scanned_gap",
    "sales_header", "sales_detail",
]

# Columns that identify a row in quality findings.
ROW_KEYS: dict[str, list[str]] = {
    "city": ["city_id"],
    "category": ["code"],
    "product_supplier": ["supplier_id"],
    "product_brand": ["brand_id"],
    "product": ["product_id"],
    "product_price": ["product_id", "country_id"],
    "stores": ["stores_id"],
    "product_range": ["stores_id", "product_id"],
    "scanned_gap": ["scanned_date", "stores_id", "product_id"],
    "sales_header": ["sales_id"],
    "sales_detail": ["detail_id"],
}

# Columns that may be empty: optional facts, audit times and defaulted flags.
NULLABLE: dict[str, set[str]] = {
    "city": {"population_number", "currency", "currency_code_iso"},
    "product_range": {"range"},
    "scanned_gap": {"gap", "modified_date"},
    "sales_header": {"modified_date"},
    "sales_detail": {"unit_price_discount", "modified_date"},
}

# Declared text widths in characters.
TEXT_WIDTHS: dict[str, dict[str, int]] = {
    "city": {"city_name": 128, "city_name_ascii": 128, "country_name": 128,
             "currency": 128, "country_code_iso2": 2, "country_code_iso3": 3,
             "currency_code_iso": 3},
    "category": {"name": 100},
    "product_supplier": {"supplier_name": 128},
    "product_brand": {"brand_name": 128},
    "product": {"product_name": 128},
    "stores": {"stores_name": 128, "format_type_1": 20, "format_type_2": 20},
    "product_range": {"range": 1},
}

# The money type of receipt lines holds -214748.3648 .. 214748.3647.
SMALLMONEY_MIN = "-214748.3648"
SMALLMONEY_MAX = "214748.3647"
MONEY_COLUMNS: dict[str, list[str]] = {
    "sales_detail": ["unit_price", "unit_price_discount"],
}

# The trading window of the data set.
WINDOW_START = "2021-01-01"
WINDOW_END = "2021-06-30"

# Size classes of store formats, smallest first.
SIZE_CLASSES = ["SM", "MM", "HM"]
