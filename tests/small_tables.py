"""A small hand-checkable data set in the chain's schema, built in memory.

The names, stores and receipts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shelfwise.schemas import TABLES

d = dt.date

ROWS = {
    "city": [(1, "Győr", "Gyor", D("47.680000"), D("17.630000"), None, 90, "Hungary", "HU",
              "HUN", None, None)],
    "category": [(2, "DIV", None, "Food"), (3, "DIV", None, "NonFood"),
                 (21, "DEP", 2, "Bakery"), (31, "DEP", 3, "Home"),
                 (2110, "SEC", 21, "Bread"), (3110, "SEC", 31, "Wash"),
                 (2111, "GRP", 2110, "Loaves"), (2112, "GRP", 2110, "Buns"),
                 (3111, "GRP", 3110, "Powder")],
    "product_supplier": [(1, "Alfa"), (2, "Beta"), (3, "Gamma")],
    "product_brand": [(1, "Zed ", 1), (2, "Ace", 1), (3, "Mid", 2)],
    "product": [(1, "White", 2111, 1, 1), (2, "Rye", 2111, 2, 1), (3, "Soap", 3111, 3, 2)],
    "product_price": [(1, 90, D("100.00")), (2, 90, D("250.00")), (3, 90, D("999.99"))],
    "stores": [(1, "North", 1, "1K", "SM", 1), (2, "North", 1, "1K", "SM", 1),
               (3, "South", 5, "10K", "HM", 1)],
    "product_range": [(1, 1, "R"), (1, 2, "R"), (2, 1, "R"), (2, 2, "D"), (3, 1, "R"),
                      (3, 3, "R")],
    "scanned_gap": [(d(2021, 1, 1), 1, 2, False, None), (d(2021, 1, 2), 1, 1, True, None),
                    (d(2021, 1, 3), 2, 2, True, None), (d(2021, 1, 3), 3, 3, True, None)],
    "sales_header": [(1, 1, d(2021, 1, 2), D("425.0000"), None),
                     (2, 2, d(2021, 1, 3), D("100.0000"), None),
                     (3, 3, d(2021, 1, 17), D("999.9900"), None)],
    "sales_detail": [(1, 1, 1, 2, D("100.0000"), D("0.0000"), None),
                     (2, 1, 2, 1, D("250.0000"), D("0.1000"), None),
                     (3, 2, 1, 1, D("100.0000"), D("0.0000"), None),
                     (4, 3, 3, 1, D("999.9900"), D("0.0000"), None)],
}


class SmallTables:
    """Attribute access to the small tables, like :class:`shelfwise.sources.tables.Tables`."""

    def __init__(self, spark):
        self.spark = spark
        for name, rows in ROWS.items():
            setattr(self, name, spark.createDataFrame(rows, TABLES[name]))

    def __getitem__(self, name):
        return getattr(self, name)
