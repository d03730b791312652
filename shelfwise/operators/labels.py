"""Report labels: one row label per product or store under a dimension.

Labels that are equal ignoring case and trailing blanks are one row and are
shown as their smallest spelling by code point; an empty label is a row of
its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import text_key
from shelfwise.operators.dimensions import (
    PRODUCT_DIMENSIONS, check_dimension, product_labels, store_labels)


def label_side(dimension: str) -> str:
    """``product_id`` or ``stores_id``: the key a dimension labels."""
    return "product_id" if check_dimension(dimension) in PRODUCT_DIMENSIONS else "stores_id"


def label_map(dimension: str, product: DataFrame, category: DataFrame,
              stores: DataFrame, city: DataFrame) -> DataFrame:
    """``(<key>, label, label_key)`` for the dimension's objects."""
    if label_side(dimension) == "product_id":
        labels = product_labels(product, category, dimension)
    else:
        labels = store_labels(stores, city, dimension)
    return labels.withColumn("label_key", text_key("label"))


def show_smallest_spelling(df: DataFrame, label_col: str = "label",
                           key_col: str = "label_key",
                           out_col: str = "ObjectName") -> DataFrame:
    """Replace each label by the smallest spelling of its key among the rows.

    The rows are already aggregated per label and period, so the window
    partitions hold one key's periods only.
    """
    w = Window.partitionBy(key_col)
    return df.withColumn(out_col, F.min(label_col).over(w))
