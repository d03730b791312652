"""Till baskets to receipts: validation, typed lines, outcomes and JSON baskets.

One basket is stored whole or not at all.  A basket is *skipped* when its
text is empty, not one strict JSON object or array, or has no lines; it is
*rejected* when its store is unknown or any line has an empty field, a value
that is not a number or is out of range, a discount below 0 or above the
unit price, or an unknown product.  Negative units, repeated and unlisted
products are accepted.  Everything is evaluated per basket in the JVM from
the variant-parsed text; copies of a message (same ``basket_id``) are one
basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.json_text import (
    basket_elements, field_number, field_present, field_raw, json_is_valid,
    money4, whole_number)
from shelfwise.functions.money import line_value, round4
from shelfwise.operators.dealing import dealt, tasks_for
from shelfwise.schemas import SMALLMONEY_MAX, SMALLMONEY_MIN

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
SHORT_MIN, SHORT_MAX = -(2 ** 15), 2 ** 15 - 1

BASKET_COLS = ["basket_id", "stores_id", "sales_date"]

#: A basket is as much work as about so many plain rows: it is parsed into its lines.
BASKET_WEIGHT = 20

# Reasons, in the order the first that applies is reported.
REJECT_REASONS = ("unknown_store", "missing_field", "bad_value", "bad_discount",
                  "unknown_product")
SKIP_REASONS = ("null_text", "invalid_json", "empty")

STORED_LINE_COLS = ["basket_id", "line_no", "sales_id", "stores_id", "sales_date",
                    "product_id", "unit", "unit_price", "unit_price_discount", "sub_total"]


def distinct_baskets(baskets: DataFrame) -> DataFrame:
    """One row per till message: rows sharing a ``basket_id`` are copies.

    Strict JSON allows repeated object keys, so the session's variant parser
    is told to accept them (the last value wins) before the plan is built.
    Baskets are dealt by their id to as many tasks as they are worth.
    """
    baskets.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return baskets.repartition(tasks_for(baskets, BASKET_WEIGHT), "basket_id").dropDuplicates(["basket_id"])


def basket_validity(baskets: DataFrame) -> DataFrame:
    """``(basket_id, is_valid)``: null text null, else strict object or array."""
    return distinct_baskets(baskets).select(
        "basket_id", json_is_valid("basket").alias("is_valid"))


def _lines(baskets: DataFrame) -> DataFrame:
    """One row per line of a valid basket with raw presence and numeric values."""
    exploded = baskets.select(
        *BASKET_COLS, F.posexplode(basket_elements("basket")).alias("pos", "e"))
    cols = [F.col(c) for c in BASKET_COLS] + [(F.col("pos") + 1).cast("int").alias("line_no")]
    for name in ("product_id", "unit", "unit_price", "unit_price_discount"):
        raw = field_raw(F.col("e"), name)
        cols.append(field_present(raw).alias(f"{name}__present"))
        cols.append(field_number(raw).alias(f"{name}__num"))
    return exploded.select(*cols)


def _typed(lines: DataFrame) -> DataFrame:
    return lines.select(
        *BASKET_COLS, "line_no",
        "product_id__present", "unit__present", "unit_price__present",
        "unit_price_discount__present",
        whole_number(F.col("product_id__num"), LONG_MIN, LONG_MAX).alias("product_id"),
        whole_number(F.col("unit__num"), LONG_MIN, LONG_MAX).alias("unit"),
        money4(F.col("unit_price__num")).alias("unit_price"),
        money4(F.col("unit_price_discount__num")).alias("unit_price_discount"))


def json_to_rows(baskets: DataFrame) -> DataFrame:
    """Typed lines of every valid basket; values that do not fit are empty."""
    return _typed(_lines(distinct_baskets(baskets))).select(
        "basket_id", "line_no", "product_id", "unit", "unit_price", "unit_price_discount")


def _in_money(c: F.Column) -> F.Column:
    return c.between(F.lit(SMALLMONEY_MIN).cast("decimal(19,4)"),
                     F.lit(SMALLMONEY_MAX).cast("decimal(19,4)"))


def checked_lines(baskets: DataFrame, product: DataFrame) -> DataFrame:
    """Typed lines of distinct valid baskets with a flag for each line rule."""
    typed = _typed(_lines(baskets))
    known = product.select(F.col("product_id").alias("known_id")).distinct()
    present = [F.col(f"{n}__present") for n in
               ("product_id", "unit", "unit_price", "unit_price_discount")]
    missing = ~(present[0] & present[1] & present[2] & present[3])
    bad = (F.col("product_id").isNull() | F.col("unit").isNull()
           | ~F.col("unit").between(SHORT_MIN, SHORT_MAX)
           | F.col("unit_price").isNull() | ~_in_money(F.col("unit_price"))
           | F.col("unit_price_discount").isNull() | ~_in_money(F.col("unit_price_discount")))
    bad_discount = ((F.col("unit_price_discount") < 0)
                    | (F.col("unit_price_discount") > F.col("unit_price")))
    out = typed.join(known, typed.product_id == known.known_id, "left")
    return out.select(
        *BASKET_COLS, "line_no", "product_id", "unit", "unit_price", "unit_price_discount",
        missing.alias("f_missing"),
        (~missing & bad).alias("f_bad"),
        F.coalesce(bad_discount, F.lit(False)).alias("f_discount"),
        F.col("known_id").isNull().alias("f_product"))


def basket_outcomes(baskets: DataFrame, product: DataFrame, stores: DataFrame,
                    lines: DataFrame | None = None) -> DataFrame:
    """One row per distinct basket: outcome accepted, skipped or rejected, and why.

    Accepted baskets carry their number of lines and ``sub_total``, the sum
    of exact line values rounded half away from zero to 4 places.  ``lines``
    may pass the already computed :func:`checked_lines` of the baskets.
    """
    b = distinct_baskets(baskets)
    heads = (b.join(stores.select(F.col("stores_id").alias("known_store")).distinct(),
                    b.stores_id == F.col("known_store"), "left")
             .select(*BASKET_COLS, F.col("basket").isNull().alias("is_null"),
                     F.coalesce(json_is_valid("basket"), F.lit(False)).alias("is_valid"),
                     F.col("known_store").isNotNull().alias("store_ok")))
    if lines is None:
        lines = checked_lines(b, product)
    value = line_value(F.col("unit_price").cast("decimal(10,4)"),
                       F.col("unit_price_discount").cast("decimal(10,4)"),
                       F.col("unit").cast("smallint"))
    flags = lines.groupBy("basket_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bool_or("f_missing").alias("any_missing"),
        F.bool_or("f_bad").alias("any_bad"),
        F.bool_or("f_discount").alias("any_discount"),
        F.bool_or("f_product").alias("any_product"),
        F.sum(F.when(~(F.col("f_missing") | F.col("f_bad")), value)).alias("v"))
    # Texts are estimated far too small, so the planner would broadcast any number of baskets.
    out = heads.join(flags.hint("merge"), "basket_id", "left")
    n = F.coalesce(F.col("n_lines"), F.lit(0))
    reason = (F.when(F.col("is_null"), "null_text")
              .when(~F.col("is_valid"), "invalid_json")
              .when(n == 0, "empty")
              .when(~F.col("store_ok"), "unknown_store")
              .when(F.col("any_missing"), "missing_field")
              .when(F.col("any_bad"), "bad_value")
              .when(F.col("any_discount"), "bad_discount")
              .when(F.col("any_product"), "unknown_product"))
    outcome = (F.when(reason.isin(*SKIP_REASONS), "skipped")
               .when(reason.isNotNull(), "rejected").otherwise("accepted"))
    return out.select(
        *BASKET_COLS, outcome.alias("outcome"), reason.alias("reason"),
        n.cast("int").alias("n_lines"),
        F.when(reason.isNull(), round4(F.col("v")).cast("decimal(19,4)")).alias("sub_total"))


def reject_receipts(baskets: DataFrame, product: DataFrame, stores: DataFrame) -> DataFrame:
    """Baskets that are not stored, with outcome skipped or rejected and the reason."""
    return (basket_outcomes(baskets, product, stores)
            .filter(F.col("outcome") != "accepted")
            .select("basket_id", "outcome", "reason"))


def accepted_lines(baskets: DataFrame, product: DataFrame, stores: DataFrame,
                   outcomes: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Lines of accepted baskets, typed as stored, with the basket's ``sub_total``.

    ``outcomes`` and ``lines`` may pass already computed
    :func:`basket_outcomes` and :func:`checked_lines` results.
    """
    if lines is None:
        lines = checked_lines(distinct_baskets(baskets), product)
    if outcomes is None:
        outcomes = basket_outcomes(baskets, product, stores, lines)
    outcomes = (outcomes.filter(F.col("outcome") == "accepted")
                .select("basket_id", "sub_total"))
    return lines.join(outcomes.hint("merge"), "basket_id").select(
        *BASKET_COLS, "line_no", "product_id",
        F.col("unit").cast("smallint").alias("unit"),
        F.col("unit_price").cast("decimal(10,4)").alias("unit_price"),
        F.col("unit_price_discount").cast("decimal(10,4)").alias("unit_price_discount"),
        "sub_total")


def receipt_baskets(sales_header: DataFrame, sales_detail: DataFrame) -> DataFrame:
    """Each stored receipt's lines as the JSON basket a till sends.

    Lines are ordered by ``detail_id``; prices keep their 4 places and empty
    fields are left out.  A receipt without lines has no basket.
    """
    sales_header, sales_detail = dealt("sales_id", sales_header, sales_detail)
    lines = (sales_detail.dropDuplicates(["sales_id", "detail_id"])
             .groupBy("sales_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "detail_id", "product_id", "unit", "unit_price",
                 "unit_price_discount"))).alias("ls")))
    basket = F.to_json(F.transform("ls", lambda x: F.struct(
        x["product_id"].alias("product_id"), x["unit"].alias("unit"),
        x["unit_price"].alias("unit_price"),
        x["unit_price_discount"].alias("unit_price_discount"))))
    heads = sales_header.dropDuplicates(["sales_id"]).select("sales_id", "stores_id", "sales_date")
    return heads.join(lines, "sales_id", "left").select(
        "sales_id", "stores_id", "sales_date",
        F.when(F.col("ls").isNotNull(), basket).alias("basket"))
