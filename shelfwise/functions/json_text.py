"""JSON baskets and JSON row images.

A basket is read only when its text is one strict JSON object or array
(surrounding white space allowed, no trailing text, single quotes and bare
scalars refused).  Validation and parsing use Spark's variant type: the text
is wrapped as ``[text,hash]``, whose second element is the text's own hash only
when ``text`` is a single complete JSON value.  A bare object is a one-line basket.
Line fields are read as numbers or numeric strings; anything else is empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_FIELDS = ("product_id", "unit", "unit_price", "unit_price_discount")

_NUMERIC_KIND = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_WIDE = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text), F.lit("]")))


def json_is_valid(text: Column | str) -> Column:
    """True for one strict JSON object or array, false otherwise, null for null."""
    t = _col(text)
    w = _wrapped(t)
    starts = t.rlike(r"^[ \t\r\n]*[\[{]")
    complete = (F.try_variant_get(w, "$[1]", "long") == F.xxhash64(t)) & \
        F.try_variant_get(w, "$[2]", "variant").isNull()
    return F.when(t.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(starts & complete, F.lit(False)))


def basket_elements(text: Column | str) -> Column:
    """The basket's lines as ``array<variant>``; null when the text is not valid."""
    t = _col(text)
    value = F.try_variant_get(_wrapped(t), "$[0]", "variant")
    as_lines = F.when(t.rlike(r"^[ \t\r\n]*\{"), F.array(value)).otherwise(
        F.try_variant_get(value, "$", "array<variant>"))
    return F.when(json_is_valid(t), as_lines)


def field_raw(element: Column, name: str) -> Column:
    """The variant value of one key; SQL null when absent or not an object."""
    return F.try_variant_get(element, f"$.{name}", "variant")


def field_present(raw: Column) -> Column:
    """The key exists and is not JSON null."""
    return raw.isNotNull() & ~F.is_variant_null(raw)


def field_number(raw: Column) -> Column:
    """Number or numeric string as ``decimal(38,18)``; null for anything else."""
    kind = F.schema_of_variant(raw)
    as_number = F.try_variant_get(raw, "$", _WIDE)
    as_text = F.trim(F.try_variant_get(raw, "$", "string")).try_cast(_WIDE)
    return (F.when(kind.rlike(_NUMERIC_KIND), as_number)
            .when(kind == F.lit("STRING"), as_text))


def whole_number(num: Column, lo: int, hi: int) -> Column:
    """An integer within ``[lo, hi]``, or null for fractions and overflow."""
    ok = (num == F.floor(num)) & (num >= F.lit(lo)) & (num <= F.lit(hi))
    return F.when(ok, num.cast("decimal(38,0)").cast("long"))


def money4(num: Column, bound: str = "999999999999999.9999") -> Column:
    """Rounded half away from zero to 4 places, null when beyond ``decimal(19,4)``."""
    r = F.round(num, 4)
    ok = F.abs(r) <= F.lit(bound).cast("decimal(19,4)")
    return F.when(ok, r.cast("decimal(19,4)"))


def row_image(*cols: str) -> Column:
    """JSON object of the named columns in order; nulls left out, decimals keep scale."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))
