"""Ready-to-run jobs: each reads the tables under a data folder and returns
its result as a DataFrame, with the chain's default parameters.

Every job takes ``(spark, data_dir)``.  Jobs that write (ingestion, layouts,
exports, samples) write under a new folder of the shared working folder
named by ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import GRAINS, calendar as calendar_days
from shelfwise.functions.dates import period_label as label_of, sunday_week as week_of
from shelfwise.functions.randomness import uniform_int
from shelfwise.operators import affinity, candidates, forecast, missions, review, substitutes
from shelfwise.operators import missed_gaps as unseen
from shelfwise.operators import assortment as A
from shelfwise.operators import audit as AU
from shelfwise.operators import availability as V
from shelfwise.operators import collation as C
from shelfwise.operators import dimensions as D
from shelfwise.operators import profile as P
from shelfwise.operators import quality as Q
from shelfwise.operators import receipts as R
from shelfwise.operators import sales as S
from shelfwise.operators import sampling as G
from shelfwise.plans import ingest as I
from shelfwise.plans import reports as RP
from shelfwise.plans import sales_mart as mart
from shelfwise.plans import simulation as SIM
from shelfwise.schemas import BUSINESS_TABLES, WINDOW_END, WINDOW_START
from shelfwise.session import shared_dir
from shelfwise.sources import catalog, export, layout
from shelfwise.sources.batches import BatchStore
from shelfwise.sources.delimited import column_defaults as fill_counts, apply_defaults
from shelfwise.sources.tables import Tables

SEED = 42
FLAGSHIP = 10000
LOAD_TIME = dt.datetime(2021, 7, 1, 6, 0, 0)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared working folder."""
    return f"{shared_dir(spark)}/shelfwise/{job}/{uuid.uuid4().hex}"


def business_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {name: t[name] for name in BUSINESS_TABLES}


# Dimensions

def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.category_hierarchy(Tables(spark, data_dir).category)


def product_info(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.product_info(t.product, t.category, t.product_brand, t.product_supplier)


def store_info(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.store_info(t.stores, t.city)


def supplier_info(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.supplier_info(t.product_supplier, t.product_brand, t.product)


def dimension_label(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.dimension_labels(t.product, t.category, t.stores, t.city)


# Assortment

def listed_range(spark: SparkSession, data_dir: str, stores_id: int | None = None) -> DataFrame:
    return A.listed_range(Tables(spark, data_dir).product_range, stores_id)


def range_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.range_position(Tables(spark, data_dir).product_range)


def assortment_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.assortment_by_format(t.product, t.category, t.product_range, t.stores)


def assortment_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.assortment_by_store(t.product_range, t.product, t.stores)


# Text rules

def collated_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.collated_match(Tables(spark, data_dir).product)


def sort_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sort_collated(Tables(spark, data_dir).stores)


# Calendar and periods

def calendar(spark: SparkSession, data_dir: str, start: str | None = None,
             end: str | None = None) -> DataFrame:
    """Days between two dates; by default the span of the scanned dates."""
    if start is None or end is None:
        row = Tables(spark, data_dir).scanned_gap.agg(
            F.min("scanned_date"), F.max("scanned_date")).first()
        start = start or row[0]
        end = end or row[1]
    return calendar_days(spark, start, end)


def sunday_week(spark: SparkSession, data_dir: str) -> DataFrame:
    days = Tables(spark, data_dir).sales_header.select("sales_date").distinct()
    return days.select("sales_date", F.year("sales_date").alias("year"),
                       week_of("sales_date").alias("week"))


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    days = Tables(spark, data_dir).sales_header.select("sales_date").distinct()
    grains = days.select("sales_date", F.explode(F.array(*[F.lit(g) for g in GRAINS])).alias("grain"))
    label = F.coalesce(*[F.when(F.col("grain") == g, label_of("sales_date", g)) for g in GRAINS])
    return grains.select("sales_date", "grain", label.alias("label"))


# Sales and receipts

def sales_by_period_long(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                         end: str = WINDOW_END, grain: str = "w",
                         dimension: str = "dep3") -> DataFrame:
    t = Tables(spark, data_dir)
    return S.sales_by_period_long(t.sales_header, t.sales_detail, t.product, t.category,
                                  t.stores, t.city, start, end, grain, dimension)


def sales_by_period_long_from_layout(spark: SparkSession, data_dir: str, layout_dir: str,
                                    start: str = WINDOW_START, end: str = WINDOW_END,
                                    grain: str = "w", dimension: str = "dep3") -> DataFrame:
    """The sales long form over facts laid out by month (see ``partitioned_write``).

    Both headers and lines are read for the window's months only, so the
    large header-line join reads no other month.
    """
    from shelfwise.functions.dates import as_date
    t = Tables(spark, data_dir)
    first, last = as_date(start).strftime("%Y-%m"), as_date(end).strftime("%Y-%m")
    heads = layout.read_month_range(spark, layout_dir, "sales_header", first, last)
    lines = layout.read_month_range(spark, layout_dir, "sales_detail", first, last)
    return S.sales_by_period_long(heads.drop("month"), lines.drop("month"), t.product,
                                  t.category, t.stores, t.city, start, end, grain, dimension)


def sales_by_period_long_layout(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Lay the facts out by month, then run the weekly dep3 report over the layout."""
    out_dir = out_dir or run_dir(spark, "sales_by_period_long_layout")
    layout.write_by_month(Tables(spark, data_dir).sales_header,
                          Tables(spark, data_dir).sales_detail, out_dir)
    return sales_by_period_long_from_layout(spark, data_dir, out_dir)


def sales_by_period(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                    end: str = WINDOW_END, grain: str = "w", dimension: str = "dep3",
                    measure: str = "unit") -> DataFrame:
    return RP.sales_by_period(Tables(spark, data_dir), start, end, grain, dimension, measure)


def line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.line_values(Tables(spark, data_dir).sales_detail)


def receipt_total(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.receipt_totals(t.sales_header, t.sales_detail)


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.receipt_reconciliation(t.sales_header, t.sales_detail)


def sales_on_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.sales_on_gap_days(t.sales_header, t.sales_detail, V.decided_scans(t.scanned_gap))


def json_array_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.receipt_baskets(t.sales_header, t.sales_detail)


def range_review(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                 end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, data_dir)
    return review.range_review(t.product_range, t.product, t.stores, t.scanned_gap,
                               t.sales_header, t.sales_detail, start, end)


def range_candidates(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                     end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, data_dir)
    return candidates.range_candidates(t.product_range, t.product, t.stores, t.sales_header,
                                       t.sales_detail, start, end)


def gap_substitutes(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                    end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, data_dir)
    return substitutes.gap_substitutes(t.product_range, t.product, t.stores, t.scanned_gap,
                                       t.sales_header, t.sales_detail, start, end)


def missed_gaps(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, data_dir)
    return unseen.missed_gaps(t.sales_header, t.sales_detail, t.product_range, t.scanned_gap,
                              t.product, t.stores, start, end)


def shopping_missions(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    t = Tables(spark, data_dir)
    return missions.shopping_missions(t.sales_detail, t.product, t.category, k)


def sales_mart(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish the sales table and its quarantine; returns the sales table."""
    built = mart.SalesMart(spark, store_dir or run_dir(spark, "sales_mart"))
    built.publish(Tables(spark, data_dir))
    return built.sales()


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.bought_together(Tables(spark, data_dir).sales_detail)


def demand_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2021-06-02",
                    horizon: int = 28) -> DataFrame:
    t = Tables(spark, data_dir)
    return forecast.demand_forecast(t.sales_header, t.sales_detail, t.product, t.category,
                                    t.stores, cutoff, horizon)


# Availability

def availability_long(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                      end: str = WINDOW_END, grain: str = "w",
                      dimension: str = "dep2") -> DataFrame:
    t = Tables(spark, data_dir)
    return V.availability_long(t.product_range, t.scanned_gap, t.product, t.category,
                               t.stores, t.city, start, end, grain, dimension)


def availability_by_period(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                           end: str = WINDOW_END, grain: str = "w",
                           dimension: str = "dep2") -> DataFrame:
    return RP.availability_by_period(Tables(spark, data_dir), start, end, grain, dimension)


def store_day_availability(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                           end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, data_dir)
    return V.store_day_availability(t.product_range, t.scanned_gap, t.product, t.stores,
                                    start, end)


# Baskets

def json_is_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.basket_validity(Tables(spark, data_dir).baskets)


def json_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.json_to_rows(Tables(spark, data_dir).baskets)


def reject_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.reject_receipts(t.baskets, t.product, t.stores)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return I.surrogate_keys(t.baskets, t.product, t.stores, t.sales_header)


def ingest_receipts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest all baskets into a receipt store; returns the stored lines."""
    t = Tables(spark, data_dir)
    store = I.ReceiptStore(spark, store_dir or run_dir(spark, "ingest_receipts"))
    I.ingest_batch(store, t.baskets, t.product, t.stores, t.sales_header, t.sales_detail)
    return store.receipt_lines().select(*R.STORED_LINE_COLS)


# Quality

def _check(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return Q.CHECKS[name](business_tables(spark, data_dir))
    job.__name__ = name
    job.__doc__ = Q.CHECKS[name].__doc__
    return job


check_not_null = _check("check_not_null")
check_unique = _check("check_unique")
check_foreign_key = _check("check_foreign_key")
check_domain = _check("check_domain")
check_expression = _check("check_expression")
check_width = _check("check_width")


def quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summary of all checks; findings and quarantined rows are written as tables."""
    tables = business_tables(spark, data_dir)
    out_dir = out_dir or run_dir(spark, "quality_report")
    findings = Q.all_findings(tables)
    findings.write.mode("errorifexists").parquet(f"{out_dir}/findings")
    stored = spark.read.parquet(f"{out_dir}/findings")
    for t in BUSINESS_TABLES:
        Q.quarantine(t, tables[t], stored).write.mode("errorifexists").parquet(
            f"{out_dir}/quarantine/{t}")
    return Q.quality_report(stored)


def global_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.global_bounds(business_tables(spark, data_dir))


def column_defaults(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Counts of defaults filled; the filled tables are written as well."""
    tables = business_tables(spark, data_dir)
    out_dir = out_dir or run_dir(spark, "column_defaults")
    counts = fill_counts(tables, loaded_at)
    for t in ("product_range", "scanned_gap", "sales_header", "sales_detail"):
        apply_defaults(t, tables[t], loaded_at).write.mode("errorifexists").parquet(f"{out_dir}/{t}")
    return counts


# Layout, export and catalog

def partitioned_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    out_dir = out_dir or run_dir(spark, "partitioned_write")
    layout.write_by_month(t.sales_header, t.sales_detail, out_dir)
    return layout.month_counts(spark, out_dir)


def report_export(spark: SparkSession, data_dir: str, null_text: str = "",
                  out_dir: str | None = None) -> DataFrame:
    """Weekly units by dep3 as spreadsheet text; also written as a text file."""
    from shelfwise.functions.text import hungarian
    report = RP.weekly_units_dep3(Tables(spark, data_dir))
    lines = export.export_lines(report, hungarian("ObjectName"), null_text)
    out_dir = out_dir or run_dir(spark, "report_export")
    export.write_lines(lines, f"{out_dir}/weekly_units_dep3")
    return lines


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.register_tables(spark, business_tables(spark, data_dir))


# Sampling

def random_int(spark: SparkSession, data_dir: str, lo: int = 1, hi: int = 6,
               seed: int = SEED, tag: str = "die") -> DataFrame:
    lines = Tables(spark, data_dir).sales_detail.select("detail_id").distinct()
    return lines.select("detail_id", uniform_int(seed, tag, ["detail_id"], lo, hi).alias("draw"))


def sample_baskets(spark: SparkSession, data_dir: str, stores_id: int = FLAGSHIP,
                   seed: int = SEED, country_id: int = G.DEFAULT_COUNTRY) -> DataFrame:
    t = Tables(spark, data_dir)
    return G.sample_baskets(t.product, t.category, t.product_range, t.product_price,
                            stores_id, seed, country_id)


def sample_baskets_json(spark: SparkSession, data_dir: str, sales_date: str = "2021-03-05",
                        stores_id: int = FLAGSHIP, seed: int = SEED,
                        country_id: int = G.DEFAULT_COUNTRY) -> DataFrame:
    t = Tables(spark, data_dir)
    return G.sample_baskets_json(t.product, t.category, t.product_range, t.product_price,
                                 t.scanned_gap, sales_date, stores_id, seed, country_id)


def sample_gaps(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                end: str = WINDOW_END, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Draw gaps for the window and append them to a scanned_gap store."""
    t = Tables(spark, data_dir)
    store = BatchStore(spark, out_dir or run_dir(spark, "sample_gaps"))
    return SIM.write_sample_gaps(store, t.stores, t.product_range, start, end, seed, LOAD_TIME)


def sample_receipts(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                    end: str = WINDOW_END, seed: int = SEED,
                    out_dir: str | None = None) -> DataFrame:
    """Simulate trading for the window and store the receipts with new ids."""
    t = Tables(spark, data_dir)
    lines = SIM.sample_receipt_lines(t.stores, t.product, t.category, t.product_range,
                                     t.product_price, t.scanned_gap, start, end, seed)
    store = BatchStore(spark, out_dir or run_dir(spark, "sample_receipts"))
    laid = lines.checkpoint(eager=True)
    SIM.write_sample_receipts(store, laid, t.sales_header, t.sales_detail, LOAD_TIME)
    return laid


def json_row_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.price_images(Tables(spark, data_dir).product_price)
