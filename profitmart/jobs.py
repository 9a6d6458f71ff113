"""Ready-to-run jobs: one function per report, each ``(spark, source_dir)``.

``source_dir`` is the folder holding the typed source tables
(``<source_dir>/<table>.parquet``). Each job builds its plan from those
tables with the default 2016 calendar and returns a DataFrame; nothing is
collected to the driver. Jobs that publish or load tables write under the
cluster's shared folder (see :func:`profitmart.session.shared_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitmart.functions.dates import Calendar
from profitmart.operators import (
    analytics,
    approx,
    cost_over_time,
    costing,
    demand_levels,
    inventory,
    planning,
    pricing,
    purchasing,
    quality,
    replenishment,
    scorecards,
    stock_flow,
    trends,
)
from profitmart.operators.star import Scope, Star
from profitmart.plans import assortment, incremental, ingest, product_history as history, refresh
from profitmart.plans.publish import PublishedStar, publish_star as publish_star_tables
from profitmart.plans.scope_layout import files_per_value, lay_out
from profitmart.session import output_root
from profitmart.sources import csv_drops
from profitmart.sources.tables import SourceTables
from profitmart.streaming import return_bursts, runs


def star_of(spark: SparkSession, source_dir: str) -> Star:
    return Star(SourceTables(spark, source_dir))


# --- silver ------------------------------------------------------------------

def flag_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).flagged


def cost_basis(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).cost_basis


def cost_source_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return costing.cost_source_counts(star_of(spark, source_dir).cost_basis)


# --- star --------------------------------------------------------------------

def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).fact_sales


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).dim_product


def dim_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).dim_vendor


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).dim_store


# --- dashboard -----------------------------------------------------------------

def top_products_by_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ranking(star_of(spark, source_dir), "product", "profit")


def top_products_by_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ranking(star_of(spark, source_dir), "product", "margin")


def top_vendors_by_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ranking(star_of(spark, source_dir), "vendor", "profit")


def top_vendors_by_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ranking(star_of(spark, source_dir), "vendor", "margin")


def top_products_by_profit_scoped(
    spark: SparkSession, source_dir: str, stores: tuple[int, ...] = (), dates=None, n: int = 10
) -> DataFrame:
    return analytics.ranking(star_of(spark, source_dir), "product", "profit", Scope(stores, dates), n)


def scope_fact_rows(
    spark: SparkSession, source_dir: str, stores: tuple[int, ...] = (), dates=None, active_only: bool = True
) -> DataFrame:
    return star_of(spark, source_dir).fact(Scope(stores, dates, active_only))


def summary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.scoped_summary(star_of(spark, source_dir))


def summary_metrics_scoped(
    spark: SparkSession, source_dir: str, stores: tuple[int, ...] = (), dates=None
) -> DataFrame:
    return analytics.scoped_summary(star_of(spark, source_dir), Scope(stores, dates))


def store_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.store_options(star_of(spark, source_dir).dim_store)


def ranking_report(
    spark: SparkSession, source_dir: str, stores: tuple[int, ...] = (), dates=None, n: int = 10
) -> DataFrame:
    """The four rankings. The KPI row of the same scope is written beside them, to ``ranking_report/kpis``."""
    report = analytics.ranking_report(star_of(spark, source_dir), Scope(stores, dates), n)
    report.kpis.write.mode("overwrite").parquet(output_root(spark, source_dir) + "/ranking_report/kpis")
    return report.rankings


def fact_totals(
    spark: SparkSession, source_dir: str, keys: tuple[str, ...] = ("store_fk",), active_only: bool = False
) -> DataFrame:
    return analytics.fact_totals(star_of(spark, source_dir).fact_sales, keys, active_only)


def enrich_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the silver table (flagged, costed sale lines) as Parquet, replacing
    earlier contents, and return it read back."""
    path = output_root(spark, source_dir) + "/silver/silver_sales"
    star_of(spark, source_dir).enriched.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- time ----------------------------------------------------------------------

def monthly_profit_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_profit_trend(star_of(spark, source_dir))


def store_month_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.store_month_profit(star_of(spark, source_dir))


def top_products_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.top_products_per_store(star_of(spark, source_dir))


def product_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.product_month_over_month(star_of(spark, source_dir))


def rolling_7day_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.rolling_7day_store_revenue(star_of(spark, source_dir))


def vendor_cumulative_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.vendor_cumulative_profit(star_of(spark, source_dir))


def abc_product_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.abc_product_classes(star_of(spark, source_dir))


def weekday_revenue_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.weekday_revenue_profile(star_of(spark, source_dir))


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return cost_over_time.month_close_restatement(SourceTables(spark, source_dir), Calendar())


def profit_at_daily_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return cost_over_time.profit_at_daily_cost(SourceTables(spark, source_dir))


def product_demand_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand_levels.product_demand_levels(SourceTables(spark, source_dir).store_sales, Calendar())


# --- scorecards ----------------------------------------------------------------

def store_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecards.store_scorecard(star_of(spark, source_dir))


def vendor_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecards.vendor_scorecard(star_of(spark, source_dir))


def classification_mix_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecards.classification_mix_by_store(star_of(spark, source_dir))


def return_rates_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecards.return_rates_by_product(star_of(spark, source_dir))


def anomaly_rate_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecards.anomaly_rate_by_store_month(star_of(spark, source_dir))


def missing_cost_exposure_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecards.missing_cost_exposure_by_vendor(star_of(spark, source_dir))


# --- audits and data quality ---------------------------------------------------

def audit_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_orphans(star_of(spark, source_dir))


def audit_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_star(star_of(spark, source_dir))


def audit_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_profit(star_of(spark, source_dir).fact_sales)


def item_brand_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.item_brand_conflicts(SourceTables(spark, source_dir).store_sales)


def vendor_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.vendor_name_variants(SourceTables(spark, source_dir))


def duplicate_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_sale_lines(SourceTables(spark, source_dir).store_sales)


def out_of_calendar_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.out_of_calendar_sales(SourceTables(spark, source_dir).store_sales, Calendar())


def catalog_duplicate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.catalog_duplicate_products(SourceTables(spark, source_dir).price_catalog)


def purchase_line_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return quality.purchase_line_exceptions(src.purchase_lines, src.price_catalog)


# --- stock -----------------------------------------------------------------------

def stock_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.stock_reconciliation(SourceTables(spark, source_dir), Calendar())


def inventory_turnover_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.inventory_turnover_by_store(SourceTables(spark, source_dir), Calendar())


def days_of_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.days_of_supply(SourceTables(spark, source_dir), Calendar())


def unsold_stock_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.unsold_stock_items(SourceTables(spark, source_dir), Calendar())


def sold_but_unstocked_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.sold_but_unstocked_items(SourceTables(spark, source_dir))


def store_openings_closings(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.store_openings_closings(SourceTables(spark, source_dir))


def stockout_days_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_flow.stockout_days_by_item(SourceTables(spark, source_dir), Calendar())


def fifo_profit_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_flow.fifo_profit_by_item(SourceTables(spark, source_dir), Calendar())


def stockouts_during_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_flow.stockouts_during_orders(SourceTables(spark, source_dir), Calendar())


def stock_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return replenishment.stock_transfer_plan(SourceTables(spark, source_dir), Calendar())


# --- purchasing ------------------------------------------------------------------

def purchase_cost_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.purchase_cost_by_month(SourceTables(spark, source_dir).purchase_lines)


def vendor_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.vendor_lead_times(SourceTables(spark, source_dir).purchase_lines)


def po_invoice_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return purchasing.po_invoice_reconciliation(src.purchase_lines, src.vendor_invoices)


def landed_cost_basis(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return purchasing.landed_cost_basis(src.purchase_lines, src.vendor_invoices)


def vendor_fill_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return purchasing.vendor_fill_rate(src.table("order_lines"), src.purchase_lines)


def purchase_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return replenishment.purchase_plan(SourceTables(spark, source_dir), Calendar())


# --- pricing ---------------------------------------------------------------------

def sales_price_vs_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return pricing.sales_price_vs_catalog(src.store_sales, src.price_catalog)


def excise_tax_rate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.excise_tax_rate_check(SourceTables(spark, source_dir).store_sales)


def price_outlier_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.price_outlier_lines(SourceTables(spark, source_dir).store_sales)


def price_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.price_change_impact(SourceTables(spark, source_dir).store_sales, Calendar())


# --- approximate and sampled -------------------------------------------------------

def approx_distinct_items_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_items_per_store(SourceTables(spark, source_dir).store_sales)


def approx_line_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_line_value_quantiles(SourceTables(spark, source_dir).store_sales)


def approx_top_products_by_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_products_by_lines(SourceTables(spark, source_dir).store_sales)


def stratified_sale_line_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.stratified_sale_line_sample(SourceTables(spark, source_dir).store_sales)


# --- raw CSV drops -------------------------------------------------------------------

def _ingest(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    drops = SourceTables(spark, source_dir).csv_drops
    loaded = ingest.ingest(spark, drops, f"{output_root(spark, source_dir)}/csv/{source}", (source,))
    return loaded.rows[source]


def ingest_sales_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "sales")


def ingest_purchases_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "purchases")


def ingest_price_catalog_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "price_catalog")


def ingest_opening_stock_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "beg_inv")


def ingest_closing_stock_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "end_inv")


def ingest_invoices_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "invoices")


def ingest_all_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    drops = SourceTables(spark, source_dir).csv_drops
    return ingest.ingest(spark, drops, f"{output_root(spark, source_dir)}/csv/all").counts()


def csv_file_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-file verdict. The lines of rejected files are written to a quarantine
    table (with the reason) apart from the lines of accepted files."""
    drops = SourceTables(spark, source_dir).csv_drops
    report = ingest.validate(spark, drops, output_root(spark, source_dir) + "/validation").report
    return report.select(
        "file_name", "source", "data_lines", "bad_lines", "missing_columns", "extra_columns", "accepted"
    )


def csv_bad_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    drops = SourceTables(spark, source_dir).csv_drops
    return csv_drops.bad_lines(csv_drops.checked_lines(drops, csv_drops.headers(drops)))


# --- publishing and refresh --------------------------------------------------------

def _published(spark: SparkSession, source_dir: str, root: str) -> PublishedStar:
    star = star_of(spark, source_dir)
    return publish_star_tables(star.tables(), root, spark, star.sources.store_sales.count())


def publish_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star from the sources and publish its five tables; counts read back."""
    root = output_root(spark, source_dir) + "/published_star"
    return _published(spark, source_dir, root).row_counts()


def star_scope_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star, lay its fact out for store and product filters, and count the files each store and product needs."""
    root = output_root(spark, source_dir) + "/scope_layout"
    return files_per_value(lay_out(_published(spark, source_dir, root).fact_sales, f"{root}/fact_by_scope"))


def csv_to_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all raw CSV files, build and publish the star from them, and return its fact."""
    root = output_root(spark, source_dir) + "/from_csv"
    return refresh.csv_to_star(spark, SourceTables(spark, source_dir).csv_drops, root).fact_sales


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild bronze, silver and star from the six sources; row counts per stage table."""
    root = output_root(spark, source_dir) + "/refresh"
    return refresh.full_refresh(spark, SourceTables(spark, source_dir), root).counts


def incremental_fact_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the lines of each quarter, then all later ones, into the fact; a later run takes what has arrived since."""
    root = output_root(spark, source_dir) + "/incremental_fact"
    job = incremental.IncrementalFact(spark, SourceTables(spark, source_dir), root)
    job.run(incremental.QUARTERS)
    job.run()
    return job.fact()


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the lines of each quarter, then all later ones, into the history of product attributes."""
    root = output_root(spark, source_dir) + "/product_history"
    job = history.ProductHistory(spark, SourceTables(spark, source_dir).store_sales, root)
    job.run(incremental.QUARTERS)
    job.run()
    return job.history()


def distinct_items_by_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store daily sketches of the items sold and merge them per store and month, per store, per month and in all."""
    root = output_root(spark, source_dir) + "/assortment"
    job = assortment.DailyAssortment(spark, SourceTables(spark, source_dir).store_sales, root)
    job.run(incremental.QUARTERS)
    job.run()
    return job.by_store_and_month()


# --- streams -------------------------------------------------------------------------

def _stream_out(spark: SparkSession, source_dir: str, name: str) -> str:
    return output_root(spark, source_dir) + f"/streams/{name}"


def stream_sales_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.run_sales_to_bronze(
        spark, f"{source_dir}/store_sales.parquet", _stream_out(spark, source_dir, "sales_to_bronze")
    )


def stream_distinct_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.run_distinct_sale_lines(
        spark, f"{source_dir}/store_sales.parquet", _stream_out(spark, source_dir, "distinct_sale_lines")
    )


def stream_flag_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.run_flag_alerts(
        spark, f"{source_dir}/store_sales.parquet", _stream_out(spark, source_dir, "flag_alerts")
    )


def stream_late_line_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.run_late_line_counts(
        spark, f"{source_dir}/store_sales.parquet", _stream_out(spark, source_dir, "late_line_counts")
    )


def stream_daily_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.run_daily_store_revenue(
        spark, f"{source_dir}/store_sales.parquet", _stream_out(spark, source_dir, "daily_store_revenue")
    )


def stream_return_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    return return_bursts.run_return_bursts(
        spark, f"{source_dir}/store_sales.parquet", _stream_out(spark, source_dir, "return_bursts")
    )


def stream_purchase_cost_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.run_purchase_cost_updates(
        spark, f"{source_dir}/purchase_lines.parquet", _stream_out(spark, source_dir, "purchase_cost_updates")
    )


# --- planning ------------------------------------------------------------------------

def weekly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.weekly_demand_forecast(SourceTables(spark, source_dir), Calendar())


def store_assortment_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.store_assortment_clusters(SourceTables(spark, source_dir))


def landed_margin_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: net profit and margin with ordinary and with freight-inclusive unit cost."""
    star = star_of(spark, source_dir)
    return purchasing.landed_margin_by_product(star, star.sources.purchase_lines, star.sources.vendor_invoices)
