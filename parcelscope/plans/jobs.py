"""Runnable jobs: each takes a session and a source folder and returns a DataFrame.

A source folder holds the seven marketplace tables (see
``parcelscope.sources.schema``).  Jobs are lazy unless they publish files;
slice and ranking jobs use their documented defaults (all years, all
regions, a minimum sample of 100 eligible orders).
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import (buyers, cubes, facts, handoff, lanes, late_chance, promises, quality, reports, seller_cities,
                                   seller_records, summaries, transit)
from parcelscope.plans import cleaning, dashboard, publish
from parcelscope.session import fresh_work_dir, stored
from parcelscope.sources import csv_files
from parcelscope.sources import schema as S
from parcelscope.sources import writers as W
from parcelscope.sources.manifest import source_manifest as manifest_of
from parcelscope.sources.manifest import source_row_counts
from parcelscope.sources.tables import load_sources, read_landed, read_raw, read_raw_tables


def _order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return facts.order_fact(s.orders, s.customers, s.items, s.reviews)


def _seller_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    of = facts.order_fact(s.orders, s.customers, s.items, s.reviews)
    return facts.seller_fact(of, s.sellers)


def _category_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    of = facts.order_fact(s.orders, s.customers, s.items, s.reviews)
    return facts.category_fact(facts.category_items(s.items, s.products, s.translation), of)


# Fact-level building blocks.

def typed_order_items(spark, source_dir):
    return facts.typed_order_items(load_sources(spark, source_dir).items)


def item_totals(spark, source_dir):
    return facts.item_totals(load_sources(spark, source_dir).items)


def review_totals(spark, source_dir):
    return facts.review_totals(load_sources(spark, source_dir).reviews)


def category_items(spark, source_dir):
    s = load_sources(spark, source_dir)
    return facts.category_items(s.items, s.products, s.translation)


# Reports straight from the facts.

def status_distribution(spark, source_dir):
    return reports.status_distribution(load_sources(spark, source_dir).orders)


def headline_kpis(spark, source_dir):
    return reports.headline_kpis(_order_fact(spark, source_dir))


def monthly_trend(spark, source_dir):
    return reports.monthly_trend(_order_fact(spark, source_dir))


def state_priority(spark, source_dir, min_eligible: int = 100):
    return reports.state_priority(_order_fact(spark, source_dir), min_eligible)


def state_priority_by_rate(spark, source_dir, min_eligible: int = 100):
    return reports.state_priority(_order_fact(spark, source_dir), min_eligible, by="late_pct")


def _order_fact_and_sellers(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    s = load_sources(spark, source_dir)
    return facts.order_fact(s.orders, s.customers, s.items, s.reviews), s.sellers


def seller_priority(spark, source_dir, min_eligible: int = 100):
    return reports.seller_priority(*_order_fact_and_sellers(spark, source_dir), min_eligible)


def seller_priority_top15(spark, source_dir, min_eligible: int = 100):
    return reports.seller_priority(*_order_fact_and_sellers(spark, source_dir), min_eligible, limit=15)


def category_priority(spark, source_dir, min_eligible: int = 100, limit: int = 15):
    return reports.category_priority(_category_fact(spark, source_dir), min_eligible, limit)


def reviews_by_delivery(spark, source_dir):
    return reports.reviews_by_delivery(_order_fact(spark, source_dir))


def grain_counts(spark, source_dir):
    return reports.grain_counts(_order_fact(spark, source_dir))


def cancellation_rate(spark, source_dir):
    return reports.cancellation_rate(load_sources(spark, source_dir).orders)


def scoped_delivery_kpis(spark, source_dir, year=None, state=None):
    return reports.scoped_delivery_kpis(_order_fact(spark, source_dir), year, state)


def findings(spark, source_dir, min_eligible: int = 100):
    s = load_sources(spark, source_dir)
    of = facts.order_fact(s.orders, s.customers, s.items, s.reviews)
    return reports.findings(of, s.sellers, min_eligible)


def seller_state_rank(spark, source_dir, min_eligible: int = 100):
    return reports.seller_state_rank(*_order_fact_and_sellers(spark, source_dir), min_eligible)


def lane_delay_matrix(spark, source_dir):
    return reports.lane_delay_matrix(*_order_fact_and_sellers(spark, source_dir))


def seller_scorecard(spark, source_dir):
    return reports.seller_scorecard(*_order_fact_and_sellers(spark, source_dir))


def state_month_late_matrix(spark, source_dir):
    return reports.state_month_late_matrix(_order_fact(spark, source_dir))


def delivery_promise_gap_by_state(spark, source_dir):
    return reports.delivery_promise_gap_by_state(_order_fact(spark, source_dir))


def review_gap_by_state(spark, source_dir):
    return reports.review_gap_by_state(cubes.review_cube(_order_fact(spark, source_dir)))


def state_late_rate_by_year(spark, source_dir):
    return reports.state_late_rate_by_year(_order_fact(spark, source_dir))


def approx_delivery_days_quantiles(spark, source_dir):
    return reports.approx_delivery_days_quantiles(_order_fact(spark, source_dir))


def approx_distinct_buyers_by_month(spark, source_dir):
    s = load_sources(spark, source_dir)
    return reports.approx_distinct_buyers_by_month(facts.order_outcome(s.orders), s.customers)


# Cubes and dashboard slices.

def monthly_cube(spark, source_dir):
    return cubes.monthly_cube(_order_fact(spark, source_dir))


def seller_cube(spark, source_dir):
    return cubes.seller_cube(*_order_fact_and_sellers(spark, source_dir))


def category_cube(spark, source_dir):
    return cubes.category_cube(_category_fact(spark, source_dir))


def review_cube(spark, source_dir):
    return cubes.review_cube(_order_fact(spark, source_dir))


def cube_regroup_by_state(spark, source_dir):
    return cubes.cube_regroup_by_state(monthly_cube(spark, source_dir))


def slice_domains(spark, source_dir):
    return cubes.slice_domains(monthly_cube(spark, source_dir))


def slice_kpis(spark, source_dir, year=None, state=None):
    return cubes.slice_kpis(monthly_cube(spark, source_dir), year, state)


def slice_sales_trend(spark, source_dir, year=None, state=None):
    return cubes.slice_sales_trend(monthly_cube(spark, source_dir), year, state)


def slice_review_means(spark, source_dir, year=None, state=None):
    return cubes.slice_review_means(review_cube(spark, source_dir), year, state)


def top_states(spark, source_dir, year=None, state=None, min_eligible: int = 100, limit: int = 7):
    return cubes.top_states(monthly_cube(spark, source_dir), year, state, min_eligible, limit)


def top_sellers(spark, source_dir, year=None, state=None, min_eligible: int = 100, limit: int = 15):
    return cubes.top_sellers(seller_cube(spark, source_dir), year, state, min_eligible, limit)


def top_categories(spark, source_dir, year=None, state=None, min_eligible: int = 100, limit: int = 10):
    return cubes.top_categories(category_cube(spark, source_dir), year, state, min_eligible, limit)


def investigation_focus(spark, source_dir, year=None, state=None, min_eligible: int = 100):
    return cubes.investigation_focus(monthly_cube(spark, source_dir), year, state, min_eligible)


# Loading, provenance and validation.

def load_sources_summary(spark, source_dir):
    """Bind all seven tables by name (failing on a missing table or column)
    and count the rows read."""
    return source_row_counts(load_sources(spark, source_dir).by_table())


def source_manifest(spark, source_dir):
    return manifest_of(spark, source_dir)


def _raw(spark, source_dir):
    return read_raw_tables(spark, source_dir)


def check_shape(spark, source_dir):
    return quality.check_shape(_raw(spark, source_dir))


def check_null_keys(spark, source_dir):
    return quality.check_null_keys(_raw(spark, source_dir))


def check_unique_keys(spark, source_dir):
    return quality.check_unique_keys(_raw(spark, source_dir))


def check_foreign_keys(spark, source_dir):
    return quality.check_foreign_keys(_raw(spark, source_dir))


def check_review_scores(spark, source_dir):
    return quality.check_review_scores(read_raw(spark, source_dir, S.REVIEWS))


def check_purchase_timestamps(spark, source_dir):
    return quality.check_purchase_timestamps(read_raw(spark, source_dir, S.ORDERS))


def check_money(spark, source_dir):
    return quality.check_money(read_raw(spark, source_dir, S.ITEMS))


def validate_sources(spark, source_dir):
    return quality.validate_sources(_raw(spark, source_dir))


def validation_offenders(spark, source_dir, dest: str | None = None):
    """Offending values per failed check; the offending source rows are also
    written to one quarantine table per source under ``dest``."""
    raw = _raw(spark, source_dir)
    dest = dest or fresh_work_dir(spark, "quarantine")
    orphans = stored(quality.orphan_values(raw), "orphans")
    for table, rows in quality.offending_rows(raw, orphans).items():
        rows.write.parquet(f"{dest}/{table}")
    return quality.validation_offenders(raw, orphans)


# Reconciliation and warnings.

def reconcile_grain(spark, source_dir):
    s = load_sources(spark, source_dir)
    return quality.reconcile_grain(s.orders, _order_fact(spark, source_dir))


def reconcile_sales(spark, source_dir):
    s = load_sources(spark, source_dir)
    return quality.reconcile_sales(s.items, facts.order_fact(s.orders, s.customers, s.items, s.reviews))


def reconcile_category_sales(spark, source_dir):
    s = load_sources(spark, source_dir)
    return quality.reconcile_category_sales(s.items, s.orders, _category_fact(spark, source_dir))


def reconcile_model(spark, source_dir):
    s = load_sources(spark, source_dir)
    of = facts.order_fact(s.orders, s.customers, s.items, s.reviews)
    cf = facts.category_fact(facts.category_items(s.items, s.products, s.translation), of)
    return quality.reconcile_model(s.orders, s.items, of, cf)


def reconcile_cube(spark, source_dir):
    of = _order_fact(spark, source_dir)
    return quality.reconcile_cube(reports.headline_kpis(of), cubes.monthly_cube(of))


def reconcile_headline(spark, source_dir):
    s = load_sources(spark, source_dir)
    return quality.reconcile_headline(s.orders, s.items, reports.headline_kpis(_order_fact(spark, source_dir)))


def quality_warnings(spark, source_dir):
    s = load_sources(spark, source_dir)
    return quality.quality_warnings(s.reviews, s.products, _order_fact(spark, source_dir))


# Stored facts and published outputs.

def _stored(spark, df, purpose):
    path = fresh_work_dir(spark, purpose)
    W.write_fact(df, path)
    return W.read_fact(spark, path, df.schema)


def build_order_fact(spark, source_dir):
    """Build the order fact, store it partitioned by purchase year, and read
    the stored table back."""
    return _stored(spark, _order_fact(spark, source_dir), "order_fact")


def build_seller_fact(spark, source_dir):
    return _stored(spark, _seller_fact(spark, source_dir), "seller_fact")


def build_category_fact(spark, source_dir):
    return _stored(spark, _category_fact(spark, source_dir), "category_fact")


def build_analytics(spark, source_dir, dest: str | None = None):
    """Validate, build, reconcile and publish everything as one run; returns
    the headline row as published."""
    return publish.build_analytics(spark, source_dir, dest or fresh_work_dir(spark, "analytics"))


def export_dashboard_snapshot(spark, source_dir, dest: str | None = None):
    return publish.export_dashboard_snapshot(spark, load_sources(spark, source_dir),
                                             dest or fresh_work_dir(spark, "snapshot"))


def export_seller_queue(spark, source_dir, year=None, state=None, min_eligible: int = 100, dest: str | None = None):
    return publish.export_seller_queue(spark, seller_cube(spark, source_dir),
                                       dest or fresh_work_dir(spark, "seller_queue"), year, state, min_eligible)


def audit_record(spark, source_dir, dest: str | None = None):
    """The audit record of a validation and model build over the sources,
    written as JSON (NULL fields kept) and read back."""
    started = datetime.now(timezone.utc)
    raw = _raw(spark, source_dir)
    s = load_sources(spark, source_dir)
    of = facts.order_fact(s.orders, s.customers, s.items, s.reviews)
    cf = facts.category_fact(facts.category_items(s.items, s.products, s.translation), of)
    audit = publish.audit_record(
        manifest_of(spark, source_dir), quality.validate_sources(raw), quality.reconcile_model(s.orders, s.items, of, cf),
        quality.quality_warnings(s.reviews, s.products, of), started,
    )
    path = dest or fresh_work_dir(spark, "audit")
    W.write_report_json(audit, path)
    return spark.read.schema(audit.schema).json(path)


# Models and rankings beyond the fixed reports.

def late_delivery_risk_model(spark, source_dir, cutoff=None):
    from parcelscope.operators import models

    s = load_sources(spark, source_dir)
    of = facts.order_fact(s.orders, s.customers, s.items, s.reviews)
    return models.late_delivery_risk(of, s.sellers, facts.category_items(s.items, s.products, s.translation), cutoff)


def review_score_model(spark, source_dir, cutoff=None):
    from parcelscope.operators import models

    s = load_sources(spark, source_dir)
    of = facts.order_fact(s.orders, s.customers, s.items, s.reviews)
    return models.low_review_risk(of, facts.category_items(s.items, s.products, s.translation), cutoff)


def seller_late_rate_shrinkage(spark, source_dir):
    return reports.seller_late_rate_shrinkage(*_order_fact_and_sellers(spark, source_dir))


def dashboard_slice_bundle(spark, source_dir, year=None, state=None, min_eligible: int = 100,
                           dest: str | None = None):
    """All answers of one dashboard slice from one cube build; see
    ``plans.dashboard``."""
    s = load_sources(spark, source_dir)
    return dashboard.slice_bundle(spark, s, year, state, min_eligible, dest or fresh_work_dir(spark, "dashboard"))


def seller_handoff_delay(spark, source_dir):
    s = load_sources(spark, source_dir)
    return handoff.seller_handoff_delay(s.orders, s.items)


def carrier_transit_by_lane(spark, source_dir):
    s = load_sources(spark, source_dir)
    of = facts.order_fact(s.orders, s.customers, s.items, s.reviews)
    return handoff.carrier_transit_by_lane(s.orders, of, s.sellers)


def approval_lag_by_status(spark, source_dir):
    return handoff.approval_lag_by_status(load_sources(spark, source_dir).orders)


def repeat_buyer_late_impact(spark, source_dir):
    return reports.repeat_buyer_late_impact(_order_fact(spark, source_dir))


def first_delivery_review_drop(spark, source_dir):
    return reports.first_delivery_review_drop(_order_fact(spark, source_dir))


def category_promise_slack(spark, source_dir):
    of, _, cf = facts.build_facts(load_sources(spark, source_dir))
    return reports.category_promise_slack(cf, of)


def seller_delay_against_peers(spark, source_dir):
    return reports.seller_delay_against_peers(*_order_fact_and_sellers(spark, source_dir))


def promise_backtest(spark, source_dir, target_pct: float = 95, min_history: int = 100):
    return promises.promise_backtest(_order_fact(spark, source_dir), target_pct, min_history)


def slices_from_snapshot(spark, source_dir, year=None, state=None, min_eligible: int = 100, dest: str | None = None):
    """Store the dashboard snapshot, then answer all its slices from the stored cubes alone."""
    dest = dest or fresh_work_dir(spark, "snapshot")
    export_dashboard_snapshot(spark, source_dir, dest)
    return dashboard.stored_slices(spark, dest, year, state, min_eligible)


# Cleaning, writers and ad hoc SQL, each writing to a fresh folder and reading back.

def clean_sources(spark, source_dir, dest: str | None = None):
    """Rows kept and quarantined per source; see ``plans.cleaning``."""
    landed = {t: read_landed(spark, source_dir, t) for t in S.SOURCE_TABLES}
    return cleaning.clean_sources(spark, landed, dest or fresh_work_dir(spark, "clean"))


def read_source_csv(spark, source_dir, dest: str | None = None):
    """The sources written as headed CSV and read back: rows, values and characters of each column."""
    dest = dest or fresh_work_dir(spark, "source_csv")
    W.run_all([lambda t=t: csv_files.write_source_csv(read_landed(spark, source_dir, t), dest, t) for t in S.SOURCE_TABLES])
    parts = [csv_files.column_contents(csv_files.read_source_csv(spark, dest, t), t) for t in S.SOURCE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def write_facts(spark, source_dir, dest: str | None = None):
    """Store the three facts partitioned by purchase year and report, per
    fact, the rows and years read back from storage."""
    s = load_sources(spark, source_dir)
    of, sf, cf = facts.build_facts(s)
    dest = dest or fresh_work_dir(spark, "facts")
    frames = {"order_fact": of, "seller_fact": sf, "category_fact": cf}
    W.run_all([lambda n=n, df=df: W.write_fact(df, f"{dest}/{n}") for n, df in frames.items()])
    parts = [
        W.read_fact(spark, f"{dest}/{n}", df.schema).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("purchase_year").cast("bigint").alias("years"))
        .select(F.lit(n).alias("fact"), "rows", "years")
        for n, df in frames.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_report_csv(spark, source_dir, dest: str | None = None):
    """The region priority report written as one headed CSV file and read
    back with its declared schema."""
    report = reports.state_priority(_order_fact(spark, source_dir))
    dest = dest or fresh_work_dir(spark, "report_csv")
    W.write_report_csv(report, dest)
    return W.read_report_csv(spark, dest, report.schema)


def write_report_json(spark, source_dir, dest: str | None = None):
    """The headline row written as JSON (NULL fields kept) and read back."""
    headline = reports.headline_kpis(_order_fact(spark, source_dir))
    dest = dest or fresh_work_dir(spark, "report_json")
    W.write_report_json(headline, dest)
    return spark.read.schema(headline.schema).json(dest)


def register_views(spark, source_dir):
    """Register the sources and facts as views and ask them, in plain Spark SQL,
    how much of each category's sales crosses a region border."""
    from parcelscope.sources.tables import register_views as register

    s = load_sources(spark, source_dir)
    of, sf, cf = facts.build_facts(s)
    register({**s.by_table(), "order_fact": of, "seller_fact": sf, "category_fact": cf})
    return spark.sql("""
        SELECT c.category, SUM(c.category_sales_cents) / 100 AS sales_brl,
               SUM(IF(s.seller_state = s.customer_state, 0, c.category_sales_cents)) / 100 AS crossing_brl
        FROM category_fact c JOIN seller_fact s USING (order_id)
        GROUP BY c.category""")


# Where delays come from and how parcels travel.

def delivery_time_curves(spark, source_dir):
    s = load_sources(spark, source_dir)
    return transit.delivery_time_curves(s.orders, s.customers)


def parcels_in_transit(spark, source_dir):
    s = load_sources(spark, source_dir)
    return transit.parcels_in_transit(s.orders, s.customers)


def lane_turning_points(spark, source_dir, min_gain: float = 12, min_eligible: int = 100):
    return lanes.lane_turning_points(*_order_fact_and_sellers(spark, source_dir), min_gain, min_eligible)


def explain_late_rate_change(spark, source_dir):
    return lanes.explain_late_rate_change(*_order_fact_and_sellers(spark, source_dir))


def seller_late_chance(spark, source_dir):
    s = load_sources(spark, source_dir)
    return late_chance.seller_late_chance(facts.order_outcome(s.orders), s.items)


def seller_record_at_purchase(spark, source_dir):
    order_fact, sellers = _order_fact_and_sellers(spark, source_dir)
    return seller_records.seller_record_at_purchase(order_fact, load_sources(spark, source_dir).reviews, sellers)


def seller_city_delays(spark, source_dir):
    return seller_cities.seller_city_delays(*_order_fact_and_sellers(spark, source_dir))


def slice_medians_and_buyers(spark, source_dir):
    """Store the summaries, then answer every slice from them."""
    return summaries.slice_medians_and_buyers(stored(summaries.slice_summaries(_order_fact(spark, source_dir)), "slice-summaries"))


def draw_notification_trial(spark, source_dir, seed: int = 42):
    s = load_sources(spark, source_dir)
    return buyers.draw_notification_trial(facts.order_outcome(s.orders), s.customers, seed)


def late_review_words(spark, source_dir):
    s = load_sources(spark, source_dir)
    return buyers.late_review_words(facts.order_outcome(s.orders), s.reviews)
