"""Gated build and publishing: the analytics run, the dashboard snapshot and
the seller-queue export.

Gates run before any write: all fatal source checks, then the model
reconciliations.  A failing gate raises ``GateFailed`` naming every failed
check of that stage and writes nothing to the destination; facts that several
steps read are kept as tables in the shared work folder.  Passing runs write
into their own run folder and become current only when their publish record
lands (see ``sources.writers``), so readers never see half a run.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import cubes, facts, quality, reports
from parcelscope.session import stored
from parcelscope.sources import writers as W
from parcelscope.sources.manifest import source_manifest
from parcelscope.sources.tables import Sources, read_raw_tables, register_views, sources_from_frames

REPORT_MIN_ELIGIBLE = 100
SNAPSHOT_MEMBERS = ["headline", "warnings", "monthly", "sellers", "categories", "reviews"]


class GateFailed(RuntimeError):
    """A fatal validation or reconciliation gate failed; nothing was written."""

    def __init__(self, stage: str, failed: list[str]):
        super().__init__(f"{stage} failed: {', '.join(failed)}")
        self.stage = stage
        self.failed = failed


def _gate(stage: str, results: DataFrame, name_cols: list[str]) -> list:
    """Collect a small check table and raise if any row did not pass."""
    rows = results.collect()
    failed = [":".join(str(r[c]) for c in name_cols) for r in rows if not r["passed"]]
    if failed:
        raise GateFailed(stage, failed)
    return rows


def audit_record(manifest: DataFrame, validation: DataFrame, reconciliation: DataFrame, warnings: DataFrame,
                 generated_utc: datetime) -> DataFrame:
    """The run's audit record as flat rows (kind, name, value, passed, detail,
    generated_utc): source tables with their file digests in path order, every
    check with its outcome, and every warning."""
    digests = F.array_sort(F.collect_list(F.struct("file_path", "sha256")))
    tables = manifest.groupBy("table_name").agg(
        F.sum("row_count").cast("bigint").alias("value"),
        F.concat_ws(",", F.transform(digests, lambda s: s["sha256"])).alias("detail"),
    ).select(
        F.lit("table").alias("kind"), F.col("table_name").alias("name"), "value",
        F.lit(None).cast("boolean").alias("passed"), "detail",
    )
    checks = validation.select(
        F.lit("check").alias("kind"), F.concat_ws(":", "check", "table_name", "column_name").alias("name"),
        F.col("violations").alias("value"), "passed", F.lit(None).cast("string").alias("detail"),
    )
    recon = reconciliation.select(
        F.lit("check").alias("kind"), F.col("check").alias("name"), F.col("actual").alias("value"), "passed",
        F.lit(None).cast("string").alias("detail"),
    )
    warn = warnings.select(
        F.lit("warning").alias("kind"), F.col("warning").alias("name"), F.col("count").alias("value"),
        F.lit(None).cast("boolean").alias("passed"), F.lit(None).cast("string").alias("detail"),
    )
    stamp = F.lit(generated_utc.astimezone(timezone.utc)).cast("timestamp")
    return (
        tables.unionByName(checks).unionByName(recon).unionByName(warn)
        .withColumn("value", F.col("value").cast("bigint"))
        .withColumn("generated_utc", stamp)
    )


def snapshot_members(order_fact: DataFrame, sellers: DataFrame, category_fact: DataFrame,
                     warnings: DataFrame) -> dict[str, DataFrame]:
    """Aggregate-only members: no order, customer or review ids; seller ids
    appear only as seller-cube labels."""
    return {
        "headline": reports.headline_kpis(order_fact),
        "warnings": warnings,
        "monthly": cubes.monthly_cube(order_fact),
        "sellers": cubes.seller_cube(order_fact, sellers),
        "categories": cubes.category_cube(category_fact),
        "reviews": cubes.review_cube(order_fact),
    }


def write_snapshot(spark: SparkSession, members: dict[str, DataFrame], dest: str, run_id: str | None = None,
                   fmt: str = "parquet") -> str:
    """Reconcile the monthly cube to the headline, then store one member per
    table (Parquet, or gzipped JSON lines with ``fmt='json'``) and publish.
    Nothing is published if reconciliation fails."""
    members = members | {name: stored(members[name], name) for name in ("headline", "monthly")}
    _gate("cube reconciliation", quality.reconcile_cube(members["headline"], members["monthly"]), ["check"])
    run_id = run_id or W.new_run_id()
    base = W.run_dir(dest, run_id)

    def store(name: str) -> None:
        writer = members[name].write
        if fmt == "json":
            writer.option("compression", "gzip").option("ignoreNullFields", False).json(f"{base}/{name}")
        else:
            writer.parquet(f"{base}/{name}")

    W.run_all([lambda n=name: store(n) for name in SNAPSHOT_MEMBERS])
    W.mark_published(spark, dest, run_id)
    return run_id


def read_snapshot(spark: SparkSession, dest: str, member: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """A member of the newest published snapshot, read with its declared
    schema (required for JSON members)."""
    path = W.published_path(spark, dest, member)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def export_dashboard_snapshot(spark: SparkSession, sources: Sources, dest: str) -> DataFrame:
    """Build, reconcile and store the snapshot; returns (member, rows) as
    read back from the stored members."""
    of = stored(facts.order_fact(sources.orders, sources.customers, sources.items, sources.reviews), "order_fact")
    cf = facts.category_fact(facts.category_items(sources.items, sources.products, sources.translation), of)
    warnings = quality.quality_warnings(sources.reviews, sources.products, of)
    members = snapshot_members(of, sources.sellers, cf, warnings)
    schemas = {k: v.schema for k, v in members.items()}
    write_snapshot(spark, members, dest)
    counts = [
        read_snapshot(spark, dest, m, schemas[m]).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(m).alias("member"), "rows")
        for m in SNAPSHOT_MEMBERS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_seller_queue(spark: SparkSession, seller_cube_df: DataFrame, dest: str, year=None, state=None,
                        min_eligible: int = 100) -> DataFrame:
    """Write every qualifying seller of a slice as one headed CSV file, most
    late first, and return the rows read back from that file.

    Each export is a new published run under ``dest``; the newest one
    replaces the earlier files for readers (``seller_queue_path``).
    """
    queue = cubes.seller_queue(seller_cube_df, year, state, min_eligible)
    run_id = W.new_run_id()
    path = f"{W.run_dir(dest, run_id)}/seller_queue"
    W.write_report_csv(queue, path)
    W.mark_published(spark, dest, run_id)
    return W.read_report_csv(spark, path, queue.schema)


def seller_queue_path(spark: SparkSession, dest: str) -> str:
    """Folder holding the newest exported seller-queue CSV file."""
    return W.published_path(spark, dest, "seller_queue")


def build_analytics(spark: SparkSession, source_dir: str, dest: str, fmt: str = "parquet",
                    min_eligible: int = REPORT_MIN_ELIGIBLE) -> DataFrame:
    """Validate, build, reconcile and publish; return the headline row.

    Publishes, as one run: the three facts partitioned by purchase year;
    headed CSV reports (monthly cube, seller priority, state priority,
    reviews by delivery, category cube); JSON of the headline and of the
    audit record; and the dashboard snapshot.  Once the run is
    published, its facts are registered as temporary views for ad hoc SQL, so
    that these never show a run that failed.  The snapshot is written first, and the
    reports that show its cubes are read from it.
    """
    started = datetime.now(timezone.utc)
    raw = read_raw_tables(spark, source_dir, fmt)
    validation = quality.validate_sources(raw)
    validation_rows = _gate("source validation", validation, ["check", "table_name", "column_name"])

    src = sources_from_frames(raw)
    of = stored(facts.order_fact(src.orders, src.customers, src.items, src.reviews), "order_fact")
    cf = stored(facts.category_fact(facts.category_items(src.items, src.products, src.translation), of), "category_fact")
    sf = facts.seller_fact(of, src.sellers)
    reconciliation = quality.reconcile_model(src.orders, src.items, of, cf)
    recon_rows = _gate("model reconciliation", reconciliation, ["check"])

    run_id = W.new_run_id(started)
    base = W.run_dir(dest, run_id)
    W.run_all([
        lambda: W.write_fact(of, f"{base}/facts/order_fact"),
        lambda: W.write_fact(sf, f"{base}/facts/seller_fact"),
        lambda: W.write_fact(cf, f"{base}/facts/category_fact"),
    ])
    written = {
        name: W.read_fact(spark, f"{base}/facts/{name}", df.schema)
        for name, df in (("order_fact", of), ("seller_fact", sf), ("category_fact", cf))
    }
    sof, scf = written["order_fact"], written["category_fact"]

    warnings = quality.quality_warnings(src.reviews, src.products, sof)
    members = snapshot_members(sof, src.sellers, scf, warnings)
    write_snapshot(spark, members, f"{base}/snapshot", run_id)
    members = {name: read_snapshot(spark, f"{base}/snapshot", name, df.schema) for name, df in members.items()}
    headline = members["headline"]
    v = spark.createDataFrame(validation_rows, validation.schema)
    r = spark.createDataFrame(recon_rows, reconciliation.schema)
    audit = audit_record(source_manifest(spark, source_dir, fmt), v, r, members["warnings"], started)
    csv_reports = {
        "monthly": members["monthly"],
        "seller_priority": reports.seller_priority(sof, src.sellers, min_eligible),
        "state_priority": reports.state_priority(sof, min_eligible),
        "reviews_by_delivery": reports.reviews_by_delivery(sof),
        "category_by_year_state": members["categories"],
    }
    grows_with_data = {"seller_priority"}
    W.run_all(
        [lambda n=name, df=df: W.write_report_csv(df, f"{base}/reports/{n}", single_file=n not in grows_with_data)
         for name, df in csv_reports.items()]
        + [lambda: W.write_report_json(headline, f"{base}/reports/summary"),
           lambda: W.write_report_json(audit, f"{base}/reports/audit")]
    )
    W.mark_published(spark, dest, run_id)
    register_views(written)
    return spark.read.schema(headline.schema).json(f"{W.run_dir(dest, run_id)}/reports/summary")
