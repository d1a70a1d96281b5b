"""Audit record, dashboard bundle, snapshot formats and the command-line runner."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from parcelscope.plans import jobs

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_audit_record(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    audit = jobs.audit_record(spark, source, dest=os.path.join(scratch, "audit"))
    rows = audit.collect()
    kinds = {}
    for r in rows:
        kinds.setdefault(r.kind, []).append(r)
    assert len(kinds["table"]) == 7 and len(kinds["check"]) == 30 and len(kinds["warning"]) == 8
    assert len({r.generated_utc for r in rows}) == 1
    orders = next(r for r in kinds["table"] if r.name == "market_orders")
    assert orders.value == spark.read.parquet(os.path.join(source, "market_orders.parquet")).count()
    assert len(orders.detail) == 64 and orders.passed is None
    checks = {r.name: r for r in kinds["check"]}
    assert checks["shape:market_orders:*"].passed and checks["order_grain"].value == orders.value
    assert all(r.detail is None and r.passed is None for r in kinds["warning"])
    text = open(next(os.path.join(scratch, "audit", f) for f in os.listdir(os.path.join(scratch, "audit"))
                     if f.endswith(".json"))).read()
    assert '"passed":null' in text and '"detail":null' in text


def test_dashboard_bundle_panels(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.01")
    b = jobs.dashboard_slice_bundle(spark, source, year="2022", min_eligible=30, dest=os.path.join(scratch, "b"))
    sections = {r.section: r["count"] for r in b.groupBy("section").count().collect()}
    assert sections["kpis"] == 1 and sections["review_means"] == 2 and sections["sales_trend"] == 12
    assert sections["top_states"] <= 7 and sections["top_sellers"] <= 15 and sections["top_categories"] <= 10
    k = b.where(F.col("section") == "kpis").first()
    d = jobs.scoped_delivery_kpis(spark, source, year="2022").first()
    assert (k.orders, k.eligible, k.late) == (d.all_orders, d.eligible_orders, d.late_orders)
    export = b.where(F.col("section") == "seller_export").count()
    assert export == jobs.export_seller_queue(spark, source, year="2022", min_eligible=30,
                                              dest=os.path.join(scratch, "q")).count()


def test_command_line_runner(data_root):
    env = dict(os.environ, PYTHONPATH=ROOT)
    out = subprocess.run([sys.executable, "-m", "parcelscope", "show", "cancellation_rate",
                          os.path.join(data_root, "sf0.001")], capture_output=True, text=True, env=env, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "cancellation_pct" in out.stdout
