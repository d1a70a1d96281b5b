"""The gated build publishes everything as one run, and writes nothing when
a gate fails; the snapshot and seller export read back unchanged."""

import copy
import os

import pytest
from pyspark.sql import functions as F

import fixtures
from parcelscope.plans import publish
from parcelscope.sources import writers as W


def test_failed_gate_writes_nothing(spark, scratch):
    rows = copy.deepcopy(fixtures.SIX_ORDERS)
    rows["order_reviews"].append(("r9", "a1", "5.0", None))
    source = fixtures.write_tables(spark, rows, os.path.join(scratch, "src"))
    dest = os.path.join(scratch, "out")
    with pytest.raises(publish.GateFailed) as err:
        publish.build_analytics(spark, source, dest)
    assert "review_scores:order_reviews:review_score" in str(err.value)
    assert not os.path.exists(dest)


def test_build_from_headed_csv_sources(spark, scratch):
    rows = copy.deepcopy(fixtures.SIX_ORDERS)
    source = os.path.join(scratch, "csv")
    os.makedirs(source)
    for table, df in fixtures.frames(spark, rows).items():
        df.toPandas().to_csv(os.path.join(source, f"{table}.csv"), index=False)
    headline = publish.build_analytics(spark, source, os.path.join(scratch, "out"), fmt="csv").first()
    assert (headline.all_orders, headline.delivered_orders, headline.eligible_orders, headline.late_orders) == (6, 4, 3, 1)
    assert headline.delivered_sales_brl == 150.0 and abs(headline.late_pct - 100 / 3) < 1e-9
    audit = spark.read.json(os.path.join(W.run_dir(os.path.join(scratch, "out"),
                                                   W.latest_run(spark, os.path.join(scratch, "out"))), "reports", "audit"))
    tables = {r.name: r.value for r in audit.where(F.col("kind") == "table").collect()}
    assert tables["market_orders"] == 6 and tables["order_items"] == 7


def test_views_stay_on_the_published_run_when_a_report_fails(spark, scratch, monkeypatch):
    source = fixtures.write_tables(spark, fixtures.SIX_ORDERS, os.path.join(scratch, "first"))
    dest = os.path.join(scratch, "out")
    publish.build_analytics(spark, source, dest)
    run = W.latest_run(spark, dest)
    fewer = dict(fixtures.SIX_ORDERS, market_orders=fixtures.SIX_ORDERS["market_orders"][:5],
                 order_items=fixtures.SIX_ORDERS["order_items"][:6])
    source = fixtures.write_tables(spark, fewer, os.path.join(scratch, "second"))

    def broken(*_):
        raise OSError("no space left")

    monkeypatch.setattr(W, "write_report_json", broken)
    with pytest.raises(OSError):
        publish.build_analytics(spark, source, dest)
    assert spark.sql("SELECT count(*) FROM order_fact").first()[0] == 6 and W.latest_run(spark, dest) == run
