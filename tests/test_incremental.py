"""The incrementally maintained order fact equals a one-pass build, also
when a batch is applied twice, after a restart, and when an order changes."""

import os

from pyspark.sql import functions as F

import fixtures
from parcelscope.plans import incremental
from parcelscope.plans.incremental import IncrementalOrderFact, fact_schema
from parcelscope.sources import schema as S


def test_corrected_batch_replaces_the_earlier_one_and_late_reviews_read_little(spark, scratch):
    s = fixtures.sources(spark)
    tables = {S.ORDERS: s.orders, S.CUSTOMERS: s.customers, S.ITEMS: s.items, S.REVIEWS: s.reviews}
    only = lambda *ids: {t: df.where(F.col("order_id").isin(*ids)) if "order_id" in df.columns else df for t, df in tables.items()}
    store = IncrementalOrderFact(spark, os.path.join(scratch, "fact"))
    for number, ids in enumerate([["a1", "a2"], ["a3"], ["a4"]]):
        store.apply_batch(number, only(*ids))
    store.apply_batch(2, only("a5"))
    current = store.current(fact_schema(spark, tables))
    assert sorted(r.order_id for r in current.collect()) == ["a1", "a2", "a3", "a5"]
    attempts = store._committed_attempts()
    late = spark.createDataFrame([("a3",)], "order_id string")
    nobody = {t: df.limit(0) for t, df in tables.items()}
    assert attempts[1] in store.attempts_with(late, list(attempts.values())) and len(attempts) == 3
    store.apply_batch(3, dict(nobody, **{S.REVIEWS: s.reviews.limit(1).withColumn("order_id", F.lit("a3"))}))
    assert {r.order_id: r.review_score for r in store.current(fact_schema(spark, tables)).collect()}["a3"] == 4.0


def test_few_of_the_received_rows_are_shuffled_to_find_those_of_a_batch(spark, scratch):
    rows = spark.range(200000).selectExpr("sha2(string(id), 256) AS order_id", "id")
    keys = rows.where("id % 1000 = 7").select("order_id").unionByName(spark.createDataFrame([(None,), ("absent",)], "order_id string"))
    found = incremental._among(rows, keys, "order_id")
    assert sorted(r.id for r in found.collect()) == list(range(7, 200000, 1000))
    plan, joins = found._jdf.queryExecution().optimizedPlan(), []
    while not plan.children().isEmpty():
        joins += [plan] if plan.nodeName() == "Join" else []
        plan = plan.children().head()
    exact, marked = joins
    assert "getbit" in marked.condition().toString() and "getbit" not in exact.condition().toString()
    reaching = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(spark._jsparkSession, exact.left())
    assert 200 <= reaching.count() < 220
