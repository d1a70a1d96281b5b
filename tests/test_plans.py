"""Plan properties: no Python evaluation, pruned scans, and year pruning on
the stored order fact."""

import os

import pytest
from pyspark.sql import functions as F

from parcelscope.plans import jobs
from parcelscope.sources import writers as W


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["headline_kpis", "monthly_cube", "seller_cube", "category_cube",
                                  "validate_sources", "seller_priority", "state_late_rate_by_year",
                                  "approx_delivery_days_quantiles", "quality_warnings"])
def test_no_python_in_plans(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_sales_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.headline_kpis(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:string,price:string>" in text or "order_id:string,price:string" in text
    assert "freight_value" not in text


def test_stored_fact_prunes_years(spark, data_root, scratch):
    of = jobs.build_order_fact(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(scratch, "order_fact")
    W.write_fact(of, path)
    stored = W.read_fact(spark, path, of.schema).where(F.col("purchase_year") == "2022")
    text = plan_text(stored)
    assert "PartitionFilters: [isnotnull(purchase_year" in text and "2022" in text
    assert stored.count() == of.where(F.col("purchase_year") == "2022").count()
