"""Reading sources by name from Parquet and CSV, and file provenance."""

import hashlib
import os

import pytest

import fixtures
from parcelscope.operators import quality
from parcelscope.sources.manifest import source_manifest
from parcelscope.sources.tables import SourceError, load_sources, read_raw, read_raw_tables


def test_binds_by_name_and_keeps_extra_columns(spark, scratch):
    folder = fixtures.write_tables(spark, fixtures.SIX_ORDERS, scratch)
    reordered = spark.createDataFrame(
        [(state, "x", city, sid) for sid, city, state in fixtures.SIX_ORDERS["market_sellers"]],
        "seller_state string, extra string, seller_city string, seller_id string")
    reordered.write.mode("overwrite").parquet(f"{folder}/market_sellers.parquet")
    s = load_sources(spark, folder)
    got = {r.seller_id: (r.seller_city, r.seller_state, r.extra) for r in s.sellers.collect()}
    assert got["v1"] == ("ilheus", "BA", "x")
    assert {r.price_cents for r in s.items.collect()} == {1250, 750, 10000, 500, 600, 999, 3000}


def test_missing_table_or_column_fails(spark, scratch):
    folder = fixtures.write_tables(spark, fixtures.SIX_ORDERS, scratch)
    with pytest.raises(SourceError):
        load_sources(spark, folder + "/nowhere").orders
    spark.createDataFrame([("p1",)], "product_id string").write.mode("overwrite").parquet(
        f"{folder}/market_products.parquet")
    with pytest.raises(SourceError):
        load_sources(spark, folder).products


def test_csv_with_bom_quotes_and_newlines(spark, scratch):
    folder = scratch
    # Made-up seller rows for the test: a BOM, a doubled quote and a quoted newline.
    text = '﻿seller_id,seller_city,seller_state\ns1,"sao ""paulo""",SP\ns2,"multi\nline",RJ\ns3,,MG\n'
    with open(os.path.join(folder, "market_sellers.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    df = read_raw(spark, folder, "market_sellers", "csv")
    rows = {r.seller_id: r for r in df.collect()}
    assert df.columns == ["seller_id", "seller_city", "seller_state"]
    assert rows["s1"].seller_city == 'sao "paulo"' and rows["s2"].seller_city == "multi\nline"
    assert rows["s3"].seller_city is None


def test_header_only_csv_fails_shape(spark, scratch):
    for t in fixtures.SCHEMAS:
        cols = [c.split()[0] for c in fixtures.SCHEMAS[t].split(", ")]
        with open(os.path.join(scratch, f"{t}.csv"), "w") as f:
            f.write(",".join(cols) + "\n")
            if t != "market_products":
                f.write(",".join("1" for _ in cols) + "\n")
    raw = read_raw_tables(spark, scratch, "csv")
    v = {r.table_name: r.violations for r in quality.check_shape(raw).collect()}
    assert v["market_products"] == 1 and v["market_orders"] == 0


def test_manifest_digests_and_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = {r.table_name: r for r in source_manifest(spark, folder).collect()}
    assert len(rows) == 7
    path = os.path.join(folder, "order_items.parquet")
    with open(path, "rb") as f:
        assert rows["order_items"].sha256 == hashlib.sha256(f.read()).hexdigest()
    assert rows["order_items"].size_bytes == os.path.getsize(path)
    assert rows["order_items"].row_count == spark.read.parquet(path).count()


def test_manifest_counts_rows_in_a_path_with_a_blank_and_a_plus(spark, scratch):
    folder = fixtures.write_tables(spark, fixtures.SIX_ORDERS, f"{scratch}/a b+c")
    rows = {r.table_name: r.row_count for r in source_manifest(spark, folder).collect()}
    assert rows["order_items"] == 7 and rows["market_customers"] == 3
