"""Cleaning of sources and CSV files that keep every character."""

import pytest

import fixtures
from parcelscope.operators import quality
from parcelscope.operators.cleaning import judge_rows
from parcelscope.plans import cleaning, jobs
from parcelscope.sources import csv_files
from parcelscope.sources.tables import SourceError, read_raw_tables


def test_cleaning_follows_parents_and_keeps_one_copy(spark, scratch):
    rows = {t: list(v) for t, v in fixtures.SIX_ORDERS.items()}
    rows["market_customers"] += [("k2", "rui", "SP"), ("k3", "ana", "BA")]  # k2 differs, k3 repeats
    rows["order_items"] += [("a1", 3, "p1", "v1", "1.005", "0"), ("a1", None, "p1", "v1", "1", "0")]
    rows["order_reviews"] += [("w1", "a1", "4", None), ("w9", "a1", "6", None), ("w8", None, "5", None)]
    got = cleaning.clean_sources(spark, fixtures.frames(spark, rows), scratch)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        "market_customers": (5, 2, 3), "market_orders": (6, 4, 2),  # a2 and a6 belong to k2
        "order_items": (9, 5, 4), "order_reviews": (7, 3, 4), "market_sellers": (2, 2, 0), "market_products": (3, 3, 0),
        "category_translation": (2, 2, 0)}
    held = spark.read.parquet(f"{scratch}/quarantine/market_customers").selectExpr("row.customer_id", "copies", "faults")
    assert sorted(map(tuple, held.collect())) == [
        ("k2", 1, ["differing_rows"]), ("k2", 1, ["differing_rows"]), ("k3", 1, ["repeated_row"])]
    trusted = read_raw_tables(spark, f"{scratch}/trusted")
    assert all(r.passed for r in quality.validate_sources(trusted).collect())
    again = cleaning.clean_sources(spark, trusted, f"{scratch}/again")
    assert all(r.rows_quarantined == 0 for r in again.collect())


def test_cleaning_shuffles_keyed_rows_once(spark):
    customers = fixtures.frames(spark, fixtures.SIX_ORDERS)["market_customers"]
    rows = customers.unionByName(spark.createDataFrame([(None, "a"), (None, "b")], "customer_id string, customer_unique_id string"), True)
    judged = judge_rows("market_customers", rows, {})
    assert judged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    faulty = judged.where("row.customer_id IS NULL").select("copies", "faults").collect()
    assert [tuple(r) for r in faulty] == [(1, ["missing_key"])] * 2


# Made-up values that a careless CSV reader or writer would change.
AWKWARD = [" two  blanks ", 'a "quoted", word', "back\\slash\\", '\\"', "line\nbreak", "carriage\rreturn", "both\r\n", "\t", '"',
           "ação 🙂  ", "﻿mark", "#note", ",", "NULL", "\n", "'", "a\x00b", "\x00"]


def test_csv_keeps_every_character(spark, scratch):
    df = spark.createDataFrame([(v, str(i), v) for i, v in enumerate(AWKWARD)] + [("", "x", None)],
                               "product_id string, n string, product_category_name string")
    csv_files.write_source_csv(df, scratch, "market_products")
    back = csv_files.read_source_csv(spark, scratch, "market_products")
    assert {r.n: (r.product_id, r.product_category_name) for r in back.collect()} == {
        **{str(i): (v, v) for i, v in enumerate(AWKWARD)}, "x": (None, None)}
    counts = {r.column_name: tuple(r)[2:] for r in csv_files.column_contents(back, "market_products").collect()}
    assert counts["product_id"] == (len(AWKWARD) + 1, len(AWKWARD), sum(map(len, AWKWARD)))


@pytest.mark.parametrize("content,fault", [
    ("﻿seller_id,seller_city\nv1,ilheus\n", None), ("seller_id,seller_city\r\nv1,ilheus\r\n", None),
    ("seller_id,seller_city\n", "no rows"), ("seller id,seller_city\nv1,ilheus\n", "unusable"), (None, "missing")])
def test_csv_sources_that_arrive(spark, scratch, content, fault):
    if content is not None:
        with open(f"{scratch}/market_sellers.csv", "w", encoding="utf-8", newline="") as out:
            out.write(content)
    if fault:
        with pytest.raises(SourceError, match=fault):
            csv_files.read_source_csv(spark, scratch, "market_sellers")
    else:
        assert csv_files.read_source_csv(spark, scratch, "market_sellers").first().asDict() == {
            "seller_id": "v1", "seller_city": "ilheus"}


def test_csv_job_covers_extra_columns_and_times(spark, scratch):
    folder = fixtures.write_tables(spark, None, f"{scratch}/tables")
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.read_source_csv(spark, folder).collect()}
    assert got["order_reviews", "review_id"] == (4, 4, 8) and got["order_reviews", "ingested_at"] == (4, 0, 0)
    assert got["order_items", "order_item_id"] == (7, 7, 7)
