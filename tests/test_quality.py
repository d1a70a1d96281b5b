"""Each fatal check passes on clean input and fails on dirty input; the
offender listing adds up to the violation counts."""

import copy

import pytest

import fixtures
from parcelscope.operators import  quality
from parcelscope.sources.tables import blanks_to_null


def checks(spark, rows):
    raw = {t: blanks_to_null(df) for t, df in fixtures.frames(spark, rows).items()}
    v = {(r.check, r.table_name, r.column_name): r for r in quality.validate_sources(raw).collect()}
    return raw, v


CLEAN = fixtures.SIX_ORDERS


def test_empty_translation_fails_shape_only(spark):
    _, v = checks(spark, dict(CLEAN, category_translation=[]))
    assert [k for k, r in v.items() if not r.passed] == [("shape", "category_translation", "*")]


def test_clean_fixture_passes_every_check(spark):
    _, v = checks(spark, CLEAN)
    assert len(v) == 27
    assert all(r.passed for r in v.values()), [k for k, r in v.items() if not r.passed]


def dirty(**changes):
    rows = copy.deepcopy(CLEAN)
    for table, fn in changes.items():
        rows[table] = fn(rows[table])
    return rows


# Made-up dirty rows for the tests: blank keys, repeats, orphans, bad scores,
# bad times and bad money text, one kind per case.
CASES = [
    (dirty(market_customers=lambda r: r + [("", "u2", "RJ")]), ("null_keys", "market_customers", "customer_id"), 1),
    (dirty(order_items=lambda r: r + [r[0]]), ("unique_keys", "order_items", "order_id,order_item_id"), 1),
    (dirty(market_sellers=lambda r: r + [("v1", "x", "SP"), ("v1", "y", "SP")]),
     ("unique_keys", "market_sellers", "seller_id"), 2),
    (dirty(market_sellers=lambda r: r + [("V1", "x", "SP")]), ("unique_keys", "market_sellers", "seller_id"), 0),
    (dirty(market_customers=lambda r: []), ("foreign_keys", "market_orders", "customer_id"), 6),
    (dirty(order_items=lambda r: r + [("ghost", 1, "p1", "v1", "1", "1"), ("ghost", 2, "p1", "v1", "1", "1")]),
     ("foreign_keys", "order_items", "order_id"), 2),
    (dirty(order_reviews=lambda r: r + [("r9", None, "3", None)]), ("foreign_keys", "order_reviews", "order_id"), 1),
    (dirty(order_reviews=lambda r: r + [("r4", "a1", "5.0", None), ("r5", "a1", " 4", None),
                                        ("r6", "a1", "0", None), ("r7", "a1", "", None)]),
     ("review_scores", "order_reviews", "review_score"), 4),
    (dirty(market_orders=lambda r: r + [("x", "k1", "created", "unknown", None, None),
                                        ("y", "k1", "created", "", None, None)]),
     ("purchase_timestamps", "market_orders", "order_purchase_timestamp"), 2),
    (dirty(order_items=lambda r: r + [("a1", 3, "p1", "v1", "1.005", "1"), ("a1", 4, "p1", "v1", "1", "-1"),
                                      ("a1", 5, "p1", "v1", "", "1")]),
     ("money", "order_items", "price,freight_value"), 3),
    (dirty(category_translation=lambda r: []), ("shape", "category_translation", "*"), 1),
]


@pytest.mark.parametrize("rows,key,violations", CASES)
def test_dirty_input_fails_its_check(spark, rows, key, violations):
    raw, v = checks(spark, rows)
    assert v[key].violations == violations and v[key].passed is (violations == 0)
    alone = {"shape": quality.check_shape, "null_keys": quality.check_null_keys, "unique_keys": quality.check_unique_keys,
             "foreign_keys": quality.check_foreign_keys, "review_scores": lambda t: quality.check_review_scores(t["order_reviews"]),
             "purchase_timestamps": lambda t: quality.check_purchase_timestamps(t["market_orders"]),
             "money": lambda t: quality.check_money(t["order_items"])}[key[0]](raw)
    assert [r.violations for r in alone.collect() if (r.check, r.table_name, r.column_name) == key] == [violations]
    offenders = quality.validation_offenders(raw).collect()
    mine = [o for o in offenders if (o.check, o.table_name, o.column_name) == key]
    if key[0] == "unique_keys":
        assert sum(o.rows for o in mine) == violations + len(mine)
    elif key[0] != "shape":
        assert sum(o.rows for o in mine) == violations


def test_bad_header_fails_shape(spark):
    raw = {t: blanks_to_null(df) for t, df in fixtures.frames(spark).items()}
    raw["market_sellers"] = raw["market_sellers"].withColumnRenamed("seller_city", "seller city")
    v = {r.table_name: r.violations for r in quality.check_shape(raw).collect()}
    assert v["market_sellers"] == 1 and v["market_orders"] == 0


def test_offending_rows_are_listed_for_quarantine(spark):
    rows = dirty(order_items=lambda r: r + [("a1", 3, "p1", "v1", "1.005", "1"), r[0]])
    raw = {t: blanks_to_null(df) for t, df in fixtures.frames(spark, rows).items()}
    bad = quality.offending_rows(raw)["order_items"].collect()
    reasons = sorted(tuple(r.failed_checks) for r in bad)
    assert reasons == [("money",), ("unique_keys",), ("unique_keys",)]


def test_missing_column_fails_shape_without_stopping_other_checks(spark):
    raw = {t: blanks_to_null(df) for t, df in fixtures.frames(spark, CLEAN).items()}
    raw["market_products"] = raw["market_products"].drop("product_id")
    v = {(r.check, r.table_name, r.column_name): r for r in quality.validate_sources(raw).collect()}
    assert len(v) == 27
    assert v[("shape", "market_products", "*")].violations == 1
    assert v[("null_keys", "market_products", "product_id")].passed is None
    assert v[("foreign_keys", "order_items", "product_id")].passed is None
    assert v[("foreign_keys", "order_items", "seller_id")].passed is True
    assert v[("money", "order_items", "price,freight_value")].passed is True


def test_offenders_job_writes_quarantine_tables(spark, scratch):
    import os

    from parcelscope.plans import jobs

    rows = dirty(order_items=lambda r: r + [("a1", 3, "p1", "v1", "1.005", "1")],
                 order_reviews=lambda r: r + [("r8", "a1", "6", None)])
    source = fixtures.write_tables(spark, rows, os.path.join(scratch, "src"))
    dest = os.path.join(scratch, "quarantine")
    offenders = {(r.check, r.offending_value): r.rows for r in jobs.validation_offenders(spark, source, dest).collect()}
    assert offenders == {("money", "1.005,1"): 1, ("review_scores", "6"): 1}
    items = spark.read.parquet(os.path.join(dest, "order_items")).collect()
    assert [(r.order_item_id, list(r.failed_checks)) for r in items] == [(3, ["money"])]
    assert spark.read.parquet(os.path.join(dest, "order_reviews")).count() == 1
    assert spark.read.parquet(os.path.join(dest, "market_orders")).count() == 0
