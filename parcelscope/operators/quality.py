"""Data-quality checks, reconciliations and warnings.

Checks run on the sources as landed (empty text already NULL) and each one
returns rows of (check, table_name, column_name, violations, passed).  Every
check runs even when others fail, so a run reports all failures of a stage.

Scaling notes: checks that touch one table share one aggregation pass per
table; key-repeat and orphan checks first reduce the child to its distinct
key values with counts (map-side combined), so a key that holds a third of
all rows becomes one row before any join or shuffle.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import columns as C
from parcelscope.operators.facts import order_outcome
from parcelscope.sources import schema as S
from parcelscope.sources.tables import missing_columns

CHECK_COLUMNS = ["check", "table_name", "column_name", "violations", "passed"]
BIG_COUNT = "bigint"
_CLEAN_NAME = r"[A-Za-z0-9_]+"


def _check_row(df: DataFrame, check: str, table: str, column: str, violations: Column) -> DataFrame:
    return df.select(
        F.lit(check).alias("check"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        violations.cast(BIG_COUNT).alias("violations"),
    ).withColumn("passed", F.col("violations") == 0)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_label(table: str) -> str:
    return ",".join(S.SPECS[table].key)


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def check_shape(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per source table: 1 if it has no rows, lacks a required column
    or has a column name that is not ASCII letters, digits and underscores.

    Only the first row of each table is read.
    """
    rows = []
    for table in S.SOURCE_TABLES:
        df = raw[table]
        has_rows = df.limit(1).agg(F.count(F.lit(1)).alias("n"))
        violations = F.when((F.col("n") == 0) | F.lit(_bad_schema(df, table)), 1).otherwise(0)
        rows.append(_check_row(has_rows, "shape", table, "*", violations))
    return _union(rows)


def _bad_schema(df: DataFrame, table: str) -> bool:
    return bool(missing_columns(df, table)) or any(not re.fullmatch(_CLEAN_NAME, c) for c in df.columns)


def _single_pass_checks(raw: dict[str, DataFrame]) -> list[DataFrame]:
    """Shape, null keys and each table's domain check in one aggregation per
    table: the row count for the shape check comes from the same scan.

    A check whose columns are missing reports NULL violations (not passed)
    instead of failing the whole stage; the shape check names the cause.
    """
    out = []
    for table in S.SOURCE_TABLES:
        df = raw[table]
        present = set(df.columns)

        def guarded(cols, measure):
            return measure if all(c in present for c in cols) else F.lit(None).cast(BIG_COUNT)

        empty = F.count(F.lit(1)) == 0
        measures: list[tuple[str, str, Column]] = [
            ("shape", "*", F.when(empty | F.lit(_bad_schema(df, table)), 1).otherwise(0)),
        ]
        if table in S.KEYED_TABLES:
            key = list(S.SPECS[table].key)
            measures.append(("null_keys", _key_label(table), guarded(key, F.count_if(_any_null(key)))))
        if table == S.REVIEWS:
            bad = F.col("review_score").isNull() | ~F.col("review_score").isin(C.REVIEW_SCORE_TEXTS)
            measures.append(("review_scores", "review_score", guarded(["review_score"], F.count_if(bad))))
        if table == S.ORDERS:
            bad = C.parse_time("order_purchase_timestamp").isNull()
            measures.append(("purchase_timestamps", "order_purchase_timestamp",
                             guarded(["order_purchase_timestamp"], F.count_if(bad))))
        if table == S.ITEMS:
            bad = C.to_cents("price").isNull() | C.to_cents("freight_value").isNull()
            measures.append(("money", "price,freight_value", guarded(["price", "freight_value"], F.count_if(bad))))
        agg = df.agg(*[m[2].alias(f"m{i}") for i, m in enumerate(measures)])
        rows = F.explode(
            F.array(*[
                F.struct(F.lit(chk).alias("check"), F.lit(col).alias("column_name"),
                         F.col(f"m{i}").cast(BIG_COUNT).alias("violations"))
                for i, (chk, col, _) in enumerate(measures)
            ])
        )
        out.append(
            agg.select(rows.alias("r")).select(
                "r.check", F.lit(table).alias("table_name"), "r.column_name", "r.violations",
                (F.col("r.violations") == 0).alias("passed"),
            )
        )
    return out


def check_null_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows with any NULL (or empty) business-key part in the six keyed tables."""
    rows = []
    for table in S.KEYED_TABLES:
        key = list(S.SPECS[table].key)
        rows.append(_check_row(raw[table].agg(F.count_if(_any_null(key)).alias("v")), "null_keys", table,
                               _key_label(table), F.col("v")))
    return _union(rows)


def _key_counts(df: DataFrame, key: list[str]) -> DataFrame:
    return df.where(_all_present(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))


def check_unique_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows beyond the first for every repeated key (rows minus distinct keys),
    over rows whose key parts are all present; keys compare as exact text."""
    rows = []
    for table in S.KEYED_TABLES:
        key = list(S.SPECS[table].key)
        if not set(key) <= set(raw[table].columns):
            v = raw[table].limit(1).agg(F.lit(None).cast(BIG_COUNT).alias("v"))
        else:
            v = _key_counts(raw[table], key).agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
        rows.append(_check_row(v, "unique_keys", table, _key_label(table), F.col("v")))
    return _union(rows)


def _checkable_relations(raw: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """Relations whose child and parent both carry the key column."""
    return [(c, k, p) for c, k, p in S.FOREIGN_KEYS if k in raw[c].columns and k in raw[p].columns]


def orphan_values(raw: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key values (NULL included) that match no parent key, for all
    five relations at once: (table_name, column_name, value, n).

    Each child table is scanned once for all of its references and folded to
    distinct (reference, value) pairs with row counts, so a hot value (one
    seller's tenth of all lines) is one row before the shuffle.  Each parent
    is scanned once for its distinct keys, and a single anti join on
    (parent, value) finds the orphans.
    """
    by_child: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent in _checkable_relations(raw):
        by_child.setdefault(child, []).append((column, parent))
    refs = []
    for child, pairs in by_child.items():
        tagged = F.explode(F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.lit(parent).alias("parent"),
                     F.col(column).cast("string").alias("value"))
            for column, parent in pairs
        ]))
        refs.append(raw[child].select(tagged.alias("r")).select(F.lit(child).alias("table_name"), "r.*"))
    values = _union(refs).groupBy("table_name", "column_name", "parent", "value").agg(
        F.count(F.lit(1)).alias("n"))
    keys = _union([
        raw[parent].select(F.lit(parent).alias("parent"), F.col(column).cast("string").alias("value"))
        for parent, column in sorted({(p, c) for _, c, p in _checkable_relations(raw)})
    ]).where(F.col("value").isNotNull()).distinct()
    return values.join(keys, ["parent", "value"], "left_anti").select("table_name", "column_name", "value", "n")


def check_foreign_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Orphan child rows for the five relations; a NULL reference is an orphan."""
    orphans = orphan_values(raw)
    checkable = set(_checkable_relations(raw))
    sums = orphans.agg(*[
        (F.coalesce(F.sum(F.when((F.col("table_name") == child) & (F.col("column_name") == column), F.col("n"))),
                    F.lit(0)) if (child, column, parent) in checkable else F.lit(None).cast(BIG_COUNT)).alias(f"v{i}")
        for i, (child, column, parent) in enumerate(S.FOREIGN_KEYS)
    ])
    rows = F.explode(F.array(*[
        F.struct(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                 F.col(f"v{i}").cast(BIG_COUNT).alias("violations"))
        for i, (child, column, _) in enumerate(S.FOREIGN_KEYS)
    ]))
    return sums.select(rows.alias("r")).select(
        F.lit("foreign_keys").alias("check"), "r.table_name", "r.column_name", "r.violations",
        (F.col("r.violations") == 0).alias("passed"),
    )


def check_review_scores(reviews: DataFrame) -> DataFrame:
    bad = F.col("review_score").isNull() | ~F.col("review_score").isin(C.REVIEW_SCORE_TEXTS)
    return _check_row(reviews.agg(F.count_if(bad).alias("v")), "review_scores", S.REVIEWS, "review_score", F.col("v"))


def check_purchase_timestamps(orders: DataFrame) -> DataFrame:
    bad = C.parse_time("order_purchase_timestamp").isNull()
    return _check_row(orders.agg(F.count_if(bad).alias("v")), "purchase_timestamps", S.ORDERS,
                      "order_purchase_timestamp", F.col("v"))


def check_money(items: DataFrame) -> DataFrame:
    bad = C.to_cents("price").isNull() | C.to_cents("freight_value").isNull()
    return _check_row(items.agg(F.count_if(bad).alias("v")), "money", S.ITEMS, "price,freight_value", F.col("v"))


def validate_sources(raw: dict[str, DataFrame]) -> DataFrame:
    """All 27 fatal checks: shape (7), null keys (6), unique keys (6), foreign
    keys (5), review scores, purchase times and money."""
    return _union(_single_pass_checks(raw) + [check_unique_keys(raw), check_foreign_keys(raw)]).select(*CHECK_COLUMNS)


OFFENDER_COLUMNS = ["check", "table_name", "column_name", "offending_value", "rows"]


def _offender_rows(counts: DataFrame, check: str, table: str, column: str, value: Column) -> DataFrame:
    return counts.select(
        F.lit(check).alias("check"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        value.cast("string").alias("offending_value"), F.col("n").cast(BIG_COUNT).alias("rows"),
    )


def validation_offenders(raw: dict[str, DataFrame], orphans: DataFrame | None = None) -> DataFrame:
    """What failed each fatal value check, value by value, with the number of
    source rows carrying it (for repeated keys: all rows of the key).
    ``orphans`` may give the stored result of ``orphan_values``."""
    parts = []
    for table in S.KEYED_TABLES:
        key = list(S.SPECS[table].key)
        nulls = raw[table].agg(F.count_if(_any_null(key)).alias("n")).where(F.col("n") > 0)
        parts.append(_offender_rows(nulls, "null_keys", table, _key_label(table), F.lit(None)))
        repeated = _key_counts(raw[table], key).where(F.col("n") > 1)
        label = F.concat_ws(",", *[F.col(k).cast("string") for k in key])
        parts.append(_offender_rows(repeated, "unique_keys", table, _key_label(table), label))
    orphans = orphan_values(raw) if orphans is None else orphans
    parts.append(orphans.select(
        F.lit("foreign_keys").alias("check"), "table_name", "column_name", F.col("value").alias("offending_value"),
        F.col("n").cast(BIG_COUNT).alias("rows")))
    reviews = raw[S.REVIEWS]
    bad_scores = reviews.where(F.col("review_score").isNull() | ~F.col("review_score").isin(C.REVIEW_SCORE_TEXTS))
    parts.append(_offender_rows(bad_scores.groupBy("review_score").agg(F.count(F.lit(1)).alias("n")),
                                "review_scores", S.REVIEWS, "review_score", F.col("review_score")))
    orders = raw[S.ORDERS]
    bad_times = orders.where(C.parse_time("order_purchase_timestamp").isNull())
    parts.append(_offender_rows(
        bad_times.groupBy("order_purchase_timestamp").agg(F.count(F.lit(1)).alias("n")),
        "purchase_timestamps", S.ORDERS, "order_purchase_timestamp", F.col("order_purchase_timestamp")))
    items = raw[S.ITEMS]
    bad_money = items.where(C.to_cents("price").isNull() | C.to_cents("freight_value").isNull())
    money_text = F.concat(F.col("price"), F.lit(","), F.col("freight_value")).alias("v")
    parts.append(_offender_rows(
        bad_money.groupBy(money_text).agg(F.count(F.lit(1)).alias("n")),
        "money", S.ITEMS, "price,freight_value", F.col("v")))
    return _union(parts)


def offending_rows(raw: dict[str, DataFrame], orphans: DataFrame | None = None) -> dict[str, DataFrame]:
    """Per source table, its rows that fail a fatal value check, each with the
    list of checks it fails; for quarantining.  Tables without offending rows
    give empty frames.  ``orphans`` may give the stored result of
    ``orphan_values``, which each foreign key looks up."""
    out = {}
    orphans = orphan_values(raw) if orphans is None else orphans
    for table in S.SOURCE_TABLES:
        df = raw[table]
        reasons: list[Column] = []
        if table in S.KEYED_TABLES:
            key = list(S.SPECS[table].key)
            reasons.append(F.when(_any_null(key), F.lit("null_keys")))
            refs = [f"_ref_{k}" for k in key]
            repeated = _key_counts(df, key).where(F.col("n") > 1).select(
                *[F.col(k).alias(r) for k, r in zip(key, refs)], F.lit(True).alias("_repeated"))
            on = [F.col(k) == F.col(r) for k, r in zip(key, refs)]
            df = df.join(repeated, on, "left").drop(*refs)
            reasons.append(F.when(F.col("_repeated"), F.lit("unique_keys")))
        for child, column, parent in S.FOREIGN_KEYS:
            if child != table:
                continue
            flag, ref = f"_orphan_{column}", f"_ref_{column}"
            orphan = orphans.where((F.col("table_name") == child) & (F.col("column_name") == column)).select(
                F.col("value").alias(ref), F.lit(True).alias(flag))
            df = df.join(orphan, F.col(column).cast("string").eqNullSafe(F.col(ref)), "left").drop(ref)
            reasons.append(F.when(F.col(flag), F.lit(f"foreign_keys:{column}")))
        if table == S.REVIEWS:
            bad = F.col("review_score").isNull() | ~F.col("review_score").isin(C.REVIEW_SCORE_TEXTS)
            reasons.append(F.when(bad, F.lit("review_scores")))
        if table == S.ORDERS:
            reasons.append(F.when(C.parse_time("order_purchase_timestamp").isNull(), F.lit("purchase_timestamps")))
        if table == S.ITEMS:
            bad = C.to_cents("price").isNull() | C.to_cents("freight_value").isNull()
            reasons.append(F.when(bad, F.lit("money")))
        if not reasons:
            continue
        failed = F.filter(F.array(*reasons), lambda x: x.isNotNull())
        flagged = df.withColumn("failed_checks", failed).where(F.size("failed_checks") > 0)
        out[table] = flagged.select(*raw[table].columns, "failed_checks")
    return out


# Reconciliations: (check, expected, actual, passed); two NULLs are equal.

RECONCILE_COLUMNS = ["check", "expected", "actual", "passed"]


def compare_values(expected: DataFrame, actual: DataFrame, name_col: str = "check") -> DataFrame:
    """Join long-form expected and actual values by name without a join:
    both are (name, value) rows, stacked and folded by one small groupBy."""
    e = expected.select(F.col(name_col), F.col("value").cast(BIG_COUNT).alias("e"), F.lit(None).cast(BIG_COUNT).alias("a"))
    a = actual.select(F.col(name_col), F.lit(None).cast(BIG_COUNT).alias("e"), F.col("value").cast(BIG_COUNT).alias("a"))
    g = e.unionByName(a).groupBy(name_col).agg(F.max("e").alias("expected"), F.max("a").alias("actual"))
    return g.withColumn("passed", F.col("expected").eqNullSafe(F.col("actual")))


def _one(df: DataFrame, name: str, value: Column, name_col: str = "check") -> DataFrame:
    return df.agg(value.alias("value")).select(F.lit(name).alias(name_col), "value")


def reconcile_grain(orders: DataFrame, order_fact: DataFrame) -> DataFrame:
    return compare_values(
        _one(orders, "order_grain", F.count(F.lit(1))), _one(order_fact, "order_grain", F.count(F.lit(1)))
    ).select(*RECONCILE_COLUMNS)


def reconcile_sales(items: DataFrame, order_fact: DataFrame) -> DataFrame:
    """All-status cents of the source items against the order fact."""
    return compare_values(
        _one(items, "all_status_sales", F.sum("price_cents")),
        _one(order_fact, "all_status_sales", F.sum("item_sales_cents")),
    ).select(*RECONCILE_COLUMNS)


def _delivered_item_cents(items: DataFrame, orders: DataFrame) -> DataFrame:
    delivered = orders.where(F.col("order_status") == C.DELIVERED).select("order_id")
    return items.join(delivered, "order_id", "left_semi")


def reconcile_category_sales(items: DataFrame, orders: DataFrame, category_fact: DataFrame) -> DataFrame:
    """Delivered cents of the source items against the category fact."""
    expected = _one(_delivered_item_cents(items, orders), "delivered_category_sales", F.sum("price_cents"))
    actual = _one(category_fact.where(F.col("order_status") == C.DELIVERED), "delivered_category_sales",
                  F.sum("category_sales_cents"))
    return compare_values(expected, actual).select(*RECONCILE_COLUMNS)


def reconcile_model(orders, items, order_fact, category_fact) -> DataFrame:
    return (
        reconcile_grain(orders, order_fact)
        .unionByName(reconcile_sales(items, order_fact))
        .unionByName(reconcile_category_sales(items, orders, category_fact))
    )


def _long(df: DataFrame, names: list[str], name_col: str) -> DataFrame:
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias(name_col), F.col(n).cast(BIG_COUNT).alias("value")) for n in names
    ]))
    return df.select(pairs.alias("p")).select(f"p.{name_col}", "p.value")


def reconcile_cube(headline: DataFrame, monthly: DataFrame) -> DataFrame:
    """Monthly cube orders and late orders against the headline values."""
    expected = _long(
        headline.select(F.col("all_orders").alias("cube_orders"),
                        F.coalesce(F.col("late_orders"), F.lit(0)).alias("cube_late")),
        ["cube_orders", "cube_late"], "check")
    actual = _long(
        monthly.agg(F.sum("orders").alias("cube_orders"), F.sum("late").alias("cube_late")),
        ["cube_orders", "cube_late"], "check")
    return compare_values(expected, actual).select(*RECONCILE_COLUMNS)


HEADLINE_MEASURES = ["all_orders", "delivered_orders", "eligible_orders", "late_orders", "delivered_sales_cents"]


def reconcile_headline(orders: DataFrame, items: DataFrame, headline: DataFrame) -> DataFrame:
    """Recompute headline counts and delivered cents from the sources alone,
    bypassing the facts, and compare them with the headline row."""
    outcome = order_outcome(orders)
    counts = outcome.agg(
        F.count(F.lit(1)).alias("all_orders"),
        F.count_if(F.col("order_status") == C.DELIVERED).alias("delivered_orders"),
        F.sum("eligible_delivery").alias("eligible_orders"),
        F.sum("is_late").alias("late_orders"),
    )
    sales = _delivered_item_cents(items, orders).agg(F.sum("price_cents").alias("delivered_sales_cents"))
    expected = _long(counts, HEADLINE_MEASURES[:4], "measure").unionByName(
        _long(sales, HEADLINE_MEASURES[4:], "measure"))
    actual = _long(
        headline.withColumn("delivered_sales_cents",
                            F.round(F.col("delivered_sales_brl") * 100).cast(BIG_COUNT)),
        HEADLINE_MEASURES, "measure")
    return compare_values(expected, actual, "measure").select("measure", "expected", "actual", "passed")


WARNING_NAMES = [
    "orders_with_multiple_reviews",
    "products_without_category",
    "delivered_orders_excluded_from_delivery_kpis",
    "delivered_orders_missing_items",
    "multi_seller_orders_excluded_from_seller_ranking",
    "orders_without_reviews",
    "orders_without_items",
    "missing_customer_states",
]


def quality_warnings(reviews: DataFrame, products: DataFrame, order_fact: DataFrame) -> DataFrame:
    """The eight non-fatal warning counters as (warning, count); never NULL."""
    multi = (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("orders_with_multiple_reviews"))
    )
    no_cat = products.agg(F.count_if(F.col("product_category_name").isNull()).alias("products_without_category"))
    delivered = F.col("order_status") == C.DELIVERED
    fact = order_fact.agg(
        F.count_if(delivered & (F.col("eligible_delivery") == 0)).alias("delivered_orders_excluded_from_delivery_kpis"),
        F.count_if(delivered & F.col("item_sales_cents").isNull()).alias("delivered_orders_missing_items"),
        F.count_if(F.col("seller_count") > 1).alias("multi_seller_orders_excluded_from_seller_ranking"),
        F.count_if(F.col("review_score").isNull()).alias("orders_without_reviews"),
        F.count_if(F.col("item_sales_cents").isNull()).alias("orders_without_items"),
        F.count_if(F.col("customer_state").isNull()).alias("missing_customer_states"),
    )
    rows = (
        _long(multi, WARNING_NAMES[:1], "warning")
        .unionByName(_long(no_cat, WARNING_NAMES[1:2], "warning"))
        .unionByName(_long(fact, WARNING_NAMES[2:], "warning"))
    )
    return rows.select("warning", F.coalesce("value", F.lit(0)).cast(BIG_COUNT).alias("count"))
