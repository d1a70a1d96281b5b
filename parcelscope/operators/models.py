"""Prediction jobs: late-delivery risk at purchase, and low-review risk after
delivery.

Both train a logistic regression with Spark ML on orders purchased before a
cutoff and score the orders purchased on or after it.  Categorical features
(region, seller, categories, month, weekday) are hashed into a fixed-width
vector with ``FeatureHasher`` / ``HashingTF`` instead of indexed, so no
vocabulary is collected to the driver however many sellers or categories
there are; training is a distributed L-BFGS over the partitions.  Logistic
regression keeps the predicted probabilities calibrated to the training
share, which the risk numbers are read as.  The feature rows are stored once,
since training and scoring both read them.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import columns as C
from parcelscope.session import stored

HASH_WIDTH = 1 << 14


def default_cutoff(order_fact: DataFrame) -> date:
    """First day of the third-last purchase month present."""
    months = [r["purchase_month"] for r in
              order_fact.where(F.col("purchase_month").isNotNull()).select("purchase_month").distinct()
              .orderBy(F.desc("purchase_month")).limit(3).collect()]
    if not months:
        raise ValueError("no purchase months to split on")
    y, m = months[-1].split("-")
    return date(int(y), int(m), 1)


def order_categories(category_items_df: DataFrame) -> DataFrame:
    """Per order, the set of its category labels (a handful per order)."""
    return category_items_df.groupBy("order_id").agg(F.collect_set("category").alias("categories"))


def _split(df: DataFrame, cutoff: date):
    day = F.to_date("purchase_ts")
    return df.where(day < F.lit(cutoff)), df.where(day >= F.lit(cutoff))


def _pipeline(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    hashed = FeatureHasher(inputCols=categorical, outputCol="cat_vec", numFeatures=HASH_WIDTH,
                           categoricalCols=categorical)
    bag = HashingTF(inputCol="categories", outputCol="bag_vec", numFeatures=1 << 10)
    assemble = VectorAssembler(inputCols=["cat_vec", "bag_vec", *numeric], outputCol="features",
                               handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.001,
                            elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[hashed, bag, assemble, lr])


def _scored(model, rows: DataFrame, name: str) -> DataFrame:
    return model.transform(rows).select("order_id", vector_to_array("probability")[1].alias(name))


def late_risk_features(order_fact: DataFrame, sellers: DataFrame, categories: DataFrame) -> DataFrame:
    """Eligible orders with what is known at purchase, and their lateness.

    Never uses delivery times or reviews.
    """
    f = order_fact.where(F.col("eligible_delivery") == 1)
    seller_region = sellers.select(F.col("seller_id").alias("sole_seller_id"), "seller_state")
    f = f.join(seller_region, "sole_seller_id", "left").join(categories, "order_id", "left")
    promised = C.calendar_days("purchase_ts", "estimated_ts").cast("double")
    return f.select(
        "order_id", "purchase_ts",
        F.col("is_late").cast("double").alias("label"),
        F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
        F.coalesce("sole_seller_id", F.lit("?")).alias("seller"),
        F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
        F.concat(F.coalesce("seller_state", F.lit("?")), F.lit(">"),
                 F.coalesce("customer_state", F.lit("?"))).alias("lane"),
        F.month("purchase_ts").cast("string").alias("month"),
        F.dayofweek("purchase_ts").cast("string").alias("weekday"),
        F.least(F.floor(promised / 3), F.lit(20)).cast("string").alias("promised_bucket"),
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        promised.alias("promised_days"),
        F.coalesce(F.col("item_count"), F.lit(0)).cast("double").alias("item_count"),
        F.log1p(F.coalesce(F.col("item_sales_cents"), F.lit(0)) / 100.0).alias("log_sales"),
        F.log1p(F.coalesce(F.col("freight_cents"), F.lit(0)) / 100.0).alias("log_freight"),
    )


def late_delivery_risk(order_fact: DataFrame, sellers: DataFrame, category_items_df: DataFrame,
                       cutoff: date | None = None) -> DataFrame:
    """Train on eligible orders purchased before ``cutoff``; return
    (order_id, late_probability) for eligible orders on or after it."""
    cutoff = cutoff or default_cutoff(order_fact)
    rows = stored(late_risk_features(order_fact, sellers, order_categories(category_items_df)), "late-risk-rows")
    train, test = _split(rows, cutoff)
    model = _pipeline(
        ["customer_state", "seller", "seller_state", "lane", "month", "weekday", "promised_bucket"],
        ["promised_days", "item_count", "log_sales", "log_freight"], "label",
    ).fit(train)
    return _scored(model, test, "late_probability")


def low_review_features(order_fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Eligible, reviewed orders with delivery outcome features; label 1 when
    the order's mean score is at most 2.  Never uses review text or score as
    a feature."""
    f = order_fact.where((F.col("eligible_delivery") == 1) & F.col("review_score").isNotNull())
    f = f.join(categories, "order_id", "left")
    slack = C.calendar_days("delivered_ts", "estimated_ts").cast("double")
    return f.select(
        "order_id", "purchase_ts",
        (F.col("review_score") <= 2).cast("double").alias("label"),
        F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
        F.col("is_late").cast("string").alias("late_flag"),
        F.greatest(F.least(F.floor(slack / 2), F.lit(10)), F.lit(-10)).cast("string").alias("slack_bucket"),
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        F.col("is_late").cast("double").alias("is_late"),
        F.col("delivery_days").alias("delivery_days"),
        slack.alias("slack_days"),
        F.coalesce(F.col("item_count"), F.lit(0)).cast("double").alias("item_count"),
        F.coalesce(F.col("seller_count"), F.lit(0)).cast("double").alias("seller_count"),
        F.log1p(F.coalesce(F.col("item_sales_cents"), F.lit(0)) / 100.0).alias("log_sales"),
        F.log1p(F.coalesce(F.col("freight_cents"), F.lit(0)) / 100.0).alias("log_freight"),
    )


def low_review_risk(order_fact: DataFrame, category_items_df: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Train on reviewed eligible orders purchased before ``cutoff``; return
    (order_id, low_review_probability) for those on or after it."""
    cutoff = cutoff or default_cutoff(order_fact)
    rows = stored(low_review_features(order_fact, order_categories(category_items_df)), "low-review-rows")
    train, test = _split(rows, cutoff)
    model = _pipeline(
        ["customer_state", "late_flag", "slack_bucket"],
        ["is_late", "delivery_days", "slack_days", "item_count", "seller_count", "log_sales", "log_freight"],
        "label",
    ).fit(train)
    return _scored(model, test, "low_review_probability")


def auc(scored: DataFrame, labels: DataFrame, score: str, label: str = "label") -> float:
    """Area under the ROC curve of ``score`` against a 0/1 label."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    joined = scored.join(labels.select("order_id", F.col(label).cast("double").alias("label")), "order_id")
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label",
                                         metricName="areaUnderROC").evaluate(joined)
