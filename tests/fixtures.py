"""Small source tables built by the tests; every row is made up for them.

Six orders by two buyers in two regions over two months: one arrives in time,
one late, one has no lines, and three can't be judged.
"""

import random
from datetime import datetime, timedelta

from parcelscope.sources.tables import sources_from_frames

ORDER_COLS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
              "order_delivered_customer_date", "order_estimated_delivery_date", "order_delivered_carrier_date"]
ITEM_COLS = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]
SCHEMAS = {
    "market_orders": ", ".join(f"{c} string" for c in ORDER_COLS),
    "market_customers": "customer_id string, customer_unique_id string, customer_state string",
    "order_items": "order_id string, order_item_id int, product_id string, seller_id string, price string, "
                   "freight_value string",
    "order_reviews": "review_id string, order_id string, review_score string, ingested_at timestamp_ntz, "
                     "review_comment_title string, review_comment_message string",
    "market_sellers": "seller_id string, seller_city string, seller_state string",
    "market_products": "product_id string, product_category_name string",
    "category_translation": "product_category_name string, product_category_name_english string",
}

CITIES = ["São  Luís", "sao luis", " SAO LUIS", "SÃO LUÍS", "Sa\u0303o Luís", "Ilhéus", "ilheus", "Ilhéus-Sul", None, " "]

SIX_ORDERS = {
    "market_orders": [
        ("a1", "k1", "delivered", "2022-03-10 08:15:00", "2022-03-14 20:15:00", "2022-03-20 00:00:00"),
        ("a2", "k2", "delivered", "2022-03-11 00:00:00", "2022-03-21 12:00:00", "2022-03-20 00:00:00"),
        ("a3", "k1", "shipped", "2022-03-12 09:00:00", None, "2022-03-25 00:00:00"),
        ("a4", "k3", "delivered", "2022-04-01 10:00:00", "2022-04-03 10:00:00", "2022-04-12 00:00:00"),
        ("a5", "k3", "canceled", "2022-04-02 10:00:00", None, "2022-04-12 00:00:00"),
        ("a6", "k2", "delivered", "2022-04-05 10:00:00", "", "2022-04-15 00:00:00"),
    ],
    "market_customers": [("k1", "ana", "BA"), ("k2", "rui", "MG"), ("k3", "ana", "BA")],
    "order_items": [
        ("a1", 1, "p1", "v1", "12.50", "3.00"), ("a1", 2, "p2", "v1", "7.5", "0"),
        ("a2", 1, "p2", "v2", "100", "10.00"),
        ("a3", 1, "p1", "v1", "5.00", "1.00"), ("a3", 2, "p3", "v2", "6.00", "1.00"),
        ("a5", 1, "p3", "v2", "9.99", "2.01"), ("a6", 1, "p1", "v1", "30", "4"),
    ],
    "order_reviews": [("w1", "a1", "4", None), ("w2", "a2", "1", None), ("w3", "a2", "2", None), ("w4", "a4", "5", None)],
    "market_sellers": [("v1", "ilheus", "BA"), ("v2", "londrina", "PR")],
    "market_products": [("p1", "moveis"), ("p2", "livros"), ("p3", None)],
    "category_translation": [("moveis", "furniture"), ("livros", "books")],
}


def random_market(orders=400, seed=1):
    """Made-up tables of random orders, with missing and impossible times, unknown regions and shared orders."""
    rng = random.Random(seed)
    start, regions = datetime(2021, 11, 1), ["BA", "MG", "PR", None]
    market = {t: [] for t in SCHEMAS}
    market["market_sellers"] = [(f"v{i}", rng.choice(CITIES), rng.choice(regions)) for i in range(8)]
    for i in range(orders):
        bought = start + timedelta(hours=rng.randrange(24 * 500))
        handed, came = (bought + timedelta(hours=rng.randint(-30, 24 * days)) for days in (5, 25))
        status = rng.choice(["delivered"] * 8 + ["shipped", "canceled", "unavailable", None])
        text = lambda time, missing: None if rng.random() < missing else rng.choice(["", "soon"]) if rng.random() < 0.02 else str(time)
        market["market_orders"].append((
            f"o{i:04}", f"k{i}", status, text(bought, 0.01), text(came, 0.05 if status == "delivered" else 0.8),
            text((bought + timedelta(days=rng.randint(-1, 20))).date(), 0.03), text(handed, 0.1)))
        market["market_customers"].append((f"k{i}", rng.choice([f"b{rng.randrange(orders // 2)}", None, ""]) if i % 9 == 0 else
                                           f"b{rng.randrange(orders // 2)}", rng.choice(regions)))
        sellers = [f"v{min(rng.randrange(11), rng.randrange(9))}"] * rng.choice([0, 1, 1, 2]) + [f"v{rng.randrange(9)}"] * (i % 5 == 0)
        market["order_items"] += [(f"o{i:04}", n, "p1", v, "5.00", "1.00") for n, v in enumerate(sellers, 1)]
        for n in range(rng.choice([0, 1, 1, 2])):
            said = (rng.choice([None, "BOM", "não veio!"]), rng.choice([None, "", "Na\u0303o gostei", "bom, bom 5x", "ótimo"]))
            market["order_reviews"].append((f"r{i}-{n}", f"o{i:04}", str(rng.randint(1, 5)),
                                            rng.choice([came, bought, start + timedelta(hours=rng.randrange(24 * 500))]), *said))
    return market


def frames(spark, rows=None):
    rows = rows or SIX_ORDERS
    filled = {t: [(*r, *[None] * (SCHEMAS[t].count(",") + 1 - len(r))) for r in rows.get(t, [])] for t in SCHEMAS}
    return {t: spark.createDataFrame(filled[t], SCHEMAS[t]) for t in SCHEMAS}


def sources(spark, rows=None):
    return sources_from_frames(frames(spark, rows))


def write_tables(spark, rows, folder):
    """Write the tables as Parquet files named after them, like a source folder."""
    for t, df in frames(spark, rows).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{t}.parquet")
    return folder
