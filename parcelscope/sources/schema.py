"""The seven marketplace source tables: required columns, keys and relations.

Every source column lands as text except ``order_item_id`` (an integer line
number) and ``ingested_at`` (the landing time).  Time, money and score text
stays text until a job validates and interprets it.
"""

from __future__ import annotations

from dataclasses import dataclass

ORDERS = "market_orders"
CUSTOMERS = "market_customers"
ITEMS = "order_items"
REVIEWS = "order_reviews"
SELLERS = "market_sellers"
PRODUCTS = "market_products"
TRANSLATION = "category_translation"

SOURCE_TABLES = [ORDERS, CUSTOMERS, ITEMS, REVIEWS, SELLERS, PRODUCTS, TRANSLATION]


@dataclass(frozen=True)
class TableSpec:
    name: str
    required: tuple[tuple[str, str], ...]  # (column, Spark type) bound by name
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.required]


TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

SPECS: dict[str, TableSpec] = {
    ORDERS: TableSpec(
        ORDERS,
        (
            ("order_id", "string"),
            ("customer_id", "string"),
            ("order_status", "string"),
            ("order_purchase_timestamp", "string"),
            ("order_delivered_customer_date", "string"),
            ("order_estimated_delivery_date", "string"),
        ),
        ("order_id",),
    ),
    CUSTOMERS: TableSpec(
        CUSTOMERS,
        (("customer_id", "string"), ("customer_unique_id", "string"), ("customer_state", "string")),
        ("customer_id",),
    ),
    ITEMS: TableSpec(
        ITEMS,
        (
            ("order_id", "string"),
            ("order_item_id", "int"),
            ("product_id", "string"),
            ("seller_id", "string"),
            ("price", "string"),
            ("freight_value", "string"),
        ),
        ("order_id", "order_item_id"),
    ),
    REVIEWS: TableSpec(REVIEWS, (("order_id", "string"), ("review_score", "string"))),
    SELLERS: TableSpec(
        SELLERS,
        (("seller_id", "string"), ("seller_city", "string"), ("seller_state", "string")),
        ("seller_id",),
    ),
    PRODUCTS: TableSpec(
        PRODUCTS, (("product_id", "string"), ("product_category_name", "string")), ("product_id",)
    ),
    TRANSLATION: TableSpec(
        TRANSLATION,
        (("product_category_name", "string"), ("product_category_name_english", "string")),
        ("product_category_name",),
    ),
}

KEYED_TABLES = [ORDERS, CUSTOMERS, ITEMS, SELLERS, PRODUCTS, TRANSLATION]

# (child table, foreign-key column, parent table); the parent's key has the same name.
FOREIGN_KEYS = [
    (ORDERS, "customer_id", CUSTOMERS),
    (ITEMS, "order_id", ORDERS),
    (ITEMS, "product_id", PRODUCTS),
    (ITEMS, "seller_id", SELLERS),
    (REVIEWS, "order_id", ORDERS),
]
