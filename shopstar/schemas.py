"""Declared shapes of the four shop source tables and of their CSV feeds.

Each :class:`TableSpec` carries what the rest of the library needs to read,
check and load one table: the Spark schema, the primary key, the foreign keys,
the declared text lengths, and the CSV header the feed files must carry.
Keys are 64-bit, money is ``decimal(10,2)`` and is never a double.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class FeedColumn:
    """One column of a CSV feed: its name and how its text must parse."""

    name: str
    kind: str  # "text", "date", "bigint", "int" or "money"
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str  # logical table name, also the feed name
    source: str  # name of the stored source table
    key: str
    schema: T.StructType
    feed_columns: tuple[FeedColumn, ...]
    foreign_keys: tuple[tuple[str, str], ...] = field(default_factory=tuple)  # (column, parent table)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def lengths(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.feed_columns if c.max_length is not None}

    @property
    def header(self) -> str:
        """The exact header line a feed file of this table must start with."""
        return ",".join(c.name for c in self.feed_columns)


CUSTOMERS = TableSpec(
    name="customers",
    source="shop_customers",
    key="customer_id",
    schema=T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("full_name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("signup_date", T.DateType()),
        ]
    ),
    feed_columns=(
        FeedColumn("full_name", "text", 100),
        FeedColumn("email", "text", 150),
        FeedColumn("city", "text", 100),
        FeedColumn("signup_date", "date"),
    ),
)

PRODUCTS = TableSpec(
    name="products",
    source="shop_products",
    key="product_id",
    schema=T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("price", MONEY),
        ]
    ),
    feed_columns=(
        FeedColumn("title", "text", 200),
        FeedColumn("category", "text", 100),
        FeedColumn("price", "money"),
    ),
)

ORDERS = TableSpec(
    name="orders",
    source="shop_orders",
    key="order_id",
    schema=T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("order_date", T.DateType()),
            T.StructField("status", T.StringType()),
        ]
    ),
    feed_columns=(
        FeedColumn("customer_id", "bigint"),
        FeedColumn("product_id", "bigint"),
        FeedColumn("quantity", "int"),
        FeedColumn("order_date", "date"),
        FeedColumn("status", "text", 50),
    ),
    foreign_keys=(("customer_id", "customers"), ("product_id", "products")),
)

PAYMENTS = TableSpec(
    name="payments",
    source="shop_payments",
    key="payment_id",
    schema=T.StructType(
        [
            T.StructField("payment_id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("payment_date", T.DateType()),
            T.StructField("amount", MONEY),
            T.StructField("method", T.StringType()),
        ]
    ),
    feed_columns=(
        FeedColumn("order_id", "bigint"),
        FeedColumn("payment_date", "date"),
        FeedColumn("amount", "money"),
        FeedColumn("method", "text", 50),
    ),
    foreign_keys=(("order_id", "orders"),),
)

# Parents come before children: this is the load order.
TABLES: tuple[TableSpec, ...] = (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS)
BY_NAME: dict[str, TableSpec] = {t.name: t for t in TABLES}

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)
