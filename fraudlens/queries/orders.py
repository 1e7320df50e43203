"""Queries on order requests, users and products."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.orders import (
    validate_order_requests,
    summarise_requested_entities,
)
from fraudlens.plans.orders import OrderStore, take_orders
from fraudlens.session import new_temp_path
from fraudlens.sources.deliveries import read_as_stream
from fraudlens.sources.tables import read_table, table_path
from fraudlens.streaming.ingest import start_orders

REQUESTS, USERS, PRODUCTS = SHOP_TABLES = (
    "order_requests",
    "shop_users",
    "shop_products",
)


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order request's outcome: accepted, or the first rejection reason."""
    decisions = validate_order_requests(
        *[read_table(spark, data_dir, name) for name in SHOP_TABLES]
    )
    return decisions.select(
        "request_id", "user_id", "product_id", "outcome", "status_code"
    )


def order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return accepted requests as priced orders, with IDs assigned in order of receipt."""
    return take_orders(
        spark,
        *[table_path(data_dir, name) for name in SHOP_TABLES],
        new_temp_path(spark, "orders")
    )


def lookup_users_and_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the users and products referenced by requests, flagging unknown IDs."""
    return summarise_requested_entities(
        *[read_table(spark, data_dir, name) for name in SHOP_TABLES]
    )


def stream_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests and return the stored orders, with IDs assigned per micro-batch."""
    output_dir = new_temp_path(spark, "orders")
    users = read_table(spark, data_dir, USERS)
    products = read_table(spark, data_dir, PRODUCTS)
    start_orders(
        read_as_stream(spark, data_dir, REQUESTS), users, products, output_dir
    ).awaitTermination()
    return OrderStore(spark, output_dir).orders()
