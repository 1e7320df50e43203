"""Incremental job that converts requests into sequentially numbered orders, exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.times import utc_date
from fraudlens.operators.orders import ACCEPTED, create_orders, validate_order_requests
from fraudlens.schemas import TABLES
from fraudlens.session import run_concurrently, stage_as_parquet
from fraudlens.sources.commits import WriterBatch, LoadSnapshot, LoadCoordinator
from fraudlens.sources.ranges import Ranges
from fraudlens.sources.tables import (
    LoadTable,
    collect_partition_values,
    read_input,
    exclude_existing_keys,
)

ORDER_SCHEMA = """
    order_id bigint, request_id bigint, user_id bigint, product_id bigint, quantity bigint, total_usd double,
    created_at timestamp, request_date date"""
REFUSAL_SCHEMA = (
    f"{TABLES['order_requests']}, outcome string, status_code int, request_date date"
)


class OrderStore:
    """Orders, rejected requests and the order ID counter, stored in one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.loads = LoadCoordinator(spark, folder)

    def _orders(self, load: LoadSnapshot) -> LoadTable:
        path = f"{self.folder}/orders"
        return LoadTable(
            self.spark,
            path,
            ORDER_SCHEMA,
            load,
            "request_date",
            gather=False,
            time="created_at",
        )

    def _refusals(self, load: LoadSnapshot) -> LoadTable:
        return LoadTable(
            self.spark,
            f"{self.folder}/refused",
            REFUSAL_SCHEMA,
            load,
            "request_date",
            time="received_at",
        )

    def orders(self) -> DataFrame:
        """Return all orders."""
        return self._orders(self.loads.last()).read().drop("request_date")

    def refusals(self) -> DataFrame:
        """Return all rejected requests, each with the first validation check it failed."""
        return self._refusals(self.loads.last()).read().drop("request_date")

    def next_order_id(self) -> int:
        """Return the next order ID to assign."""
        return self.loads.last().facts.get("next_order_id", 1)

    def _undecided(self, requests: DataFrame, load: LoadSnapshot) -> DataFrame:
        """Return unprocessed requests. Duplicates share a timestamp, so only matching time ranges are scanned."""
        dated_requests = requests.withColumn(
            "request_date", utc_date(F.col("received_at"))
        )
        if load.is_first:
            return dated_requests
        dates = collect_partition_values(dated_requests, "request_date")
        time_ranges = Ranges.of(dated_requests, "received_at")
        tables = self._orders(load), self._refusals(load)
        accepted_ids, rejected_ids = (
            table.read(dates).filter(time_ranges.hold(table.time)).select("request_id")
            for table in tables
        )
        return exclude_existing_keys(
            dated_requests.distinct(), accepted_ids.union(rejected_ids), ["request_id"]
        )

    def take(
        self,
        requests: DataFrame,
        users: DataFrame,
        products: DataFrame,
        batch: WriterBatch | None = None,
    ) -> None:
        """Process a batch of requests, assigning sequential order IDs in order of receipt.

        Orders, rejections and the counter are committed atomically, so a failed load consumes no IDs.
        """
        if not (load := self.loads.begin(batch)):
            return
        first_order_id = self.next_order_id()
        decisions = stage_as_parquet(
            validate_order_requests(self._undecided(requests, load), users, products),
            "decisions",
        )

        def write_orders() -> None:
            orders = create_orders(decisions, first_order_id, stored=True)
            self._orders(load).add(
                orders.withColumn("request_date", utc_date(F.col("created_at")))
            )

        *_, order_count = run_concurrently(
            self.spark,
            write_orders,
            lambda: self._refusals(load).add(
                decisions.filter(F.col("outcome") != ACCEPTED)
            ),
            decisions.filter(F.col("outcome") == ACCEPTED).count,
        )
        self.loads.finish(load, next_order_id=first_order_id + order_count)


def take_orders(
    spark: SparkSession,
    requests_path: str,
    users_path: str,
    products_path: str,
    folder: str,
) -> DataFrame:
    """Validate and price unprocessed order requests, assign order IDs, and return all orders."""
    store = OrderStore(spark, folder)
    store.take(
        read_input(spark, requests_path, "order_requests"),
        read_input(spark, users_path, "shop_users"),
        read_input(spark, products_path, "shop_products"),
    )
    return store.orders()
