"""Validate order requests against users and products, compute totals and assign consecutive order IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.lookups import join_dimension, lookup
from fraudlens.operators.ordered import add_row_numbers

ACCEPTED = "accepted"


def validate_order_requests(
    requests: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate requests and add the price, status code and ``outcome`` (first failed check, or accepted)."""
    is_invalid = F.col("user_id").isNull() | F.col("product_id").isNull()
    outcome = (
        F.when(is_invalid, "invalid_request")
        .when(F.col("is_user").isNull(), "unknown_user")
        .when(F.col("in_stock").isNull(), "unknown_product")
        .when(~F.col("in_stock"), "out_of_stock")
        .otherwise(ACCEPTED)
    )
    with_users = join_dimension(
        requests.distinct(),
        users.select("user_id", F.lit(True).alias("is_user")),
        "user_id",
    )
    return (
        join_dimension(
            with_users,
            products.select("product_id", "price_usd", "in_stock"),
            "product_id",
        )
        .select(*requests.columns, "price_usd", outcome.alias("outcome"))
        .withColumn(
            "status_code",
            F.when(is_invalid, 422)
            .when(F.col("outcome") == ACCEPTED, 201)
            .otherwise(400),
        )
    )


def _total_from_digits(price: Column, quantity: Column) -> Column:
    """Multiply the price's decimal digits by the quantity as integers, then reapply the exponent.

    A fixed-scale decimal type would either round high-precision prices twice or overflow on large ones.
    """
    scientific = F.concat(price.cast("string"), F.lit("E0"))
    mantissa, exponent = (
        F.split_part(scientific, F.lit("E"), F.lit(part)) for part in (1, 2)
    )
    digits = F.replace(mantissa, F.lit(".")).try_cast("decimal(18, 0)")
    power = exponent.cast("int") - F.length(F.substring_index(mantissa, ".", -1))
    exact_total = F.concat(
        (digits * quantity.cast("decimal(19, 0)")).cast("string"),
        F.lit("E"),
        power.cast("string"),
    )
    return F.coalesce(
        exact_total.try_cast("decimal(38, 2)").cast("double"),
        exact_total.try_cast("double"),
    )


def order_total(price: Column, quantity: Column) -> Column:
    """Return price times quantity, rounded half up to cents, using the price's decimal string representation.

    Returns null if the price is not finite. Whole-cent prices with small enough totals take a fast
    path, because they multiply exactly as doubles.
    """
    cents = F.rint(price * 100)
    use_fast_path = (cents / 100 == price) & (F.abs(cents * quantity) < 1e15)
    return F.when(use_fast_path, cents * quantity / 100 + 0.0).otherwise(
        _total_from_digits(price, quantity)
    )


def create_orders(
    decisions: DataFrame, first_order_id: int = 1, stored: bool = False
) -> DataFrame:
    """Create an order for each accepted request, numbered in order of receipt. Quantity defaults to 1."""
    quantity = F.coalesce("quantity", F.lit(1))
    accepted = decisions.filter(F.col("outcome") == ACCEPTED).drop(
        "outcome", "status_code"
    )
    return add_row_numbers(
        accepted, ["received_at", "request_id"], "order_id", first_order_id, stored
    ).select(
        "order_id",
        "request_id",
        "user_id",
        "product_id",
        quantity.alias("quantity"),
        order_total(F.col("price_usd"), quantity).alias("total_usd"),
        F.col("received_at").alias("created_at"),
    )


def summarise_requested_entities(
    requests: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Count requests per user and per product, and add dimension attributes where available.

    Requests are aggregated by ID before the join, so popular products do not cause skew.
    """

    def entity_key(entity_type: str) -> list[Column]:
        return [
            F.lit(entity_type).alias("entity"),
            F.col(f"{entity_type}_id").alias("entity_id"),
        ]

    request_counts = (
        requests.select("request_id", "user_id", "product_id")
        .distinct()
        .select(
            F.inline(
                F.array(F.struct(*entity_key("user")), F.struct(*entity_key("product")))
            )
        )
        .dropna()
        .groupBy("entity", "entity_id")
        .agg(F.count("*").alias("requests"))
    )
    user_details = users.select(
        *entity_key("user"), F.col("user_name").alias("display_name"), "email"
    )
    product_details = products.select(
        *entity_key("product"),
        F.col("product_name").alias("display_name"),
        "price_usd",
        "in_stock",
    )
    details = user_details.unionByName(product_details, allowMissingColumns=True)
    return lookup(request_counts, details, ["entity", "entity_id"])
