from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from fraudlens.operators.orders import (
    create_orders,
    validate_order_requests,
    order_total,
)
from fraudlens.plans.orders import OrderStore, take_orders
from fraudlens.queries.orders import SHOP_TABLES
from fraudlens.queries.orders_sql import ORDER_INTAKE, ORDER_OUTCOMES
from fraudlens.schemas import TABLES
from fraudlens.sources.tables import table_path
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.odd_tables import timestamp_at


def test_reports_first_validation_error_and_rejections_consume_no_order_id(table):
    # Synthetic shop data for this test.
    users_df = table(TABLES["shop_users"], [(1, "Someone", "someone@example.com")])
    product_rows = [
        (1, "Lamp", 89.99, True),
        (2, "Desk", 349.0, True),
        (3, "Mat", 24.5, False),
    ]
    products_df = table(TABLES["shop_products"], product_rows)
    payloads = [(1, 2, None), (9, 3, 1), (1, 9, 1), (1, 3, 1), (None, 9, 1), (1, 1, 2)]
    requests_df = table(
        TABLES["order_requests"],
        [
            (request_id, timestamp_at(0), *payload)
            for request_id, payload in enumerate(payloads)
        ],
    )
    outcomes_df = validate_order_requests(requests_df, users_df, products_df)
    assert [
        row[1:]
        for row in to_sorted_rows(
            outcomes_df.select("request_id", "outcome", "status_code")
        )
    ] == [
        ("accepted", 201),
        ("unknown_user", 400),
        ("unknown_product", 400),
        ("out_of_stock", 400),
        ("invalid_request", 422),
        ("accepted", 201),
    ]
    assert to_sorted_rows(create_orders(outcomes_df)) == [
        (1, 0, 1, 2, 1, 349.0, timestamp_at(0)),
        (2, 5, 1, 1, 2, 179.98, timestamp_at(0)),
    ]


def test_totals_are_exact_for_any_price_and_quantity(table):
    prices = [
        2.675,
        1.005,
        -0.125,
        0.004999999999999999,
        0.1 + 0.2,
        1e-7,
        5e-324,
        0.0,
        123456789.125,
        1e22,
        1e300,
    ]
    rows = [
        (price, quantity)
        for price in prices
        for quantity in (1, -1, 0, 3, 50_000, 2**63 - 1)
    ]
    totals_df = table("price double, quantity bigint", rows).select(
        order_total(F.col("price"), F.col("quantity"))
    )
    with localcontext(prec=400, rounding=ROUND_HALF_UP):
        expected = [
            float((Decimal(repr(price)) * quantity).quantize(Decimal("0.01")))
            for price, quantity in rows
        ]
    assert [total for (total,) in totals_df.collect()] == expected


def test_order_intake_is_idempotent(spark, odd_data, folder):
    input_paths = [table_path(odd_data, name) for name in SHOP_TABLES]
    take_orders(spark, *input_paths, folder)
    expected = run_sql(ORDER_INTAKE, odd_data)
    assert_same_rows(take_orders(spark, *input_paths, folder), expected)
    store = OrderStore(spark, folder)
    assert store.next_order_id() == len(expected) + 1
    rejections_sql = f"SELECT request_id, outcome FROM ({ORDER_OUTCOMES}) WHERE outcome <> 'accepted'"
    assert_same_rows(
        store.refusals().select("request_id", "outcome"),
        run_sql(rejections_sql, odd_data),
    )
