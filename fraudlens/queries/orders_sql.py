"""DuckDB reference SQL for the order queries."""

_DECISIONS = """
decisions AS (
    SELECT r.*, p.price_usd,
        CASE WHEN r.user_id ISNULL OR r.product_id ISNULL THEN 'invalid_request'
             WHEN u.user_id ISNULL THEN 'unknown_user'
             WHEN p.product_id ISNULL THEN 'unknown_product'
             WHEN NOT p.in_stock THEN 'out_of_stock'
             ELSE 'accepted' END AS outcome
    FROM (SELECT DISTINCT * FROM order_requests) r
    LEFT JOIN shop_users u ON u.user_id = r.user_id
    LEFT JOIN shop_products p ON p.product_id = r.product_id
)"""

ORDER_OUTCOMES = f"""
WITH {_DECISIONS}
SELECT request_id, user_id, product_id, outcome,
    CASE outcome WHEN 'invalid_request' THEN 422 WHEN 'accepted' THEN 201 ELSE 400 END AS status_code
FROM decisions"""

ORDER_INTAKE = f"""
WITH {_DECISIONS}
SELECT row_number() OVER (ORDER BY received_at, request_id) AS order_id, request_id, user_id, product_id,
    coalesce(d.quantity, 1) AS quantity,
    round(TRY_CAST(price_usd::VARCHAR AS DECIMAL(19, 9)) * coalesce(d.quantity, 1), 2)::DOUBLE AS total_usd,
    received_at AS created_at
FROM decisions d
WHERE outcome = 'accepted'"""

LOOKUP_USERS_AND_PRODUCTS = """
SELECT 'user' AS entity, user_id AS entity_id, count(DISTINCT request_id) AS requests, user_name NOTNULL AS is_found,
    user_name AS display_name, email, NULL::DOUBLE AS price_usd, NULL::BOOLEAN AS in_stock
FROM order_requests LEFT JOIN shop_users USING (user_id)
WHERE user_id NOTNULL
GROUP BY user_id, user_name, email
UNION ALL
SELECT 'product', product_id, count(DISTINCT request_id), product_name NOTNULL, product_name, NULL, price_usd, in_stock
FROM order_requests LEFT JOIN shop_products USING (product_id)
WHERE product_id NOTNULL
GROUP BY product_id, product_name, price_usd, in_stock"""
