"""Column names and types shared by the whole library."""

LABEL = "is_fraud"

# One-hot encoded merchant categories, in column order.
MERCHANT_CATEGORIES = (
    "electronics",
    "gas",
    "grocery",
    "online",
    "restaurant",
    "travel",
)
MERCHANT_PREFIX = "merchant_"
MERCHANT_FEATURES = tuple(
    MERCHANT_PREFIX + category for category in MERCHANT_CATEGORIES
)

# Model input features and their types, in column order.
FEATURE_TYPES = {
    "amount_log": "double",
    "hour_sin": "double",
    "hour_cos": "double",
    "is_night": "int",
    "txn_count_last_hour": "bigint",
    "high_velocity": "int",
    "distance_from_home_km": "double",
    "far_from_home": "int",
    "card_age_days": "bigint",
    "new_card": "int",
    **dict.fromkeys(MERCHANT_FEATURES, "int"),
}
FEATURES = tuple(FEATURE_TYPES)

# Non-binary features, which are saved in the feature store and monitored for drift.
NUMERIC_FEATURES = (
    "amount_log",
    "hour_sin",
    "hour_cos",
    "txn_count_last_hour",
    "distance_from_home_km",
    "card_age_days",
)
CLOCK_FEATURES = ("hour_sin", "hour_cos")

# Label columns that identify a time series, compared with null-safe equality.
SERIES_LABELS = (
    "metric",
    "job",
    "kube_namespace",
    "pod",
    "route",
    "http_method",
    "status_class",
    "le",
    "dimension",
)

TABLES = {
    "card_transactions": """
        transaction_id string, amount double, hour_of_day bigint, merchant_category string,
        txn_count_last_hour bigint, distance_from_home_km double, card_age_days bigint, is_fraud bigint,
        event_time timestamp""",
    "score_requests": "request_id bigint, received_at timestamp, route string, model_variant string, body string",
    "prediction_log": f"""
        prediction_id string, logged_at string, expires_at bigint, fraud_probability string,
        {", ".join(f"{name} string" for name in FEATURES)}""",
    "training_runs": """
        run_id string, experiment string, start_time timestamp, artifact_path string,
        run_params map<string, string>, run_metrics map<string, double>""",
    "model_registry": """
        package_id bigint, model_group string, model_version bigint, created_at timestamp, approval_status string,
        artifact_path string, model_type string, run_id string, roc_auc string, f1 string, model_variant string,
        traffic_weight bigint, feature_columns array<string>, means array<double>, scales array<double>,
        coefficients array<double>, intercept double""",
    "metric_samples": f"""
        {", ".join(f"{name} string" for name in SERIES_LABELS)}, ts timestamp, sample_value double""",
    "http_requests": """
        request_id bigint, ts timestamp, job string, kube_namespace string, pod string, route string,
        http_method string, status_code int, duration_s double""",
    "container_logs": """
        entry_id bigint, shipped_at timestamp, job string, kube_namespace string, pod string, raw_line string""",
    "shop_users": "user_id bigint, user_name string, email string",
    "shop_products": "product_id bigint, product_name string, price_usd double, in_stock boolean",
    "order_requests": "request_id bigint, received_at timestamp, user_id bigint, product_id bigint, quantity bigint",
    "task_requests": """
        request_id bigint, received_at timestamp, list_id bigint, http_method string, task_no bigint, body string""",
    "registry_actions": """
        action_id bigint, acted_at timestamp, site_id bigint, model_group string, model_version bigint,
        action_type string""",
}
