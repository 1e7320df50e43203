from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.features import engineer_features, feature_columns
from fraudlens.operators.scaling import Scaler
from fraudlens.plans.features import (
    build_feature_table,
    encode_merchants,
    report_fraud_rates,
    standardise_features,
)
from fraudlens.schemas import FEATURES, TABLES
from fraudlens.sources.artifacts import load_scaler
from fraudlens.sources.exchange import read_csv, read_features, write_csv
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.odd_tables import EDGE_CASE_STRINGS, timestamp_at, write_table

RAW_TRANSACTION_SCHEMA = TABLES["card_transactions"]


def make_transaction(transaction_id, category="gas", label=0):
    return transaction_id, 9.5, 3, category, 0, 1.5, 100, label, timestamp_at(0.000001)


def test_csv_round_trip_preserves_strings_and_numbers(spark, table, folder):
    texts = [text for text in EDGE_CASE_STRINGS if text]
    texts += ["\r\nfirst", "text", " ", "nul\0", "null", "\ufeffmark", "x" * 50_000]
    rows = [(text, 0.1 + 0.2, -(2**63), timestamp_at(-1e-6)) for text in texts] + [
        ("tiny", 5e-324, 2**63 - 1, None)
    ]
    schema = "text string, number double, count bigint, time timestamp"
    write_csv(table(schema, rows).repartition(len(rows)), folder)
    assert to_sorted_rows(read_csv(spark, folder, schema)) == to_sorted_rows(rows)


def test_csv_types_are_inferred_without_a_schema(spark, table, folder):
    write_csv(table(RAW_TRANSACTION_SCHEMA, [make_transaction("a")]), folder)
    inferred_df = read_csv(spark, folder)
    assert [dtype for _, dtype in inferred_df.dtypes][:4] == [
        "string",
        "double",
        "int",
        "string",
    ]
    assert_same_rows(inferred_df, [make_transaction("a")])


def test_csv_read_fails_on_type_mismatch(spark, folder):
    Path(folder, "rows.csv").write_text("amount\nmuch\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, folder, "amount double").collect()


def test_feature_job_accepts_unlabelled_input_and_overwrites_output(
    spark, table, folder
):
    write_csv(
        table(
            RAW_TRANSACTION_SCHEMA, [make_transaction("a"), make_transaction("b")]
        ).drop("is_fraud", "event_time"),
        f"{folder}/raw",
    )
    first_run_rows = to_sorted_rows(
        build_feature_table(spark, f"{folder}/raw", f"{folder}/features")
    )
    rerun_df = build_feature_table(spark, f"{folder}/raw", f"{folder}/features")
    assert rerun_df.columns == ["transaction_id", *FEATURES]
    assert to_sorted_rows(rerun_df) == first_run_rows


def test_features_support_custom_vocabulary(table):
    features_df = engineer_features(
        table(RAW_TRANSACTION_SCHEMA, [make_transaction("a", "a.`b`")]),
        categories=["a.`b`", "gas"],
    )
    assert feature_columns(features_df)[-2:] == ["merchant_a.`b`", "merchant_gas"]
    assert features_df.first()[-3:] == (1, 0, 0)


def test_merchant_columns_can_be_learned_from_the_input(spark, tmp_path):
    def learn_merchant_columns(dir_name, categories):
        raw_path = write_table(
            tmp_path / dir_name,
            "card_transactions",
            [make_transaction("a", category) for category in categories],
        )
        return build_feature_table(
            spark, raw_path, f"{tmp_path}/features", learn_merchants=True
        ).columns[11:-1]

    assert learn_merchant_columns("fine", ["toys", None, "café"]) == [
        "merchant_café",
        "merchant_toys",
    ]
    disambiguated_columns = learn_merchant_columns(
        "clashing",
        ["gas", "Gas", "GAS", "category", *(f"kind{n}" for n in range(1000))],
    )
    assert len({name.lower() for name in disambiguated_columns}) == 1004
    assert (
        "merchant_gas" in disambiguated_columns
        and "merchant_category" not in disambiguated_columns
    )


def test_learned_merchant_columns_match_category_counts(spark, small_data, folder):
    raw_path = f"{small_data}/card_transactions.parquet"
    one_hot_columns = (
        build_feature_table(spark, raw_path, f"{folder}/features", learn_merchants=True)
        .toArrow()
        .columns[11:-1]
    )
    counts_df = (
        spark.read.parquet(raw_path)
        .groupBy("merchant_category")
        .count()
        .dropna()
        .orderBy("merchant_category")
    )
    assert [sum(column.to_pylist()) for column in one_hot_columns] == [
        count for _, count in counts_df.collect()
    ]


@pytest.mark.parametrize(
    "values", [[1.0, 2.0, 1e200], [1e-200, 2e-200, 5e-200], [-1e308, 0.0, 1e308]]
)
def test_scaler_standardises_extreme_values(table, values):
    df = table("distance double", [(value,) for value in values])
    scaled_df = Scaler.fit(df, ["distance"]).transform(df)
    assert scaled_df.agg(
        F.avg("distance"), F.stddev_pop("distance")
    ).first() == pytest.approx((0, 1))


def test_parquet_boolean_flags_are_cast_to_numeric(spark, table, folder):
    table(
        "transaction_id string, merchant_gas boolean", [("a", True), ("b", False)]
    ).write.parquet(f"{folder}/flags")
    assert (
        read_features(spark, f"{folder}/flags").agg(F.sum("merchant_gas")).first()[0]
        == 1
    )


def test_reads_external_feature_csv_without_data_loss(spark, folder):
    header = "transaction_id,amount_log,card_age_days,merchant_gas,is_fraud"
    Path(folder, "one.csv").write_bytes(f"{header}\r\na,1.5,30.0,True,1\r\n".encode())
    Path(folder, "two.csv").write_text(f"{header}\nb,,7,False,0\n")
    assert_same_rows(
        read_features(spark, folder), [("a", 1.5, 30, 1, 1), ("b", None, 7, 0, 0)]
    )


def test_report_is_sorted_and_table_reflects_latest_files(spark, tmp_path):
    def build_report(dir_name, rows):
        build_feature_table(
            spark,
            write_table(tmp_path / dir_name, "card_transactions", rows),
            f"{tmp_path}/features",
        )
        return report_fraud_rates(
            spark, f"{tmp_path}/features", f"{tmp_path}/results", table="analysed"
        ).collect()

    assert build_report("old", [make_transaction("a")]) == [("gas", 1, 0, 0.0)]
    rows = [make_transaction("a", label=int(i < 23)) for i in range(160)]
    rows += [make_transaction("b", "Gas", None), make_transaction("c", "travel", 1)]
    assert build_report("new", rows) == [
        ("travel", 1, 1, 100.0),
        ("gas", 160, 23, 14.38),
        ("unknown", 1, None, None),
    ]
    assert spark.sql("SELECT count(*) FROM analysed").first()[0] == 162


def test_unseen_merchants_encode_as_zeros(spark, tmp_path):
    def encode(dir_name, categories):
        raw_path = write_table(
            tmp_path / dir_name,
            "card_transactions",
            [make_transaction(category, category) for category in categories],
        )
        return to_sorted_rows(
            encode_merchants(spark, raw_path, f"{tmp_path}/vocabulary")
        )

    assert encode("first", ["b", "a"]) == [
        ("a", "merchant_a", [1, 0]),
        ("b", "merchant_b", [0, 1]),
    ]
    assert encode("later", ["b", "new"]) == [
        ("b", "merchant_b", [0, 1]),
        ("new", None, [0, 0]),
    ]


def test_scaler_fits_on_training_rows_only(spark, table, folder):
    rows = [(float(i % 3), 0.1, True) for i in range(30)] + [(100.0, 1.1, False)]
    features_df = table(
        "amount_log double, hour_sin double, early boolean", rows
    ).repartition(4)
    scaled_df = standardise_features(
        features_df, F.col("early"), f"{folder}/scaler.json"
    )
    stddev = (2 / 3) ** 0.5
    assert_same_rows(
        scaled_df,
        [
            ((amount_log - 1) / stddev, hour_sin - 0.1, is_train)
            for amount_log, hour_sin, is_train in rows
        ],
    )
    scaler = load_scaler(spark, f"{folder}/scaler.json")
    assert (scaler.columns, scaler.means[1], scaler.scales[1]) == (
        ("amount_log", "hour_sin"),
        0.1,
        1.0,
    )
