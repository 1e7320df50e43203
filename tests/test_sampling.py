import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlens.operators import sampling
from fraudlens.operators.synthetic import synthetic_transactions
from fraudlens.plans.features import generate_transactions
from fraudlens.queries import scoring, transactions
from fraudlens.queries.transactions_sql import BUILD_FEATURES, IS_COMPLETE
from fraudlens.sources import files
from fraudlens.sources.tables import read_table
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql


def test_shuffle_assigns_consecutive_positions_independent_of_partitioning(
    spark, odd_data, many_tasks
):
    raw_df = read_table(spark, odd_data, "card_transactions").drop("event_time")
    shuffled_rows = to_sorted_rows(transactions.shuffle_transactions(spark, odd_data))
    assert [row[0] for row in shuffled_rows] == list(range(1, len(shuffled_rows) + 1))
    assert_same_rows([row[1:] for row in shuffled_rows], raw_df)
    assert_same_rows(sampling.shuffle_rows(raw_df.repartition(7)), shuffled_rows)
    assert [
        row[1] for row in to_sorted_rows(sampling.shuffle_rows(raw_df, seed=1))
    ] != [row[1] for row in shuffled_rows]


def test_duplicate_rows_are_shuffled_and_split_independently(table, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 64)
    df = table(
        "id int, is_fraud int",
        [(0, 0)] * 1000 + [(row_id, 0) for row_id in range(1, 2001)],
    )
    shuffled_pdf = sampling.shuffle_rows(df).toPandas()
    duplicate_positions = shuffled_pdf[shuffled_pdf.id == 0].shuffle_position
    assert len(duplicate_positions) == 1000
    assert duplicate_positions.std() == pytest.approx(3000 / math.sqrt(12), rel=0.1)
    assert abs(shuffled_pdf.id.corr(shuffled_pdf.shuffle_position)) < 0.1
    assert (
        150
        < sampling.stratified_split(df)
        .where("id = 0 AND split_name = 'validation'")
        .count()
        < 250
    )


@settings(database=None)
@given(st.integers(1, 10**13), st.integers(1, 10**13))
def test_class_quotas_sum_to_holdout_size_and_are_proportional(
    legitimate_count, fraud_count
):
    quotas = sampling.class_quotas(
        {0: legitimate_count, 1: fraud_count}, Fraction(1, 5)
    )
    holdout_size = -(-(legitimate_count + fraud_count) // 5)
    assert sum(quotas.values()) == holdout_size
    assert abs(
        quotas[1] - Fraction(holdout_size * fraud_count, legitimate_count + fraud_count)
    ) <= Fraction(1, 2)


def test_class_quotas_break_ties_toward_legitimate_class():
    assert sampling.class_quotas({1: 2, 0: 2}, Fraction(1, 5)) == {0: 1, 1: 0}


def test_split_holds_out_an_exact_fifth_of_each_class(spark, odd_data):
    split_rows = to_sorted_rows(transactions.stratified_split(spark, odd_data))
    examples_sql = f"SELECT transaction_id, is_fraud FROM ({BUILD_FEATURES}) WHERE {IS_COMPLETE} AND is_fraud IN (0, 1)"
    assert_same_rows([row[:2] for row in split_rows], run_sql(examples_sql, odd_data))
    validation_counts = Counter(
        label for _, label, split_name in split_rows if split_name == "validation"
    )
    assert validation_counts == sampling.class_quotas(
        Counter(label for _, label, _ in split_rows), Fraction(1, 5)
    )


def test_split_is_independent_of_partitioning(table, many_tasks):
    rows = [(index % 300, index % 7 // 6) for index in range(500)]
    split_df = sampling.stratified_split(table("id int, is_fraud int", rows))
    repartitioned_split_df = sampling.stratified_split(
        table("id int, is_fraud int", rows[::-1]).repartition(5)
    )
    assert_same_rows(split_df, repartitioned_split_df)
    assert (
        sampling.stratified_split(table("id int, is_fraud int", [(1, None)])).count()
        == 0
    )


def test_variant_assignment_follows_weights_and_is_deterministic(spark):
    def collect_assignments(count, **weights):
        return dict(
            sampling.assign_variant(
                spark.range(count).toDF("request_id"), weights
            ).collect()
        )

    assignments = collect_assignments(10_000, stable=80, canary=20)
    assert abs(Counter(assignments.values())["canary"] - 2000) < 5 * math.sqrt(
        10_000 * 0.2 * 0.8
    )
    assert collect_assignments(100, stable=80, canary=20).items() <= assignments.items()
    assert set(collect_assignments(1000, stable=0, canary=5).values()) == {"canary"}
    assert set(collect_assignments(1000, stable=5, canary=0).values()) == {"stable"}
    with pytest.raises(ValueError, match="Weights"):
        collect_assignments(1, stable=0, canary=0)


def test_each_request_is_assigned_once(spark, odd_data):
    assert [
        request_id
        for request_id, _ in to_sorted_rows(scoring.assign_variant(spark, odd_data))
    ] == list(range(400))


def test_synthetic_transactions_match_expected_distributions(spark, folder):
    pdf = generate_transactions(spark, 60_000, f"{folder}/raw").toPandas()
    legitimate_pdf = pdf[pdf.is_fraud == 0]
    fraud_pdf = pdf[pdf.is_fraud == 1]
    expected_means = [
        (pdf.is_fraud, 0.02),
        (pdf.card_age_days, 1825),
        (pdf.merchant_category == "grocery", 0.30),
        (pdf.merchant_category == "online", 0.15),
        (np.log(legitimate_pdf.amount), 3.5),
        ((np.log(legitimate_pdf.amount) - 3.5) ** 2, 1.0),
        (np.log(fraud_pdf.amount), 5.5),
        ((np.log(fraud_pdf.amount) - 5.5) ** 2, 1.44),
        (legitimate_pdf.hour_of_day, 11.5),
        (fraud_pdf.hour_of_day < 6, 18 / 39),
        (fraud_pdf.hour_of_day > 21, 5 / 39),
        (legitimate_pdf.txn_count_last_hour, 0.3),
        (fraud_pdf.txn_count_last_hour, 4),
        (legitimate_pdf.distance_from_home_km, 15),
        (fraud_pdf.distance_from_home_km, 400),
    ]
    for values, mean in expected_means:
        assert abs(values.mean() - mean) < 5 * values.astype(float).sem()
    assert sorted(pdf.transaction_id) == [f"txn_{index:08}" for index in range(60_000)]
    assert not pdf.transaction_id[:100].is_monotonic_increasing
    assert (pdf.card_age_days.min(), pdf.card_age_days.max()) == (1, 3649)
    assert pdf.notna().all(axis=None)
    summary = files.read_json(spark, f"{folder}/raw/_summary.json")
    assert summary == {"rows": 60_000, "fraud_rate": pytest.approx(pdf.is_fraud.mean())}


def test_synthetic_rows_depend_only_on_seed_and_index(spark, small_data):
    generated_rows = to_sorted_rows(
        transactions.generate_transactions(spark, small_data)
    )
    assert (
        len(generated_rows)
        == read_table(spark, small_data, "card_transactions").count()
    )
    assert to_sorted_rows(synthetic_transactions(spark, 50)) == generated_rows[:50]
    assert (
        to_sorted_rows(synthetic_transactions(spark, 50, seed=1)) != generated_rows[:50]
    )
