import math
from collections import Counter
from itertools import accumulate
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from fraudlens.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.comparison import assert_same_rows
from tests.llm.texts import assert_columns_preserved, with_conflicting_columns


@pytest.fixture
def corpus(spark):
    source = F.when(F.col("id") < 9000, "web").when(F.col("id") < 9990, "books")
    return (
        spark.range(10_000)
        .select("id", F.lit("nine char"), source)
        .toDF("doc_id", "text", "source")
    )


def test_quantiles_match_reference_poisson_cdf(table):
    def reference_quantile(mean, level):
        pmf = (
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in range(10_000)
        )
        return next(count for count, cdf in enumerate(accumulate(pmf)) if cdf >= level)

    cases = [
        (mean, level)
        for mean in (0.01, 1.0, 7.5, 240.0, 2000.0)
        for level in (1e-9, 0.2, 0.5, 0.9, 0.999999)
    ]
    df = table("mean double, level double", [*cases, (0.0, 0.999)])
    quantiles_df = df.withColumn(
        "count", poisson_quantile(F.col("mean"), F.col("level"))
    )
    assert_same_rows(
        quantiles_df,
        [*((*case, reference_quantile(*case)) for case in cases), (0.0, 0.999, 0)],
    )


def test_quantiles_match_normal_approximation_for_large_mean(table):
    levels = (0.001, 0.5, 0.975)
    quantiles = (
        table("level double", zip(levels))
        .select(poisson_quantile(F.lit(4e9), F.col("level")))
        .collect()
    )
    expected = map(NormalDist(4e9, math.sqrt(4e9)).inv_cdf, levels)
    assert [row[0] for row in quantiles] == pytest.approx(list(expected), rel=0, abs=3)


def test_source_shares_match_weights_with_heavy_upsampling(corpus):
    rows = mix_sources(
        corpus, {"web": 2, "books": 5, None: 3, "absent": 9}, epochs=2
    ).collect()
    shares = {
        source: count / 20_000
        for source, count in Counter(row.source for row in rows).items()
    }
    assert shares == pytest.approx({"web": 0.2, "books": 0.5, None: 0.3}, abs=0.02)
    copy_counts = {row.doc_id: row.copies for row in rows}
    expected = [
        (doc_id, copy_index)
        for doc_id in sorted(copy_counts)
        for copy_index in range(copy_counts[doc_id])
    ]
    assert sorted((row.doc_id, row.copy) for row in rows) == expected


def test_smoothing_upweights_small_sources(corpus):
    rates = {row.source: row for row in compute_sampling_rates(corpus).collect()}
    assert rates["web"].target_share / rates[None].target_share == pytest.approx(30)
    assert sum(row.rate * row.size for row in rates.values()) == pytest.approx(100_000)


def test_order_is_random_and_independent_of_partitioning(corpus):
    def collect_mixed_ids(df, seed=0):
        return [row.doc_id for row in mix_sources(df, {"web": 1}, seed=seed).collect()]

    ids = collect_mixed_ids(corpus)
    assert (
        ids
        == collect_mixed_ids(corpus.repartition(7))
        != collect_mixed_ids(corpus, seed=1)
    )
    assert max(ids) < 9000
    assert sum(ids[:1000]) / 1000 == pytest.approx(4500, abs=300)


def test_duplicate_rows_are_sampled_and_shuffled_independently(spark, many_tasks):
    is_duplicate = F.col("id") % 3 == 0
    columns = (
        F.when(~is_duplicate, F.col("id")),
        F.lit("nine char"),
        F.when(is_duplicate, "copies").otherwise("web"),
    )
    docs_df = spark.range(12_000).select(*columns).toDF("doc_id", "text", "source")

    def collect_mixed_rows(df):
        return (
            mix_sources(df, {"web": 1, "copies": 1})
            .withColumn("task", F.spark_partition_id())
            .collect()
        )

    rows = collect_mixed_rows(docs_df)
    assert Counter(row.source for row in rows) == pytest.approx(
        {"web": 6000, "copies": 6000}, rel=0.05
    )
    assert Counter(row.source for row in rows[:1000]) == pytest.approx(
        {"web": 500, "copies": 500}, rel=0.15
    )
    assert max(Counter(row.task for row in rows).values()) < 0.3 * len(rows)
    assert collect_mixed_rows(docs_df.repartition(7)) == rows


def test_handles_edge_cases_and_conflicting_columns(documents):
    docs_df = documents(
        [(None, None), (1, ""), (2, "long " * 200_000), (3, "twice"), (3, "twice")],
        source=None,
    )
    mixed_df = mix_sources(
        with_conflicting_columns(docs_df, "rate", "identity", "COPY"), epochs=20
    )
    counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    copy_counts = [
        row.copies
        for row in mixed_df.filter("doc_id = 3 AND copy = 0").select("copies").collect()
    ]
    assert (
        counts.keys() == {None, 1, 2, 3}
        and len(copy_counts) == 2
        and counts[3] == sum(copy_counts)
    )
    assert dict(mixed_df.dtypes)["copy"] == "bigint"
    assert_columns_preserved(mixed_df.drop("text"), "rate", "identity")
    assert mix_sources(documents([])).count() == 0


@pytest.mark.parametrize("weights", [{}, {"web": 0}, {"web": -1}, {"web": math.nan}])
def test_rejects_invalid_weights(corpus, weights):
    with pytest.raises(ValueError):
        mix_sources(corpus, weights)
