"""End-to-end tests of the built-in queries and the pipeline against SQL and pure-Python references."""

import hashlib
import html
import re
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fraudlens.llm import queries, queries_sql
from fraudlens.session import stage_as_parquet
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.llm.test_bpe import build_reference_encoder
from tests.llm.test_line_dedup import brute_force_line_dedup as plain_line_dedup
from tests.llm.test_near_dedup import brute_force_near_dedup as plain_groups
from tests.llm.test_pii import reference_base_spans
from tests.llm.texts import make_text, with_conflicting_columns
from tests.test_lost_work import losing_work


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(small_data):
    rows = (
        pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] for row in rows}


def test_document_shards(spark, small_data, texts):
    rows = queries.document_shards(spark, small_data).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in rows
    )


def test_slots_for_duplicate_ids_are_independent_of_input_order(
    spark, documents, folder
):
    records = [
        (doc_id, make_text(seed, 3)) for doc_id in (None, 1) for seed in range(20)
    ]
    for name, ordered_records in (("forward", records), ("backward", records[::-1])):
        documents(ordered_records).coalesce(1).write.parquet(
            f"{folder}/{name}/documents.parquet"
        )
    assert_same_rows(
        *(
            queries.document_shards(spark, f"{folder}/{name}")
            for name in ("forward", "backward")
        )
    )


def test_nearest_vectors(spark, small_data):
    neighbors_df = queries.nearest_vectors(spark, small_data)
    assert_same_rows(
        neighbors_df.toArrow(), run_sql(queries_sql.NEAREST_VECTORS, small_data)
    )


def test_token_digests(spark, small_data, texts):
    token_ids = dict(
        zip(
            texts,
            build_reference_encoder(
                queries.load_multilingual_ranks()
            ).encode_ordinary_batch(list(texts.values())),
        )
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in token_ids.items()
    ]
    assert_same_rows(queries.token_digests(spark, small_data), expected)


def test_near_duplicate_groups(spark, small_data, texts):
    assert_same_rows(
        queries.near_duplicate_groups(spark, small_data), plain_groups(texts, 85)
    )


def test_deduplicated_lines(spark, small_data, texts):
    expected = [
        (doc_id, text)
        for doc_id, (_, text, _) in zip(texts, plain_line_dedup(texts.values(), 3, 50))
    ]
    assert_same_rows(
        queries.deduplicated_lines(spark, small_data).select("doc_id", "text"), expected
    )


def test_pii_spans(spark, small_data, texts):
    rows = queries.pii_spans(spark, small_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = [
            ":".join(map(str, span)) for span in reference_base_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(base_spans)) and set(
            base_spans
        ) <= set(row.spans.split(","))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)


def test_quality_results(spark, small_data):
    counts_df = queries.quality_results(spark, small_data).drop("kept", "broken_rules")
    assert_same_rows(counts_df.toArrow(), run_sql(queries_sql.TEXT_COUNTS, small_data))


def test_page_texts(spark, medium_data):
    def extract_article(page_html):
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert_same_rows(queries.page_texts(spark, medium_data), expected)


@pytest.mark.parametrize(
    "query",
    [queries.source_mix, queries.document_shards, queries.near_duplicate_groups],
)
def test_results_are_unchanged_under_fault_injection(
    spark, small_data, many_tasks, query
):
    baseline = to_sorted_rows(query(spark, small_data))
    with losing_work(spark):
        assert_same_rows(query(spark, small_data), baseline)


def test_native_query_plans_contain_no_python_udfs(spark, small_data, capsys):
    for query in (
        queries.formatted_chats,
        queries.deduplicated_lines,
        queries.source_mix,
        queries.document_shards,
    ):
        query(spark, small_data).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
    queries.quality_results(spark, small_data).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_each_pipeline_stage_produces_expected_output(spark, documents):
    passage = make_text("passage")
    duplicate_text = make_text("twice")
    records = [
        (1, f"{make_text(1, 900)}\n{passage}"),
        (2, f"{make_text(2)}\n{passage}"),
        (3, make_text(1, 899)),
        (4, passage),
    ]
    records += [
        (5, "spam " * 90),
        (6, None),
        (7, ""),
        (8, duplicate_text),
        (8, duplicate_text),
        (None, make_text("nameless", 50_000)),
    ]
    input_df = with_conflicting_columns(
        documents(records, source=None), "kept", "copy", "removed_lines", "token_ids"
    )
    df, outputs = input_df, []
    for name, stage in corpus_pipeline.STAGES:
        df = stage_as_parquet(stage(spark, df, ""), name)
        outputs.append(df.collect())
    ids_by_stage = [sorted(row.doc_id or 0 for row in rows) for rows in outputs]
    assert ids_by_stage[:3] == [[0, 1, 2, 3, 4, 8, 8], [0, 1, 2, 3, 8, 8], [0, 1, 2, 8]]
    assert [row.text for row in outputs[2] if row.doc_id == 2] == [make_text(2)]
    assert all(row in outputs[2] for row in outputs[3])
    assert all(
        list(rows[0].asDict()) == input_df.columns and rows[0]["copy"] == "mine"
        for rows in outputs[:4]
    )
    assert sorted(row.decoded_sha256 for row in outputs[4]) == sorted(
        sha256(row.text) for row in outputs[3]
    )


def test_pipeline_handles_empty_table(spark, documents, folder):
    documents([]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
