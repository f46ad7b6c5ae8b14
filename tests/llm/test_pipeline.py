from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shelfwise.llm import minhash, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, tokenizer_path

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_key",
    "fingerprint",
    "copies",
    "size",
    "kept",
    "dropped_lines",
    "doc",
    "a.b",
)
QUERIES = [
    queries.sentence_piece_round_trip,
    queries.suffix_array_dedup,
    queries.orc_token_store,
    queries.simhash_groups,
    queries.template_line_dedup,
    queries.partial_match_scores,
    queries.quality_verdicts,
    queries.balanced_source_mix,
]
EDGE_CASE_ROWS = [
    *((i, text, "en", "a", 0) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20, generate_text(1, 80), None, None, None)] * 2,
    (20, generate_text(2, 80), "en", "b", 0),
    (None, generate_text(3, 80), "en", "b", 0),
    (None, None, None, None, None),
]


def write_tables(spark, data_dir, rows, labels=()):
    docs = spark.createDataFrame(rows, CORPUS_SCHEMA).coalesce(2)
    conflicting_cols = (F.lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    docs.select("*", *conflicting_cols).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(
        list(labels), "doc_id bigint, quality int"
    ).coalesce(1)
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module", params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def awkward_tables(spark, tmp_path_factory, request):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), request.param)


def count_doc_ids(df):
    return Counter(row.doc_id for row in df.collect())


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_result_per_input_row(spark, awkward_tables, query):
    docs = queries.read_table(spark, awkward_tables)

    assert count_doc_ids(query(spark, awkward_tables)) == count_doc_ids(docs)


def test_minhash_assigns_one_cluster_per_input_row(spark, awkward_tables):
    docs = queries.read_table(spark, awkward_tables)

    assert count_doc_ids(minhash.find_near_duplicate_clusters(docs)) == count_doc_ids(
        docs
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_preserve_passthrough_columns(spark, awkward_tables, name, stage):
    docs = queries.read_table(spark, awkward_tables)

    result = stage(spark, docs, awkward_tables)
    rows = result.collect()

    added_columns = ["ids", "n_tokens", "lossless"] if name == "sentencepiece" else []
    assert result.columns == docs.columns + added_columns
    assert bool(rows) != docs.isEmpty()
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} <= {"own"}


def test_pipeline_output_reflects_every_stage(spark, tmp_path):
    bodies = [generate_text(seed, 70) for seed in range(60)]
    texts = [f"Page {i} of the site\n{body}" for i, body in enumerate(bodies)]
    # Synthetic test data: a short text, a repetitive text, and two duplicates.
    texts += ["too short", "spam and eggs " * 40, texts[5], bodies[6].replace("a", "A")]
    rows = [(i, text, "en", "abc"[i % 3], len(text)) for i, text in enumerate(texts)]

    output = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)).collect()

    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))
    for row in output:
        assert row.text == (bodies[row.doc_id] if row.doc_id else texts[0])
        assert (row.ids, row.n_chars) == (
            tokenizer.encode(row.text),
            len(row.text),
        ) and row.lossless
    assert Counter(row.source for row in output) == {"a": 10, "b": 20, "c": 30}


def test_keeps_one_intact_near_duplicate_and_one_copy_of_shared_paragraph(spark):
    body = "\n".join(generate_text(seed, 200) for seed in range(10))
    shared_paragraph = generate_text(20, 60)
    unique_texts = [generate_text(seed, 70) for seed in (21, 22, 23)]
    texts = [
        body,
        f"new {body}",
        f"{body}\nThe end",
        *(f"{text}\n{shared_paragraph}" for text in unique_texts),
    ]
    docs = documents(spark, texts)

    for stage in (corpus_pipeline.drop_boilerplate, corpus_pipeline.drop_near_copies):
        docs = stage(spark, docs, "")

    assert sorted(docs.collect()) == [
        (0, body),
        (3, texts[3]),
        (4, unique_texts[1]),
        (5, unique_texts[2]),
    ]
