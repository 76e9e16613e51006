"""Test the corpus pipeline on synthetic data and every query on the sample corpus."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lakemart.llm import queries
from lakemart.llm.corpus import DOCUMENTS
from lakemart.llm.tokens import resolve_tokenizer_path
from lakemart.runtime import materialize_parquet
from lakemart.statements import build_statement
from tests.llm.texts import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    run_selected_queries,
    write_parquet,
)

PER_DOCUMENT_QUERIES = """packed_pieces simhash_groups repeated_passages bpe_round_trip line_token_counts secret_spans
    predicted_languages quality_verdicts""".split()


@pytest.fixture(scope="module")
def results(request, spark, sample_dir):
    yield from run_selected_queries(request, vars(queries), spark, sample_dir)


def test_each_stage_removes_only_its_targeted_content(spark):
    # The key is a dummy value, not a real credential.
    passage = generate_prose(500, 60)
    fake_key = "q7Zr0Xw2LpK9vTb4NcY8sJd1"
    clean_texts = [
        (generate_prose(seed, 120, language), language)
        for seed in range(15)
        for language in LANGUAGES
    ]
    dirty_texts = [
        None,
        "12345",
        clean_texts[0][0].upper(),
        f"{generate_prose(501, 200)} {passage}",
        f"{passage} {generate_prose(502, 200)}",
    ]
    dirty_texts += [passage, f"{generate_prose(503, 100)} {fake_key}"]
    texts = [*clean_texts, *((text, None) for text in dirty_texts)]
    rows = [
        (doc_id, text, lang, None, len(text or ""))
        for doc_id, (text, lang) in enumerate(texts)
    ]
    expected_changes = [
        {45: None, 46: None},
        {47: None},
        {49: f" {generate_prose(502, 200)}", 50: None},
    ]
    expected_changes += [{51: f"{generate_prose(503, 100)} [SECRET]"}]

    docs_df, expected = with_conflicting_columns(
        create_df(spark, DOCUMENTS.ddl, rows), "score", "secrets"
    ), dict(row[:2] for row in rows)
    for (name, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        input_dtypes, docs_df = docs_df.dtypes, materialize_parquet(
            stage(spark, docs_df, "unused"), name
        )
        expected = {
            doc_id: text
            for doc_id, text in (expected | stage_changes).items()
            if text is not None
        }
        assert {
            row["doc_id"]: row["text"] for row in collect_sorted_by_id(docs_df)
        } == expected, name
        assert (
            docs_df.dtypes == input_dtypes
            and preserves_conflicting_columns(docs_df)
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, "unused").collect()
    } == set(expected)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_cases_duplicates_and_conflicting_columns(spark, stage):
    long_text = generate_prose(600, 30_000)
    rows = [
        (seed, generate_prose(seed, 120, language), language, "web", None)
        for seed, language in enumerate([*LANGUAGES] * 10)
    ]
    rows += [
        (100 + index, text, None, None, None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    rows += [
        (200, long_text, None, None, None),
        (None, generate_prose(601, 80), None, None, None),
        (None,) * 5,
    ]
    conflicting_columns = [
        "rejected",
        "fingerprint",
        "removed_words",
        "stretches",
        "secrets",
        "length",
        "offset",
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS.ddl, rows), *conflicting_columns
    )

    result_df = materialize_parquet(stage(spark, docs_df, "unused"), "odd")
    assert {row.doc_id for row in result_df.collect()} >= {*range(30), 200, None}
    if stage is not corpus_pipeline.pack_sequences:
        assert result_df.dtypes == docs_df.dtypes and preserves_conflicting_columns(
            result_df
        )
        assert_same_rows(
            result_df.filter("doc_id = 200").select("text", *conflicting_columns),
            [(long_text, *conflicting_columns)],
        )


def test_exported_sequences_contain_tokens_of_cleaned_documents(spark, tmp_path):
    texts = [
        (generate_prose(seed, 60 * seed + 20, language), language)
        for seed, language in enumerate([*LANGUAGES] * 8)
    ]
    rows = [
        (doc_id, text, lang, None, len(text))
        for doc_id, (text, lang) in enumerate([*texts, texts[0]])
    ]
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS, rows)
    corpus_pipeline.export(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(pq.read_table(tmp_path / "out" / "documents.parquet"), rows[:-1])

    chunks = {}
    for sequence in pq.read_table(tmp_path / "out" / "sequences.parquet").to_pylist():
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(token_ids) == sequence["length"] <= 2048
        for chunk in sequence["pieces"]:
            chunks[chunk["doc_id"], chunk["piece"]] = token_ids[
                chunk["offset"] : chunk["offset"] + chunk["length"]
            ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = [
        token
        for text, _ in texts
        for token in (*tokenizer.encode(text, add_special_tokens=False).ids, 0)
    ]
    assert [
        token for chunk_key in sorted(chunks) for token in chunks[chunk_key]
    ] == expected


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)] * 2])
def test_empty_or_all_null_corpus_produces_no_sequences(spark, tmp_path, rows):
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("name", PER_DOCUMENT_QUERIES)
def test_query_output_covers_every_document(results, sample_dir, name):
    doc_ids = pq.read_table(Path(sample_dir, "documents.parquet"))["doc_id"]
    assert set(results[name].result()["doc_id"].to_pylist()) == set(doc_ids.to_pylist())


@pytest.mark.parametrize("name", ["url_verdicts"])
def test_every_page_gets_one_verdict(results, sample_dir, name):
    verdicts = results[name].result()
    assert_same_rows(
        verdicts.select(["page_id"]),
        pq.read_table(Path(sample_dir, "pages.parquet"), columns=["page_id"]),
    )
    assert set(verdicts["verdict"].to_pylist()) <= {"allow", "block"}


@pytest.mark.parametrize("name", ["predicted_languages"])
def test_held_out_language_accuracy_meets_threshold(results, sample_dir, name):
    labels = pq.read_table(
        Path(sample_dir, "documents.parquet"), columns=["doc_id", "lang"]
    )
    held_out_rows = [
        row
        for row in results[name].result().join(labels, "doc_id").to_pylist()
        if row["held_out"]
    ]
    assert (
        sum(row["lang"] == row["lang_pred"] for row in held_out_rows)
        >= 0.97 * len(held_out_rows)
        > 0
    )


@pytest.mark.parametrize("name", ["nearest_vectors"])
def test_vector_search_matches_reference_sql(results, sample_dir, name):
    connection = duckdb.connect()
    connection.register(
        "embeddings", pq.read_table(Path(sample_dir, "embeddings.parquet"))
    )
    assert_same_rows(
        results[name].result(), connection.sql(build_statement(name)).to_arrow_table()
    )
