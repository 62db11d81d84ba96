"""Test each stage of the corpus pipeline. All insults and keys are synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from cardvigil.llm.queries import toxicity_scores
from cardvigil.llm.tokenization import Tokenizer
from cardvigil.runtime.frames import create_local_df
from cardvigil.runtime.scratch import materialize
from tests.llm.corpus import with_conflicting_columns, generate_words, sample
from tests.support import get_data_dir

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def stage_results(spark, docs_df):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, get_data_dir("sf0.01")))
        assert docs_df.columns == input_columns or stage is corpus_pipeline.tokenize
        results[name] = docs_df.collect()
    return results


def test_each_stage_transforms_previous_stage_output(spark):
    base_text = " ".join(generate_words(1, 200))
    secret_key = "9f86d081884c7d659a2feaa0c55ad015"
    texts = {
        1: base_text + " stupid idiot moron",
        2: base_text,
        3: base_text + " indeed",
        4: f"token={secret_key} " + "so " * 30,
        5: None,
    }
    rows = [
        (doc_id, text, None, "web" if doc_id < 4 else None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    rows += [rows[1], (None, "", None, None, None)]
    results = stage_results(
        spark, with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_COLUMNS))
    )

    doc_id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert doc_id_counts["toxicity"] == Counter([2, 2, 3, 4, 5, None])
    assert (
        doc_id_counts["near_duplicates"]
        == doc_id_counts["secrets"]
        == Counter([2, 4, 5, None])
    )
    assert (
        doc_id_counts["mixing"] == doc_id_counts["tokenization"] == Counter([2, 4, 4])
    )
    redacted_text = "token=[SECRET] " + "so " * 30
    assert {(row.text, row.n_chars) for row in results["mixing"]} == {
        (base_text, len(base_text)),
        (redacted_text, len(redacted_text)),
    }
    assert all(
        row.round_trip and row.size == row.position == "mine"
        for row in results["tokenization"]
    )


def test_all_stages_handle_empty_corpus(spark):
    assert not any(
        stage_results(spark, create_local_df(spark, [], DOCUMENT_COLUMNS)).values()
    )


def test_cli_checkpoints_every_stage_and_matches_direct_run(spark, tmp_path):
    corpus_pipeline.main(
        ["--tables", get_data_dir("sf0.001"), "--output", str(tmp_path)]
    )
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == len(corpus_pipeline.STAGES)
    result_dfs = spark.read.parquet(f"{tmp_path}/5-tokenization"), corpus_pipeline.run(
        spark, get_data_dir("sf0.001")
    )
    cli_rows, direct_rows = (df.orderBy("step").collect() for df in result_dfs)
    assert cli_rows == direct_rows != []


def test_sample_corpus_is_deduplicated_filtered_and_redacted(spark):
    rows = (
        Tokenizer.load()
        .decode(corpus_pipeline.run(spark, get_data_dir("sf0.01")))
        .collect()
    )
    texts = {row.doc_id: row.text for row in rows}
    assert len(texts) == len(set(texts.values())) == pytest.approx(650, abs=150)
    rejected_ids = {
        row.doc_id
        for row in toxicity_scores(spark, get_data_dir("sf0.01"))
        .filter("predicted = 1")
        .collect()
    }
    toxic_ids = {label["doc_id"] for label in sample("labels") if label["toxic"]}
    assert rejected_ids.isdisjoint(texts) and len(
        toxic_ids & rejected_ids
    ) >= 0.9 * len(toxic_ids)
    assert any("[SECRET]" in text for text in texts.values())
