"""End-to-end pipeline tests on a synthetic corpus with injected junk, duplicates and repeated passages."""

from random import Random

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from gradeworks.llm.__main__ import main
from gradeworks.llm.queries import get_word_vocabulary_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_corpus,
    make_edge_case_rows,
    prose,
)
from tests.support.frames import arrow_table, assert_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, score string"


def write_tables(data_dir, texts, labels):
    rows = [
        (doc_id, text, None, "web", len(text or ""), "extra", "extra")
        for doc_id, text in texts.items()
    ]
    pq.write_table(arrow_table(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet")
    pq.write_table(
        arrow_table(labels, "doc_id bigint, quality int"), data_dir / "labels.parquet"
    )


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    random = Random(5)
    corpus = make_labelled_corpus(300, seed=0)
    original = prose(random, 200)
    prefix = prose(random, 150) + "?"
    injected_docs = {
        1000: original,
        1001: original,
        1002: f"New start {original}",
        1003: prefix + original[:500],
    }
    texts = (
        {doc_id: text for doc_id, text, _ in corpus}
        | injected_docs
        | dict(enumerate(EDGE_CASE_TEXTS, 2000))
    )
    write_tables(tmp_path, texts, [(doc_id, label) for doc_id, _, label in corpus])

    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    stages = [
        pq.read_table(tmp_path / "stages" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_schema = arrow_table([], DOCUMENTS_SCHEMA).schema
    assert all(
        (stage.schema.names, stage.schema.types)
        == (input_schema.names, input_schema.types)
        for stage in stages
    )
    stage_texts = [
        {row["doc_id"]: row["text"] for row in stage.to_pylist()} for stage in stages
    ]
    clean_docs = {doc_id: text for doc_id, text, label in corpus if label}
    assert stage_texts[0] == stage_texts[1] == clean_docs | injected_docs
    assert stage_texts[2] == clean_docs | {1000: original, 1003: injected_docs[1003]}
    assert stage_texts[3] == clean_docs | {1000: original, 1003: prefix}
    assert all(
        row["n_chars"] == len(row["text"]) and row["kept"] == "extra"
        for row in stages[3].to_pylist()
    )
    tokenizer = Tokenizer.from_file(get_word_vocabulary_path())
    lengths = [
        (doc_id, len(tokenizer.encode(text, add_special_tokens=False)) + 1)
        for doc_id, text in stage_texts[3].items()
    ]
    assert_rows(pieces.groupBy("doc_id").sum("length"), lengths)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    write_tables(tmp_path, {}, [])
    docs = documents(spark, make_edge_case_rows(), "n_chars")
    results = [
        stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES[:-1]
    ]
    assert all(result.columns == docs.columns for result in results)
    assert [len(result.collect()) for result in results] == [5, 11, 14, 15]


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(tmp_path, {}, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_runs_query(spark, tmp_path):
    write_tables(tmp_path, {1: "too short"}, [])
    main(["quality_rules", "--data", str(tmp_path), "--output", str(tmp_path / "out")])
    assert pq.read_table(tmp_path / "out", columns=["n_words", "kept"]).to_pylist() == [
        {"n_words": 2, "kept": False}
    ]
