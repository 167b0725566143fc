"""Per-stage and end-to-end tests for the corpus pipeline. All texts are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from marketlake.operators.lineage import materialize
from tests.llm.corpora import (
    make_documents,
    conflicting_columns_preserved,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(1)
    footer = random_text(rng, 15)
    long_text = random_text(rng, 900)
    rows = [
        (n, f"{random_text(rng, 80, lang)}\n{footer}", lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    rows += [
        (100, long_text, "aa", "s0"),
        (101, f"{long_text} kalo", "aa", "s1"),
        (102, rows[0][1], None, None),
        (103, "1 2 3"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows + edge_case_rows(rng)),
        "score",
        "fingerprint",
        "lines_removed",
    )
    ids = [{row.doc_id for row in docs.collect()}]
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        output_rows = docs.collect()
        ids.append({row.doc_id for row in output_rows})
        assert docs.columns == columns and conflicting_columns_preserved(output_rows)
        assert all(row.n_chars == len(row.text) for row in output_rows)
        if name == "line_dedup":
            assert [row.doc_id for row in output_rows if footer in row.text] == [0]
    assert {103, 9001, 9002, 9003} <= ids[0] - ids[1] <= {103, 9001, 9002, 9003, 9004}
    assert (ids[1] - ids[2], ids[2] - ids[3]) == ({102, None}, {101})
    assert Counter(row.doc_id for row in output_rows)[5] == 3

    tokenized_rows = corpus_pipeline.tokenize(spark, docs, "unused").collect()
    assert Counter(row.doc_id for row in tokenized_rows) == Counter(
        row.doc_id for row in output_rows
    )
    assert all(row.round_trip and row.n_tokens for row in tokenized_rows)


def test_interrupted_run_resumes_and_new_files_invalidate_checkpoints(
    spark, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise InterruptedError

    def run_pipeline(last_stage) -> list:
        first_stage = "filled", lambda spark, docs, corpus: docs.dropna(subset="text")
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [first_stage, ("tokens", last_stage)]
        )
        return corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()

    make_documents(spark, [(1, "kalo mi"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(InterruptedError):
        run_pipeline(failing_stage)
    assert [row[:4] for row in run_pipeline(corpus_pipeline.tokenize)] == [
        ("filled", True, 2, 1),
        ("tokens", False, 1, 1),
    ]
    assert all(row.reused for row in run_pipeline(failing_stage))

    make_documents(spark, [(3, "tune")]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    report = run_pipeline(corpus_pipeline.tokenize)
    assert not any(row.reused for row in report)
    assert {row.doc_id for row in spark.read.parquet(report[-1].folder).collect()} == {
        1,
        3,
    }


def test_full_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
