"""Tests that run the corpus jobs through the CLI. All texts and chat turns are synthetic."""

import json
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from marketlake.llm.cli import main
from marketlake.operators.frames import create_local_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import make_documents, random_text

RNG = random.Random(1)
FIRST = random_text(RNG, 200)
SECOND = random_text(RNG, 200, "bb")
FOOTER = random_text(RNG, 20)
TEXTS = {
    1: f"{FIRST}!\n{FOOTER}",
    2: f"{SECOND}?\n{FOOTER}",
    3: "Released under the MIT License.",
    4: None,
}
TEXTS[5] = TEXTS[1]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("jobs") / "documents")
    labels = {1: "aa", 2: "bb"}
    make_documents(
        spark, [(n, text, labels.get(n), labels.get(n)) for n, text in TEXTS.items()]
    ).write.parquet(path)
    return path


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, *options: str):
        main([job, *options, "--output", f"{tmp_path}/{job}"])
        return spark.read.parquet(f"{tmp_path}/{job}")

    return run_job


def collect_by_id(df, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def test_inference_jobs_use_models_from_training_jobs(run, corpus, tmp_path):
    language_args, license_args = (
        ["--documents", corpus, "--model", f"{tmp_path}/{name}.npz"] for name in "ab"
    )
    main(["train-languages", *language_args])
    main(["train-licenses", *license_args])
    assert (
        collect_by_id(run("identify-languages", *language_args), "lang_pred").items()
        >= {2: "bb", 4: "und", 5: "aa"}.items()
    )
    assert collect_by_id(
        run("scan-licenses", *license_args), "license"
    ) == dict.fromkeys(TEXTS, "unknown") | {3: "mit"}


def test_dedup_jobs_keep_first_occurrence(run, corpus):
    deduped_lines = run("dedup-lines", "--documents", corpus)
    assert collect_by_id(deduped_lines, "text") == {
        1: TEXTS[1],
        2: f"{SECOND}?",
        3: TEXTS[3],
        4: None,
    }
    deduped_passages = run("dedup-passages", "--documents", corpus, "--min-bytes", "60")
    assert collect_by_id(deduped_passages, "text") == TEXTS | {2: f"{SECOND}?", 5: ""}
    assert (
        collect_by_id(deduped_lines, "n_chars")[2]
        == collect_by_id(deduped_passages, "n_chars")[2]
        == len(SECOND) + 1
    )
    assert sorted(
        collect_by_id(run("dedup-documents", "--documents", corpus), "text")
    ) == [1, 2, 3, 4]


def test_fingerprint_job_does_not_overwrite_output(run, corpus):
    fingerprints = collect_by_id(
        run("fingerprint", "--documents", corpus, "--k", "20"), "fingerprint"
    )
    assert fingerprints[1] == fingerprints[5] != fingerprints[2]
    with pytest.raises(AnalysisException, match="already exists"):
        run("fingerprint", "--documents", corpus)


def test_mix_job_applies_weights_file(run, corpus, tmp_path):
    (tmp_path / "weights.csv").write_text("source,weight\naa,2\nbb,1\naa,1\n")
    words_by_source = Counter()
    for block in run(
        "mix", "--documents", corpus, "--weights", f"{tmp_path}/weights.csv"
    ).collect():
        words_by_source[block.source] += block.words
    total_words = sum(len((text or "").split()) for text in TEXTS.values())
    assert words_by_source == {
        "aa": round(total_words * 3 / 4),
        "bb": round(total_words / 4),
    }


def test_encode_and_decode_jobs_round_trip(run, corpus, tmp_path):
    assert "text" not in run("encode", "--documents", corpus).columns
    assert collect_by_id(
        run("decode", "--tokens", f"{tmp_path}/encode"), "text"
    ) == TEXTS | {4: ""}


def test_format_chats_and_nearest_neighbor_jobs(spark, run, tmp_path):
    chats_path = f"{tmp_path}/chats"
    vectors_path = f"{tmp_path}/vectors"
    turns = [
        (1, 0, "user", "kalo?"),
        (1, 1, "assistant", "mitu"),
        (2, 0, "assistant", "nera"),
    ]
    create_local_df(
        spark, turns, "conv_id long, turn int, role string, text string"
    ).write.parquet(chats_path)
    create_local_df(
        spark, enumerate([[1.0], [0.5], [2.0]]), "vec_id long, embedding array<float>"
    ).write.parquet(vectors_path)
    formatted = run("format-chats", "--conversations", chats_path)
    assert dict(formatted.select("conv_id", "valid").collect()) == {1: True, 2: False}
    neighbors = run(
        "nearest",
        "--queries",
        vectors_path,
        "--embeddings",
        vectors_path,
        "--k",
        "1",
        "--scale",
        "2",
    )
    assert collect_sorted_rows(neighbors) == [(0, 1, 2, 8), (1, 1, 2, 4), (2, 1, 0, 8)]


def test_format_chats_job_loads_template_and_role_order_from_file(spark, run, tmp_path):
    chats_path = f"{tmp_path}/chats"
    template_path = tmp_path / "support.json"
    turns = [
        (1, 0, "buyer", "kalo?"),
        (1, 1, "shop", "mitu<pad>"),
        (2, 0, "shop", "nera"),
    ]
    create_local_df(
        spark, turns, "conv_id long, turn int, role string, text string"
    ).write.parquet(chats_path)
    buyer_format = {"opening": "<q>", "closing": "<e>"}
    shop_format = {"opening": "<a>", "closing": "<e>", "loss": True}
    role_order = {
        "transitions": {"<start>": ["buyer"], "buyer": ["shop"], "shop": []},
        "final": ["shop"],
    }
    template_path.write_text(
        json.dumps(
            {
                "turns": {"buyer": buyer_format, "shop": shop_format},
                "reserved": ["<pad>"],
                "order": role_order,
            }
        )
    )
    formatted = run(
        "format-chats", "--conversations", chats_path, "--template", str(template_path)
    )
    rows = formatted.orderBy("conv_id", "position").collect()
    assert [row.complete for row in rows] == [True, True, False]
    assert rows[1].segments == [("<a>", False), ("mitu<\\pad>", True), ("<e>", False)]
