"""Tests for the lattice against brute-force segmentation and for the model on held-out rows. All texts are synthetic."""

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from marketlake.llm.lattice import Vocabulary, iter_lattices
from marketlake.llm.queries import document_languages, piece_vocabulary
from tests.compare import collect_sorted_rows, query_rows
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    conflicting_columns_preserved,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def segmentations(word: bytes, pieces: list[bytes]) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word[len(piece) :], pieces)
            )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, 60, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [
        (None, None, "aa"),
        (100, "", "mute"),
        (101, random_text(rng, 50), None),
        rows[0],
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "language", "drawn")
    return train_language_model(
        docs, piece_vocabulary(spark), documents_per_language=15
    )


def test_forward_backward_matches_brute_force():
    vocabulary = Vocabulary(
        [b" a", b"ab", b"ba", b"aba", b" abab", b"bb", "é".encode()]
    )
    piece_probs = np.random.default_rng(1).dirichlet(np.ones(len(vocabulary)))
    words = ["ababab", "", "bbbba", "éab", "a"]
    weights = np.array([2, 9, 1, 3, 5])
    [lattice] = iter_lattices(pa.array(words), vocabulary)
    counts = np.zeros(len(vocabulary))
    likelihoods = []
    for word_index in lattice.words:
        paths = [
            (path, math.prod(piece_probs[path]))
            for path in segmentations(
                f" {words[word_index]}".encode(), vocabulary.pieces
            )
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(counts, path, weights[word_index] * prob / likelihoods[-1])
    assert sorted(lattice.words) == [0, 2, 3, 4]
    assert np.allclose(
        lattice.log_likelihoods(np.log(piece_probs)), np.log(likelihoods)
    )
    assert np.allclose(
        lattice.expected_counts(np.log(piece_probs), weights[lattice.words]), counts
    )


def test_identify_languages_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    mixed_language_text = f"{random_text(rng, 300, 'aa')} {random_text(rng, 900, 'bb')}"
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3!", "und"),
        (mixed_language_text, "bb"),
        ("kalomi" * 2000, "aa"),
    ]
    cases += [(random_text(rng, 20, "cc").upper(), "cc")]
    rows = [(n, text, "aa") for n, (text, _) in enumerate(cases)] + edge_case_rows(rng)
    predictions = identify_languages(
        with_conflicting_columns(make_documents(spark, rows), "score"), model
    ).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert len(predictions) == len(rows) and conflicting_columns_preserved(predictions)
    assert {(row.text, row.lang_pred) for row in predictions} >= set(cases)
    assert all(
        0 <= row.score <= 1 and (row.lang_pred != "und" or row.score == 0)
        for row in predictions
    )


def test_identifies_languages_written_without_spaces(spark):
    rng = random.Random(5)
    chars_by_language = {"dd": "的一是不了人我在", "ee": "のにはをた人一る"}
    rows = [
        (n, "".join(rng.choices(chars_by_language[lang], k=20 + 90 * n)), lang)
        for n, lang in enumerate(list(chars_by_language) * 10)
    ]
    model = train_language_model(
        make_documents(spark, rows[4:8]), piece_vocabulary(spark)
    )
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(make_documents(spark, rows), model).collect()
    )


def test_filter_drops_noise_and_texts_without_letters(spark, model):
    rng = random.Random(3)
    docs = make_documents(
        spark,
        [
            (1, random_text(rng, 9, "bb")),
            (2, rng.randbytes(200).hex()),
            (3, "?!"),
            (4, None),
        ],
    )
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        1
    ]


def test_saved_model_round_trips_and_is_not_overwritten(spark, model, tmp_path):
    docs = make_documents(spark, edge_case_rows(random.Random(4)))
    path = f"{tmp_path}/languages.npz"
    model.save(spark, path)
    loaded_model = LanguageModel.load(spark, path)
    assert collect_sorted_rows(
        identify_languages(docs, loaded_model)
    ) == collect_sorted_rows(identify_languages(docs, model))
    with pytest.raises(FileExistsError):
        model.save(spark, path)


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_model(make_documents(spark, []), Vocabulary([]))
    assert (
        identify_languages(make_documents(spark, [(1, "kalo")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents(spark, []), empty_model).collect() == []


def test_held_out_accuracy(spark, small):
    [(row_count, accuracy)] = query_rows(
        small,
        "SELECT count(*), avg((lang = lang_pred)::INT) FILTER (held_out) FROM found JOIN documents USING (doc_id)",
        found=document_languages(spark, small),
    )
    assert [(row_count,)] == query_rows(
        small, "SELECT count(*) FROM documents"
    ) and accuracy >= 0.97
