"""Language identification using unigram models marginalised over segmentations (based on Kudo, 2018).

All languages share one public vocabulary of subword pieces, with per-language probabilities
learned by expectation-maximisation (EM). A text's likelihood under a language is the sum over all its
segmentations, computed with the forward algorithm. Pieces never cross whitespace, so the sum factorises
over words and each distinct word is scored only once per batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from marketlake.files import FileSystemClient
from marketlake.llm.corpus import (
    require_at_least,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from marketlake.llm.lattice import Vocabulary, iter_lattices
from marketlake.llm.model_files import read_arrays, write_arrays
from marketlake.llm.workers import prepare_workers
from marketlake.operators.frames import create_local_df
from marketlake.operators.lineage import materialize, scratch_scope

UNDETERMINED = "und"

# Limit the number of labels because the model, one probability per language and piece, is broadcast.
MAX_LANGUAGES = 500

# Probability mass spread uniformly over the vocabulary, so that an unseen piece never has zero probability.
SMOOTHING = 0.01

# Buffer texts up to these thresholds before scoring, since larger batches score repeated words less often.
_BYTES_AT_ONCE = 15_000_000
_TEXTS_AT_ONCE = 20_000

_MODEL_KIND = "language model"


@dataclass(frozen=True)
class LanguageModel:
    """Unigram log probabilities, with one row per vocabulary piece and one column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        arrays = read_arrays(spark, path, _MODEL_KIND)
        vocabulary = Vocabulary(
            [bytes.fromhex(piece) for piece in arrays["pieces"].item().split()]
        )
        return cls(
            vocabulary, arrays["languages"].tolist(), arrays["log_probabilities"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, including its vocabulary, to a new file."""
        pieces = " ".join(piece.hex() for piece in self.vocabulary.pieces)
        arrays = {
            "languages": self.languages,
            "log_probabilities": self.log_probabilities,
        }
        write_arrays(spark, path, _MODEL_KIND, pieces=pieces, **arrays)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods with a row per text, a column per language and a final column for uniform noise."""
        noise_log_probs = np.full(
            (len(self.vocabulary), 1), -np.log(len(self.vocabulary))
        )
        log_probs = np.hstack([self.log_probabilities, noise_log_probs])
        row_indices, words = _split_words(texts)
        words = words.dictionary_encode()
        word_scores = np.zeros((len(words.dictionary), log_probs.shape[1]))
        for lattice in iter_lattices(
            words.dictionary, self.vocabulary, log_probs.shape[1]
        ):
            np.add.at(word_scores, lattice.words, lattice.log_likelihoods(log_probs))
        row_indices, word_ids = row_indices.to_numpy(), words.indices.to_numpy()
        return np.stack(
            [
                np.bincount(row_indices, col[word_ids], len(texts))
                for col in word_scores.T.copy()
            ],
            axis=1,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        log_likelihoods = self.log_likelihoods(texts)
        pa.default_memory_pool().release_unused()
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        best_indices = log_likelihoods[:, : max(1, len(self.languages))].argmax(axis=1)
        can_predict = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(can_predict, best_indices, len(self.languages))
        )
        scores = np.where(
            can_predict,
            odds[np.arange(len(texts)), best_indices] / odds.sum(axis=1),
            0.0,
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary from a byte-level rank file."""
    return Vocabulary.from_ranks(FileSystemClient(spark, path).read_text(path))


def train_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 5000,
    iterations: int = 3,
) -> LanguageModel:
    """Train a model on the rows that have both `text` and `lang`.

    Languages with more than `documents_per_language` rows are downsampled to about that many by hashing
    `doc_id`. Texts are deduplicated per language. Labels whose texts contain no words are excluded.
    """
    require_at_least(
        1, documents_per_language=documents_per_language, iterations=iterations
    )
    spark = docs.sparkSession
    prepare_workers(spark)
    labelled_df = docs.select(
        "doc_id", F.col("lang").cast("string"), _valid_text().alias("text")
    ).dropna(subset="lang")
    label_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sample_rates = [
        (lang, index, documents_per_language / count)
        for index, (lang, count) in enumerate(label_counts)
    ]
    sample_rates = broadcast(
        create_local_df(spark, sample_rates, "lang string, language int, share double")
    )
    is_sampled = pmod(xxhash64("doc_id"), lit(2**53)) < F.col("share") * 2**53
    sample_df = (
        labelled_df.join(sample_rates, "lang")
        .filter(is_sampled)
        .select("language", "text")
        .distinct()
    )
    counts = np.ones((len(vocabulary), len(label_counts)))
    with scratch_scope():
        partial_counts_df = sample_df.mapInArrow(
            _count_words, "language int, word string, count long"
        )
        words_df = materialize(
            partial_counts_df.groupBy("language", "word").agg(
                F.sum("count").alias("count")
            )
        )
        vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
        for _ in range(iterations):
            counts = _expected_counts(
                words_df, vocabulary_bc, _log_probabilities(counts)
            )
    trained_indices = np.flatnonzero(counts.any(axis=0))
    languages = [label_counts[index].lang for index in trained_indices]
    return LanguageModel(
        vocabulary, languages, _log_probabilities(counts[:, trained_indices])
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score`, based only on each row's full `text`. Does not shuffle.

    The score is the posterior probability of the most likely language, normalised over all languages and a noise
    model, so text that matches none of them scores low. Ties are broken by language name. Case is ignored.
    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    return with_struct_fields(
        docs, _predict_language(docs.sparkSession, model), ["lang_pred", "score"]
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, for which `identify_languages` finds a language scoring at least `min_score`."""
    temp_col = unique_column_name(docs, "prediction")
    pred = F.col(temp_col)
    scored_df = docs.withColumn(temp_col, _predict_language(docs.sparkSession, model))
    return scored_df.filter(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_score)
    ).drop(temp_col)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    prepare_workers(spark)
    model_bc = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer = []
        for texts in batches:
            buffer.append(texts)
            if (
                sum(batch.nbytes for batch in buffer) >= _BYTES_AT_ONCE
                or sum(map(len, buffer)) >= _TEXTS_AT_ONCE
            ):
                texts, buffer = pa.concat_arrays(buffer), []
                yield model_bc.value.predict(texts)
        if buffer:
            yield model_bc.value.predict(pa.concat_arrays(buffer))

    return arrow_udf(predict, StructType.fromDDL("lang_pred string, score double"))(
        _valid_text()
    )


def _expected_counts(
    words_df: DataFrame, vocabulary: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one E-step over all words. The data collected to the driver is bounded by the model size."""
    log_probs_bc = words_df.sparkSession.sparkContext.broadcast(log_probabilities)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(log_probs_bc.value)
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language))
                log_probs = log_probs_bc.value[:, language].copy()
                weights = language_batch["count"].to_numpy()
                for lattice in iter_lattices(language_batch["word"], vocabulary.value):
                    counts[:, language] += lattice.expected_counts(
                        log_probs, weights[lattice.words]
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [flat_indices, counts.ravel()[flat_indices]], ["cell", "count"]
        )

    totals = (
        words_df.mapInArrow(count_pieces, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    log_probs_bc.unpersist()
    counts = np.zeros(log_probabilities.size)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(log_probabilities.shape)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, words = _split_words(batch["text"])
        table = pa.table(
            {"language": batch["language"].take(row_indices), "word": words}
        )
        word_counts = table.group_by(["language", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from word_counts.rename_columns({"count_all": "count"}).to_batches()
    pa.default_memory_pool().release_unused()


def _split_words(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split texts into lowercase words and return (source row indices, words). Some words may be empty."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    return pc.list_parent_indices(word_lists), pc.list_flatten(word_lists)


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    probabilities = counts / np.maximum(counts.sum(axis=0), np.finfo(float).tiny)
    return np.log((1 - SMOOTHING) * probabilities + SMOOTHING / len(counts))


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())
