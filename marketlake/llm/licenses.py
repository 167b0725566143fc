"""Licence notice detection with a paragraph classifier, confirmed by template matching.

A multinomial logistic regression over a paragraph's unigrams and bigrams predicts a licence family or `unknown`.
It is trained on known notices, augmented by rephrasing, word dropout and added corpus context, and on paragraphs
with no notice. Its probabilities are calibrated on held-out examples with a temperature and a bias for `unknown`.
A prediction is confirmed if the paragraph contains enough of the bigrams of one of that family's templates.
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrow_udf,
    coalesce,
    explode,
    length,
    lit,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from marketlake.llm import license_notices as notices
from marketlake.llm.corpus import text_bytes, text_or_empty
from marketlake.llm.model_files import read_arrays, write_arrays
from marketlake.llm.workers import prepare_workers, run_start_mask

UNKNOWN = "unknown"
FAMILIES = sorted({*notices.NAMES, *notices.NOTICES})
CLASSES = [UNKNOWN, *FAMILIES]

FINDING_SCHEMA = "paragraph int, family string, probability double, similarity double, confirmed boolean"

# Split paragraphs on a blank line or a newline after the end of a sentence, so line-wrapped notices stay intact.
_PARAGRAPH_BREAK = re.compile(rb"\n(?:[ \t\r]*\n\s*|(?<=[.!?]\n)|(?<=[.!?]\r\n))")

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_EXAMPLES_PER_FAMILY = 160
_BACKGROUND_CHARS = 2000
_MODEL_KIND = f"model of the licences {', '.join(FAMILIES)}"


@dataclass(frozen=True)
class Features:
    """Binary unigram and bigram features for paragraphs, over a fixed vocabulary."""

    words: pa.Array
    pairs: np.ndarray

    @classmethod
    def found_in(cls, texts: Sequence[bytes]) -> "Features":
        sentences = [fold(text).split() for text in texts]
        word_ids = {
            word: i
            for i, word in enumerate(
                sorted({word for words in sentences for word in words})
            )
        }
        bigrams = {
            word_ids[a] * len(word_ids) + word_ids[b]
            for words in sentences
            for a, b in pairwise(words)
        }
        return cls(pa.array(list(word_ids), pa.binary()), np.array(sorted(bigrams)))

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs)

    def of(self, normalized: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted row and column indices of the nonzero entries in the paragraph-by-feature matrix."""
        tokens = pc.ascii_split_whitespace(
            pa.array(normalized, pa.binary()).view(pa.string())
        )
        word_ids = (
            pc.index_in(pc.list_flatten(tokens).view(pa.binary()), self.words)
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(word_ids >= 0)
        rows = pc.list_parent_indices(tokens).to_numpy()[positions]
        word_ids = word_ids[positions].astype(np.int64)
        adjacent = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigrams = word_ids[adjacent] * len(self.words) + word_ids[adjacent + 1]
        bigram_ids = np.minimum(
            np.searchsorted(self.pairs, bigrams), len(self.pairs) - 1
        )
        in_vocab = self.pairs[bigram_ids] == bigrams
        rows = np.concatenate([rows, rows[adjacent[in_vocab]]])
        flat_indices = np.sort(
            rows * len(self)
            + np.concatenate([word_ids, len(self.words) + bigram_ids[in_vocab]])
        )
        return np.divmod(flat_indices[run_start_mask(flat_indices)], len(self))


@dataclass(frozen=True)
class LicenseModel:
    """The classifier and per-family templates. `weights` has a row per entry of `CLASSES` and a column per feature."""

    features: Features
    weights: np.ndarray
    intercepts: np.ndarray
    templates: dict[str, list[set]]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LicenseModel":
        """Load a model, rejecting one that was saved with different `FAMILIES`."""
        arrays = read_arrays(spark, path, _MODEL_KIND)
        features = Features(
            pa.array(arrays["words"].tolist(), pa.binary()), arrays["pairs"]
        )
        return cls(
            features, arrays["weights"], arrays["intercepts"], _template_bigrams()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        features = {
            "words": self.features.words.to_pylist(),
            "pairs": self.features.pairs,
        }
        write_arrays(
            spark,
            path,
            _MODEL_KIND,
            weights=self.weights,
            intercepts=self.intercepts,
            **features,
        )

    def logits(self, normalized: Sequence[bytes]) -> np.ndarray:
        rows, columns = self.features.of(normalized)
        return (
            np.stack(
                [np.bincount(rows, w[columns], len(normalized)) for w in self.weights],
                1,
            )
            + self.intercepts
        )

    def findings(
        self, texts: Sequence[bytes], min_probability: float, min_similarity: float
    ) -> list[list[tuple]]:
        """Return, for each text, one `FINDING_SCHEMA` tuple per licence detected in each paragraph.

        A paragraph may contain several notices, so each confirmed notice is masked and the paragraph is reclassified.
        """
        locations, normalized = [], []
        for row, text in enumerate(texts):
            paragraphs = _PARAGRAPH_BREAK.split(text)
            locations += [
                (row, paragraph_id) for paragraph_id in range(len(paragraphs))
            ]
            normalized += map(fold, paragraphs)
        results = [{} for _ in texts]
        while normalized:
            probs = _softmax(self.logits(normalized))
            to_rescan = []
            for index in np.flatnonzero(1 - probs[:, 0] >= min_probability):
                (row, paragraph_id), words = locations[index], normalized[index].split()
                best = probs[index, 1:].argmax()
                similarity, template = closest_template(
                    words, self.templates[FAMILIES[best]]
                )
                confirmed = similarity >= min_similarity
                results[row].setdefault(
                    (paragraph_id, FAMILIES[best]),
                    (probs[index, best + 1], similarity, confirmed),
                )
                if confirmed and similarity:
                    to_rescan.append(
                        (locations[index], _mask_template_words(words, template))
                    )
            locations = [location for location, _ in to_rescan]
            normalized = [masked for _, masked in to_rescan]
        return [
            sorted((*key, *scores) for key, scores in text_results.items())
            for text_results in results
        ]


def train_license_model(
    docs: DataFrame, background_paragraphs: int = 1500, seed: int = 0
) -> LicenseModel:
    """Fit and calibrate the classifier, sampling up to `background_paragraphs` from `docs` as background text.

    Paragraphs that match a template are excluded from the background. If `docs` is empty, only the notices are used.
    """
    templates = _template_bigrams()
    all_templates = [
        template
        for family_templates in templates.values()
        for template in family_templates
    ]
    background = [
        paragraph
        for paragraph in _sample_paragraphs(docs, background_paragraphs, seed)
        if closest_template(fold(paragraph.encode()).split(), all_templates)[0] < 0.5
    ]
    rng = random.Random(seed)
    notice_examples = list(_generate_notice_examples(rng))
    features = Features.found_in([text.encode() for text, _ in notice_examples])
    examples = [
        (_augment_notice(text, background, rng), label)
        for text, label in notice_examples
    ]
    examples += [(paragraph, 0) for paragraph in background]
    rng.shuffle(examples)
    texts = [fold(text.encode()) for text, _ in examples]
    labels = np.array([label for _, label in examples])
    n_holdout = len(examples) // 5
    model = LicenseModel(
        features,
        *_fit(docs.sparkSession, features, texts[n_holdout:], labels[n_holdout:]),
        templates,
    )
    return _calibrate(model, texts[:n_holdout], labels[:n_holdout])


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Classify every paragraph of each row's `text`. The fixed-size model is broadcast, and there is no shuffle.

    Adds or replaces these columns:

    - `findings`: the paragraphs (0-based) whose probability of containing any licence is at least
      `min_probability`. Each has the most likely family, its `probability`, its `similarity` (the highest
      fraction of a template's bigrams present in the paragraph) and whether that match `confirmed` it.
    - `licenses`: the confirmed families, sorted.
    - `license`: the most likely confirmed family, taking the first on a tie, or `unknown` if there is
      none or the text is null.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return_type = ArrayType(StructType.fromDDL(FINDING_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = broadcast_model.value.findings(
            texts.to_pylist(), min_probability, min_similarity
        )
        return pa.array(findings, to_arrow_type(return_type))

    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    sort_keys = transform(
        confirmed, lambda x: struct(-x["probability"], x["paragraph"], x["family"])
    )
    return docs.withColumn(
        "findings", arrow_udf(scan_batch, return_type)(text_bytes())
    ).withColumns(
        {
            "licenses": sort_array(array_distinct(confirmed["family"])),
            "license": coalesce(array_min(sort_keys)["family"], lit(UNKNOWN)),
        }
    )


def fold(text: bytes) -> bytes:
    return text.translate(_NORMALIZATION_TABLE).replace(b"licence", b"license")


def closest_template(words: list[bytes], templates: list[set]) -> tuple[float, set]:
    """Return `(similarity, template)` for the template with the highest fraction of its bigrams in `words`."""
    bigrams = set(pairwise(words))
    template = max(
        templates,
        key=lambda candidate: (
            len(candidate & bigrams) / len(candidate),
            len(candidate),
        ),
    )
    return len(template & bigrams) / len(template), template


def _template_bigrams() -> dict[str, list[set]]:
    """Return the bigram set of every licence name and notice, grouped by family."""
    return {
        family: [
            set(pairwise(fold(text.encode()).split()))
            for text in (
                *notices.NAMES.get(family, ()),
                *notices.NOTICES.get(family, ()),
            )
        ]
        for family in FAMILIES
    }


def _mask_template_words(words: list[bytes], template: set) -> bytes:
    matched = {
        i + offset
        for i, bigram in enumerate(pairwise(words))
        if bigram in template
        for offset in (0, 1)
    }
    return b" ".join(b"_" if i in matched else word for i, word in enumerate(words))


def _sample_paragraphs(docs: DataFrame, count: int, seed: int) -> list[str]:
    """Hash-sample up to `count` lines from about `count` documents, skipping empty and overlong lines."""
    in_sample = (
        pmod(xxhash64(lit(seed), "doc_id"), lit(max(1, docs.count() // max(1, count))))
        == 0
    )
    lines = docs.where(in_sample).select(
        explode(split(text_or_empty(), "\n")).alias("line")
    )
    eligible = lines.where(length("line").between(1, _BACKGROUND_CHARS))
    return [
        row.line
        for row in eligible.orderBy(xxhash64(lit(seed), "line"), "line")
        .limit(count)
        .collect()
    ]


def _generate_notice_examples(rng: random.Random) -> Iterator[tuple[str, int]]:
    """Yield `(text, class index)` examples from standard sentences and from licence names in various phrasings."""
    for label, family in enumerate(CLASSES):
        names = notices.NAMES.get(family, ()) if label else notices.OTHER_NAMES
        sentences = notices.NOTICES.get(family, ()) if label else notices.HARD_NEGATIVES
        for _ in range(_EXAMPLES_PER_FAMILY * (1 if label else 4)):
            if sentences and (not names or rng.random() < 0.35):
                yield rng.choice(sentences), label
            else:
                name = rng.choice(names) + rng.choice(notices.VERSIONS)
                yield rng.choice(notices.PHRASINGS).format(name), label
    yield from [("", 0)] * _EXAMPLES_PER_FAMILY


def _augment_notice(notice: str, background: list[str], rng: random.Random) -> str:
    """Apply word dropout if the notice is long, and prepend a background paragraph half of the time."""
    words = notice.split()
    if len(words) > 20:
        words = [word for word in words if word[0].isupper() or rng.random() > 0.1]
    context = [rng.choice(background)] if background and rng.random() < 0.5 else []
    return " ".join([*context, *words])


def _fit(
    spark: SparkSession, features: Features, normalized: list[bytes], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    rows, columns = features.of(normalized)
    indices = np.split(columns, np.searchsorted(rows, np.arange(1, len(normalized))))
    examples = [
        (float(label), SparseVector(len(features), idx, np.ones(len(idx))))
        for label, idx in zip(labels, indices)
    ]
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, maxIter=50, standardization=False
    )
    model = estimator.fit(
        spark.createDataFrame(examples, ["label", "features"]).coalesce(2)
    )
    return (
        np.ascontiguousarray(model.coefficientMatrix.toArray()),
        model.interceptVector.toArray(),
    )


def _calibrate(
    model: LicenseModel, normalized: list[bytes], labels: np.ndarray
) -> LicenseModel:
    """Scale all logits and shift the `unknown` logit to minimise log loss on held-out examples.

    Targets are smoothed as in Platt scaling, to avoid overconfidence when every example is classified correctly.
    """
    logits = model.logits(normalized)
    unknown_mask = np.eye(len(CLASSES))[0]
    class_counts = np.bincount(labels, minlength=len(CLASSES))[labels, None]
    targets = (np.eye(len(CLASSES))[labels] * class_counts + 1 / len(CLASSES)) / (
        class_counts + 1
    )

    def log_loss(params: tuple[float, float]) -> float:
        return -(
            targets * np.log(_softmax(params[0] * logits + params[1] * unknown_mask))
        ).sum()

    scale, shift = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=log_loss
    )
    return replace(
        model,
        weights=scale * model.weights,
        intercepts=scale * model.intercepts + shift * unknown_mask,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
