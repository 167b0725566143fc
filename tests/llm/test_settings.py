"""Check that an invalid setting raises an error naming it before any Spark job runs."""

from functools import partial

import pytest

from marketlake.llm import language, line_dedup, mixing, passage_dedup, search, simhash
from tests.llm.corpora import make_documents


@pytest.mark.parametrize(
    ("operator", "setting", "value"),
    [
        (line_dedup.dedup_lines, "min_lines", 0),
        (line_dedup.dedup_lines, "min_documents", 0),
        (simhash.drop_near_duplicates, "shingle_words", 0),
        (simhash.near_duplicates, "radius", -1),
        (passage_dedup.remove_repeated_passages, "min_bytes", 0),
        (partial(search.top_k, candidates=None), "k", 0),
        (partial(search.top_k, candidates=None), "metric", "cosine"),
        (partial(mixing.source_targets, weights=None), "share", float("nan")),
        (partial(mixing.mix, targets=None), "block_words", 0),
        (partial(language.train_language_model, vocabulary=None), "iterations", 0),
    ],
)
def test_invalid_setting_raises_value_error(spark, operator, setting, value):
    with pytest.raises(ValueError, match=f"^{setting} must be"):
        operator(make_documents(spark, []), **{setting: value})
