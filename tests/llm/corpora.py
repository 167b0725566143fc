"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "ra", "po", "si"],
    "bb": ["sch", "ung", "ber", "keit", "ü", "ein", "zu", "ö"],
    "cc": ["eau", "é", "ment", "oi", "que", "è", "elle", "aux"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "version",
    "_key",
    "_facts",
    "_result",
    "_copy",
    "size",
    "first",
    "runs",
    "count",
    "share",
    "a.b",
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and, optionally, language and source."""
    padded_rows = [
        (*row, *(None,) * (4 - len(row)), None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_local_df(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, *extra_columns])
    )


def conflicting_columns_preserved(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows(rng: random.Random) -> list[tuple]:
    """Return rows covering null, empty and very long texts, a duplicate row, a duplicate ID and null IDs."""
    duplicate_text = random_text(rng, 120)
    null_id_text = random_text(rng, 120)
    long_text = "\n".join(random_text(rng, 60) for _ in range(900))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r"),
        (9004, "é"),
        (9005, long_text),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, random_text(rng, 100)),
        (9007, random_text(rng, 100)),
        (-5, null_id_text),
        (None, null_id_text),
        (None, None),
    ]


def deduplicate_and_sort(rows: list[tuple]) -> list[tuple]:
    """Return the distinct (ID, text) pairs sorted by ID, nulls last."""
    return sorted(
        {row[:2] for row in rows},
        key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""),
    )
