"""Tests for line deduplication and its suffix array against brute-force references. All texts are synthetic."""

import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pytest

from marketlake.llm.line_dedup import dedup_lines, drop_repeated_lines
from marketlake.llm.line_suffixes import SUFFIX_ORDER, sorted_suffixes
from marketlake.operators.frames import create_local_df
from tests.llm.corpora import (
    make_documents,
    deduplicate_and_sort,
    conflicting_columns_preserved,
    edge_case_rows,
    with_conflicting_columns,
)


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int, min_chars: int, min_documents: int = 20
) -> Counter:
    """Deduplicate lines by comparing each with all earlier lines and extending every match as far as possible."""
    occurrences = {}
    results = {}
    doc_frequency = Counter()
    for _, text in deduplicate_and_sort(rows):
        doc_frequency.update({line.strip() for line in (text or "").split("\n")})
    for doc_id, text in deduplicate_and_sort(rows):
        lines = (text or "").split("\n")
        line_numbers = [
            line_number for line_number, line in enumerate(lines) if line.strip()
        ]
        nonblank_lines, duplicate_offsets = [
            lines[line_number].strip() for line_number in line_numbers
        ], set()
        for start, line in enumerate(nonblank_lines):
            matches = [
                commonprefix([other_lines[offset:], nonblank_lines[start:]])
                for other_lines, offset in occurrences.get(line, [])
            ]
            run = max(matches, key=len, default=[])
            if len(run) >= min_lines or (run and sum(map(len, run)) >= min_chars):
                duplicate_offsets |= set(range(start, start + len(run)))
            if (
                run
                and doc_frequency[line] >= min_documents
                and any(map(str.isalnum, line))
            ):
                duplicate_offsets.add(start)
            occurrences.setdefault(line, []).append((nonblank_lines, start))
        removed_line_numbers = {
            n
            for offset in duplicate_offsets
            for n in range(
                line_numbers[offset],
                line_numbers[offset + (offset + 1 in duplicate_offsets)] + 1,
            )
        }
        deduped_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_line_numbers
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else deduped_text,
            len(removed_line_numbers),
        )
    return Counter(results[row] for row in rows)


def test_suffix_and_lcp_arrays_match_naive_sort(spark, split_groups):
    rng = random.Random(1)
    sequences = [
        rng.choices(range(3), [6, 2, 1], k=rng.randint(1, 25)) for _ in range(30)
    ]
    sequences += [[0] * 37, [0, 1] * 20, sequences[0], [7]]
    df = create_local_df(
        spark, enumerate(sequences), "sequence long, symbols array<long>"
    )
    rows = sorted_suffixes(df).orderBy(*SUFFIX_ORDER).collect()
    suffixes = [sequences[row.sequence][row.offset :] for row in rows]
    assert suffixes == sorted(
        sequence[offset:] for sequence in sequences for offset in range(len(sequence))
    )
    assert [row.lcp for row in rows] == [
        len(commonprefix([a, b])) for a, b in zip([[], *suffixes], suffixes)
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 50), (5, 12)])
def test_dedup_lines_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        "  ",
        "}",
        "Yes.",
        " Yes.\r",
        "menu",
        "home page",
        "é" * 49,
        "x" * 50,
        *map(str, range(12)),
    ]
    rows = [
        (3 * n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 14))))
        for n in range(80)
    ]
    rows += [(1000 + n, rows[n % 3][1]) for n in range(40)] + [
        (1, "ho\n" * 21),
        *edge_case_rows(rng),
    ]
    result = dedup_lines(
        with_conflicting_columns(make_documents(spark, rows), "lines_removed"),
        min_lines,
        min_chars,
    ).collect()
    actual = Counter((row.doc_id, row.text, row.lines_removed) for row in result)
    assert actual == brute_force_line_dedup(rows, min_lines, min_chars)
    assert conflicting_columns_preserved(result)


@pytest.mark.parametrize(("min_lines", "piece_lines"), [(3, 4), (4, 1)])
def test_chunking_does_not_change_result(spark, min_lines, piece_lines):
    rng = random.Random(piece_lines)
    line_pool = [
        "",
        "",
        "a",
        "b",
        "c",
        "d",
        *(f"{n:030}" for n in range(6)),
        *(f"{n:060}" for n in range(12)),
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 40)))) for n in range(50)
    ]
    rows += [(100 + n, f"new {n}\n{rows[n][1]}") for n in range(10)]
    result = dedup_lines(
        make_documents(spark, rows), min_lines, 50, piece_lines
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.lines_removed) for row in result
    ) == brute_force_line_dedup(rows, min_lines, 50)
    assert all(
        run.last + 1 < next_run.first
        for row in result
        for run, next_run in pairwise(row.removed_runs)
    )


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "piece_lines"), [(3, 50, 4), (5, 12, 250), (4, 50, 1)]
)
def test_runs_below_min_documents_use_length_thresholds(
    spark, min_lines, min_chars, piece_lines
):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        "",
        "a",
        "b",
        "c",
        "menu",
        "home page",
        "é" * 49,
        "x" * 50,
        *(f"{n:030}" for n in range(6)),
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 40)))) for n in range(50)
    ]
    rows += [(100 + n, rows[n][1]) for n in range(10)]
    result = dedup_lines(
        make_documents(spark, rows), min_lines, min_chars, piece_lines, len(rows) + 1
    ).collect()
    actual = Counter((row.doc_id, row.text, row.lines_removed) for row in result)
    assert actual == brute_force_line_dedup(rows, min_lines, min_chars, len(rows) + 1)


def test_keeps_frequent_short_footer_only_in_first_document(spark):
    footer = "Thanks for reading our letter."
    rows = [(n, f"Home\nstart {n}\n}}\nend {n}\n{footer}") for n in range(300)]
    text_by_id = {
        row.doc_id: row.text
        for row in drop_repeated_lines(make_documents(spark, rows)).collect()
    }
    assert text_by_id == {n: f"start {n}\n}}\nend {n}" for n in range(300)} | {
        0: rows[0][1]
    }


def test_short_lines_use_document_frequency_not_occurrence_count(spark):
    rows = [(1, "两\na\n三"), *[(2, "三\nb\n两\nc\n两")] * 2, (None, "d\n 三 ")]
    result = drop_repeated_lines(make_documents(spark, rows), min_documents=3).collect()
    assert Counter(row.text for row in result) == {
        "两\na\n三": 1,
        "b\n两\nc\n两": 2,
        "d": 1,
    }


def test_deduplicates_million_identical_lines_to_one(spark):
    (row,) = dedup_lines(
        make_documents(spark, [(1, "ho\n" * 1_000_000 + "end")])
    ).collect()
    assert (row.text, row.removed_runs) == ("ho\nend", [(1, 999_999)])


def test_keeps_first_occurrence_and_drops_emptied_documents(spark):
    docs = make_documents(
        spark,
        [
            (2, "new\na\nb\n\nc\nend"),
            (1, "a\nb\nc"),
            (3, "a\nb\nc\n"),
            (4, "a\nb"),
            (5, None),
        ],
    )
    deduped_docs = drop_repeated_lines(docs)
    assert deduped_docs.columns == docs.columns
    assert {row.doc_id: row.text for row in deduped_docs.collect()} == {
        1: "a\nb\nc",
        2: "new\nend",
        4: "a\nb",
        5: None,
    }
    assert "Python" not in deduped_docs._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
