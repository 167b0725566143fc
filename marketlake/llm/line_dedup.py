"""Deleting later copies of repeated runs of lines, in DataFrame operations alone.

Every line that occurs more than once gets an id. A line that occurs once is in no repeated run, so
it cuts its document into stretches of ids, and identical stretches are taken once. Over these
a suffix array is built. Each interval of it whose LCP values reach some depth lists all places where one run
starts, and the least of those values is that run's maximal length. All places but the first are later copies.

A long stretch is cut into pieces that overlap by just under `min_lines`. Every line of a run that counts is then
in such a run within one piece, so the result is the same for any `piece_lines`, while that number bounds
the rounds of doubling and the suffixes that have to meet in one task.

A shorter run counts if many documents share it. They then share each of its lines too, so such runs are
found line by line, by counting documents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marketlake.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    let,
    require_at_least,
    text_or_empty,
    join_document_attributes,
)
from marketlake.llm.line_suffixes import SUFFIX_ORDER, sorted_suffixes
from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import materialize, materialize_result
from marketlake.operators.running import running_sum, with_window_measures

CHUNK_LINES = 250
MIN_DOCUMENTS = 20

_WHITE_SPACE = " \t\x0b\x0c\r"
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_LINE_HASH_COLUMNS = ["hash", "second_hash"]


def dedup_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 50,
    piece_lines: int = CHUNK_LINES,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Delete from each `text` every run of lines that also starts earlier in the corpus. Runs jobs when called.

    A run counts if it has `min_lines` lines or `min_chars` characters. So does a line of any length that
    `min_documents` documents share, such as a footer, if it has a letter or a digit: a lone `}` stays.
    Earlier means in a document with a smaller id, or further up in the same one. Runs never cross
    documents and are judged on the input. Lines are compared without outer white space. Blank lines
    are passed over, and are deleted where the lines on both sides of them are.

    Returns all rows with the shortened `text`, and with `removed_runs` (`first` and `last` line, from 0)
    and `lines_removed` added or replaced. A null text stays null; one that loses all lines is empty. Rows
    equal in id and text are one document and get the same result; documents without an id come last.
    """

    def shortened(rows: DataFrame, found: Column) -> DataFrame:
        runs = coalesce(found["runs"], array())
        count = aggregate(
            runs, lit(0), lambda total, run: total + run["last"] - run["first"] + 1
        )
        return rows.withColumns(
            {
                "text": _remove_line_runs(found["runs"]),
                "removed_runs": runs,
                "lines_removed": count,
            }
        )

    return join_document_attributes(
        docs,
        find_duplicate_runs(docs, min_lines, min_chars, piece_lines, min_documents),
        shortened,
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 50,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """The rows with their `text` as `dedup_lines` leaves it, but for those of which it leaves only white space."""

    def shortened(rows: DataFrame, found: Column) -> DataFrame:
        rows = rows.withColumn("text", _remove_line_runs(found["runs"]))
        return rows.filter(
            found["runs"].isNull() | (btrim("text", lit(_WHITE_SPACE + "\n")) != "")
        )

    return join_document_attributes(
        docs,
        find_duplicate_runs(docs, min_lines, min_chars, min_documents=min_documents),
        shortened,
    )


def find_duplicate_runs(
    docs: DataFrame,
    min_lines: int,
    min_chars: int,
    piece_lines: int = CHUNK_LINES,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Per document with any, the maximal `runs` of lines to delete, in order."""
    require_at_least(
        1, min_lines=min_lines, piece_lines=piece_lines, min_documents=min_documents
    )

    def find() -> DataFrame:
        lines = materialize(_hash_lines(docs, min_chars))
        pieces = materialize_result(
            lambda: _chunk_lines(_repeated_lines(lines), piece_lines, min_lines - 1)
        )
        place = struct(*DOCUMENT_KEY_COLUMNS, col("numbers")[0].alias("number"))
        # Numbered in corpus order, so that of two suffixes the one with the smaller numbers is the earlier.
        sequences = materialize(
            pieces.groupBy("symbols", "chars_before")
            .agg(F.min(place).alias("place"))
            .orderBy("place")
            .withColumn("sequence", monotonically_increasing_id())
        )
        spans = _find_duplicate_spans(sequences, min_lines, min_chars, piece_lines)
        known = sequences.join(spans, "sequence", "left").select(
            "symbols", "place", "spans"
        )
        size = F.size("symbols")
        long_enough = (size >= min_lines) | (
            element_at("chars_before", -1) >= min_chars
        )
        everything = array(struct(lit(0).alias("start"), size.alias("end")))
        deleted = when(place == col("place"), col("spans")).when(
            long_enough, everything
        )
        found = pieces.join(known, "symbols").select(
            *DOCUMENT_KEY_COLUMNS,
            explode(transform(deleted, _to_document_span)).alias("span"),
        )
        found = found.unionByName(_find_boilerplate_spans(lines, min_documents))
        listed = found.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            collect_list("span").alias("spans")
        )
        return listed.select(
            *DOCUMENT_KEY_COLUMNS,
            _merge_spans(col("spans"), "first", "last").alias("runs"),
        )

    return materialize_result(find)


def _to_document_span(span: Column) -> Column:
    """A piece's span by its `start` and `end` among the lines that are not blank, and its `first` and `last` line."""
    start = span["start"]
    end = span["end"]
    numbers = col("numbers")
    return struct(
        (col("position") + start).alias("start"),
        (col("position") + end).alias("end"),
        numbers[start].alias("first"),
        numbers[end - 1].alias("last"),
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each line that is not blank: its `position` among those, its `number` among all, its `chars` and its hashes.

    A `phrase` has a letter or a digit, but is too short to count by its length alone.
    """
    line = col("line")
    numbered = transform(
        split(text_or_empty(), "\n"),
        lambda text, number: struct(
            number.alias("number"), btrim(text, lit(_WHITE_SPACE)).alias("text")
        ),
    )
    filled = F.filter(numbered, lambda entry: entry["text"] != "")
    chars = length(line["text"])
    return (
        docs.select(*document_key(), filled.alias("lines"))
        .select(
            *DOCUMENT_KEY_COLUMNS, posexplode_outer("lines").alias("position", "line")
        )
        .filter(line.isNotNull())
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "position",
            "line.number",
            chars.alias("chars"),
            ((chars < min_chars) & line["text"].rlike(_LETTER_OR_DIGIT)).alias(
                "phrase"
            ),
            xxhash64(line["text"]).alias("hash"),
            xxhash64(lit(1), line["text"]).alias("second_hash"),
        )
    )


def _find_boilerplate_spans(lines: DataFrame, min_documents: int) -> DataFrame:
    """The `span`, as of `_in_document`, of all copies but the first of each phrase that enough documents share."""
    phrases = lines.filter("phrase")
    position = col("position")
    number = col("number")
    place = struct(*DOCUMENT_KEY_COLUMNS, "position")
    common = materialize(
        phrases.groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            count_distinct(*DOCUMENT_KEY_COLUMNS).alias("documents"),
            F.min(place).alias("earliest"),
        )
        .filter(col("documents") >= min_documents)
    )
    span = struct(
        position.alias("start"),
        (position + 1).alias("end"),
        number.alias("first"),
        number.alias("last"),
    )
    return (
        phrases.join(common, _LINE_HASH_COLUMNS)
        .filter(place != col("earliest"))
        .select(*DOCUMENT_KEY_COLUMNS, span.alias("span"))
    )


def _repeated_lines(lines: DataFrame) -> DataFrame:
    """The lines that recur, each with an id as `symbol` in place of its hashes."""
    repeated = lines.groupBy(*_LINE_HASH_COLUMNS).count().filter("count > 1")
    ids = materialize(
        repeated.select(
            *_LINE_HASH_COLUMNS, monotonically_increasing_id().alias("symbol")
        )
    )
    return (
        lines.join(ids, _LINE_HASH_COLUMNS)
        .drop(*_LINE_HASH_COLUMNS)
        .repartition(*DOCUMENT_KEY_COLUMNS)
        .distinct()
    )


def _chunk_lines(lines: DataFrame, piece_lines: int, overlap: int) -> DataFrame:
    """Cut each stretch of consecutive lines into pieces, each of which also gets the `overlap` lines after it.

    A piece has the `position` of its first line, and the `symbols`, `numbers` and `chars_before` of all.
    """
    stretch = col("position") - row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("position")
    )
    in_stretch = (
        row_number().over(
            Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "stretch").orderBy("position")
        )
        - 1
    )
    earliest, own = (
        floor(greatest(col("index") - back, lit(0)) / piece_lines)
        for back in (overlap, 0)
    )
    piece = [*DOCUMENT_KEY_COLUMNS, "stretch", "piece"]
    return (
        lines.withColumn("stretch", stretch)
        .withColumn("index", in_stretch)
        .withColumn("piece", explode(sequence(earliest, own)))
        .withColumn(
            "chars", F.sum("chars").over(Window.partitionBy(*piece).orderBy("position"))
        )
        .groupBy(*piece)
        .agg(
            F.min("position").alias("position"),
            sort_array(collect_list(struct("number", "symbol", "chars"))).alias(
                "lines"
            ),
        )
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "position",
            col("lines.symbol").alias("symbols"),
            col("lines.number").alias("numbers"),
            array_prepend("lines.chars", lit(0).cast("long")).alias("chars_before"),
        )
    )


def _find_duplicate_spans(
    sequences: DataFrame, min_lines: int, min_chars: int, piece_lines: int
) -> DataFrame:
    """Per sequence, the maximal `spans` of it that later copies of long enough runs cover."""
    copies = _find_duplicate_suffixes(
        sorted_suffixes(sequences), min_lines, piece_lines
    )
    longest = copies.groupBy("sequence", col("offset").alias("start")).agg(
        F.max("end").alias("end")
    )
    listed = longest.groupBy("sequence").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    chars = col("chars_before")

    def long_enough(span: Column) -> Column:
        return (span["end"] - span["start"] >= min_lines) | (
            chars[span["end"]] - chars[span["start"]] >= min_chars
        )

    measured = listed.join(sequences.select("sequence", "chars_before"), "sequence")
    return measured.select(
        "sequence", let(F.filter("spans", long_enough), _merge_spans).alias("spans")
    )


def _find_duplicate_suffixes(
    suffixes: DataFrame, min_lines: int, piece_lines: int
) -> DataFrame:
    """The suffixes that are not the earliest of an LCP interval, with the `end` of the run that its members share.

    Intervals are taken at each depth up to `min_lines`. Those nested deeper hold no line that these miss.
    A suffix that starts in a piece's overlap is no member: the next piece holds the same place, and is no copy of it.
    """
    depths = range(1, min_lines + 1)
    borders = {
        f"interval_{depth}": running_sum((col("lcp") < depth).cast("int"))
        for depth in depths
    }
    numbered = with_window_measures(suffixes, [], SUFFIX_ORDER, **borders)
    members = materialize(numbered.drop("ranks", "symbol")).select(
        "sequence",
        "offset",
        "lcp",
        posexplode(array(*borders)).alias("below", "interval"),
    )
    interval = ["below", "interval"]
    place = when(col("offset") < piece_lines, struct("sequence", "offset"))
    runs = members.groupBy(*interval).agg(
        F.min(when(col("lcp") > col("below"), col("lcp"))).alias("lines"),
        F.min(place).alias("earliest"),
    )
    copies = join_group_aggregates(
        members, runs.filter("lines IS NOT NULL"), interval, "inner"
    ).filter(place != col("earliest"))
    return copies.select(
        "sequence", "offset", (col("offset") + col("lines")).alias("end")
    )


def _merge_spans(spans: Column, low: str = "start", high: str = "end") -> Column:
    """The maximal runs that spans cover: with starts and ends each sorted, a gap is an end before the next start.

    The runs are given by the fields `low` and `high`, which have to rise with `start` and with `end`.
    """

    def merged(starts: Column, ends: Column) -> Column:
        def gap_before(index: Column) -> Column:
            return coalesce(get(ends, index - 1) < get(starts, index), lit(True))

        opening = F.filter(sort_array(spans[low]), lambda _, index: gap_before(index))
        closing = F.filter(
            sort_array(spans[high]), lambda _, index: gap_before(index + 1)
        )
        return zip_with(
            opening,
            closing,
            lambda start, end: struct(start.alias(low), end.alias(high)),
        )

    return let(
        sort_array(spans["start"]),
        lambda a: let(sort_array(spans["end"]), lambda b: merged(a, b)),
    )


def _remove_line_runs(runs: Column) -> Column:
    """The column `text` without the given runs of lines, or as it is if `runs` is null."""

    def kept(lines: Column) -> Column:
        starts = array_prepend(transform(runs, lambda run: run["last"] + 1), 0)
        ends = array_append(runs["first"], F.size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return when(runs.isNull(), col("text")).otherwise(
        array_join(let(split("text", "\n"), kept), "\n")
    )
