"""A suffix array with its LCP array over many sequences of numbers, in DataFrame operations alone.

A suffix is a `sequence` and an `offset` in it. It is sorted by prefix doubling (Manber and Myers,
1993): its rank by its first 2w symbols follows from its own rank by w and that of the suffix w further on.
Windows run over one sequence or one range of the array, so a frequent symbol is spread like any other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    element_at,
    explode,
    lag,
    last,
    lead,
    least,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    zip_with,
)

from marketlake.operators.frames import union_all
from marketlake.operators.lineage import materialize, materialize_with_count
from marketlake.operators.running import previous_non_null, with_window_measures

# Sorting by these columns gives the suffix array.
SUFFIX_ORDER = ["ranks", "sequence", "offset"]

_SUFFIX_KEY = ["sequence", "offset"]


def sorted_suffixes(sequences: DataFrame) -> DataFrame:
    """Every suffix of the arrays `symbols`, each of which has a distinct `sequence` number. Runs jobs when called.

    Returns `sequence`, `offset`, the first `symbol`, its `ranks` after each round of doubling, and
    `lcp`, the number of symbols that it shares with the suffix before it in `SUFFIX_ORDER`.
    Symbols must not be negative.
    """
    spread = sequences.select(
        "sequence", size("symbols").alias("size"), posexplode("symbols")
    )
    symbols = spread.selectExpr(
        "sequence", "pos AS offset", "col AS symbol", "size - pos AS rest"
    )
    return _with_lcp(_rank_suffixes(symbols), symbols)


def _rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Add `ranks`. A sequence leaves the doubling as soon as none of its suffixes can change places any more."""
    along = Window.partitionBy("sequence").orderBy("offset")
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    columns = [*symbols.columns, "ranks"]
    rank = element_at("ranks", -1)
    suffixes = symbols.withColumns({"ranks": array("symbol"), "tied": col("rest") > 1})
    settled, width, ties = [], 1, True
    while ties:
        halves = rank.alias("head"), lead(rank, width, -1).over(along).alias("tail")
        paired = materialize(
            suffixes.select(*columns, *halves, F.max("tied").over(whole).alias("open"))
        )
        settled.append(paired.filter("NOT open").select(*columns))
        width *= 2
        # The new ranks only have to rise with the order, so any numbering of the sorted pairs will do, once stored.
        pairs = paired.filter("open").groupBy("head", "tail")
        names, ties = materialize_with_count(
            pairs.agg(((count("*") > 1) & (F.max("rest") > width)).alias("tied"))
            .orderBy("head", "tail")
            .withColumn("rank", monotonically_increasing_id()),
            col("tied"),
        )
        suffixes = paired.filter("open").join(names, ["head", "tail"])
        suffixes = suffixes.withColumn("ranks", array_append("ranks", col("rank")))
    return union_all([*settled, suffixes.select(*columns)])


def _with_lcp(suffixes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add `lcp`, comparing symbols only for the irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).

    If the suffixes one symbol earlier are neighbours too, the value is theirs less one. The other
    values add up to O(n log n), and the ranks fix each of them to within a factor of two.
    """
    along = Window.partitionBy("sequence").orderBy("offset")
    before = col("before")
    rows = with_window_measures(
        suffixes,
        [],
        SUFFIX_ORDER,
        before=previous_non_null(struct(*_SUFFIX_KEY, "symbol", "rest", "ranks")),
    )
    rows = rows.withColumn("before", when(before["symbol"] == col("symbol"), before))
    diagonal = struct(
        before["sequence"].alias("sequence"),
        (before["offset"] - col("offset")).alias("shift"),
    )
    reducible = before.isNotNull() & lag(diagonal).over(along).eqNullSafe(diagonal)
    sure = _shared_width(col("ranks"), before["ranks"])
    most = least("rest", before["rest"])
    rows = materialize(
        rows.select(
            *_SUFFIX_KEY,
            "symbol",
            "ranks",
            diagonal.alias("other"),
            when(before.isNull(), 0).when(~reducible, least(sure, most)).alias("least"),
            when(before.isNull(), 0)
            .when(~reducible, least(2 * sure - 1, most))
            .alias("most"),
        )
    )
    steps = rows.filter("least < most").withColumn(
        "step", explode(F.sequence("least", col("most") - 1))
    )
    here = col("offset") + col("step")
    steps = _with_symbol(steps, symbols, col("sequence"), here, "mine")
    steps = _with_symbol(
        steps, symbols, col("other.sequence"), here + col("other.shift"), "theirs"
    )
    mismatches = (
        steps.filter("mine != theirs")
        .groupBy(*_SUFFIX_KEY)
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = last(
        col("offset") + coalesce("mismatch", "most"), ignorenulls=True
    ).over(along)
    return rows.join(mismatches, _SUFFIX_KEY, "left").select(
        *_SUFFIX_KEY, "symbol", "ranks", (match_end - col("offset")).alias("lcp")
    )


def _shared_width(ranks: Column, other_ranks: Column) -> Column:
    """The width of the last round of doubling in which two suffixes with the same first symbol still tied."""
    rounds = size(
        F.filter(zip_with(ranks, other_ranks, lambda a, b: a == b), lambda tied: tied)
    )
    return F.pow(2, rounds - 1).cast("int")


def _with_symbol(
    rows: DataFrame, symbols: DataFrame, sequence: Column, offset: Column, name: str
) -> DataFrame:
    found = symbols.select(*_SUFFIX_KEY, "symbol").toDF(
        "at_sequence", "at_offset", name
    )
    there = (sequence == col("at_sequence")) & (offset == col("at_offset"))
    return rows.join(found, there).drop("at_sequence", "at_offset")
