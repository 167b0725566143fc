"""Mixing sources to target weights with a low-discrepancy schedule, in DataFrame operations alone.

Each source's documents are shuffled, anew for every pass over them, and the stream of their words is cut
into blocks of equal size. Slot t of the training order goes to the source in whose share of the
cumulative weights the t-th van der Corput point falls, and a source's n-th slot takes its n-th block. So
every stretch of the order, not only the whole, holds the sources in their proportions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    explode,
    greatest,
    inline,
    least,
    lit,
    lpad,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from marketlake.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    let,
    require_at_least,
    text_or_empty,
    join_document_attributes,
)
from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import materialize, materialize_with_metrics
from marketlake.operators.running import (
    group_sum,
    running_count,
    running_sum,
    with_window_measures,
)
from marketlake.session import shuffle_partitions

_DOCUMENT_COLUMNS = ["source", *DOCUMENT_KEY_COLUMNS]

# Points find their source by joining on cells of this many, since sources may be too many to broadcast.
_CELL_POINTS = 512


def document_sizes(docs: DataFrame) -> DataFrame:
    """The `size` in words of each document, with its `doc_id`, `source` and key. Runs a job when called.

    A null text has no words, and a null source is a source like any other. Rows equal in id, text and
    source are one document. No other column is read.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return materialize(
        docs.select("doc_id", "source", *document_key(), size.alias("size")).distinct()
    )


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point and with null last, the weights of `cycle` in turn."""
    sources = with_window_measures(
        sizes.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        place=running_count(),
    )
    weight = lit(list(cycle))[((col("place") - 1) % len(cycle)).cast("int")]
    return sources.select("source", weight.alias("weight"))


def source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_passes: int = 3
) -> DataFrame:
    """Each `source` with its `source_size` and the `target` number of words to take from it. Runs jobs when called.

    The sources divide `share` of all words by their `weight`; one without a positive weight gets none. No
    target exceeds `max_passes` times its source's size: the excess goes to the others, by weight, until none does.
    A source that is listed twice has the sum of its weights.
    """
    require_at_least(0, share=share, max_passes=max_passes)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    limit = max_passes * col("source_size")
    sources = with_window_measures(
        join_group_aggregates(
            totals,
            weights.groupBy("source").agg(F.sum("weight").alias("weight")),
            "source",
        ),
        [],
        [try_divide(limit, weight), "source"],
        words=group_sum("source_size"),
        weights=group_sum(weight),
        weights_so_far=running_sum(weight),
        limits_so_far=running_sum(when(weight > 0, limit).otherwise(0)),
    )
    # If just the sources before this one were full, a unit of weight would get this. The true level is the greatest.
    left_over = share * col("words") - (col("limits_so_far") - limit)
    level = when(
        weight > 0, left_over / (col("weights") - col("weights_so_far") + weight)
    )
    sources, level = materialize_with_metrics(sources, F.max(level))
    return sources.select(
        "source", "source_size", least(weight * (level or 0.0), limit).alias("target")
    )


def mix(
    sizes: DataFrame, targets: DataFrame, block_words: int = 2048, seed: int = 0
) -> DataFrame:
    """The training order, one row for each part of a document in a block. Runs jobs when called; reruns agree.

    Sort by `slot`, whose numbers have gaps, and `offset` in the block. A part is `words` words from
    `first_word`, counted from 0, of a document in its source's pass number `epoch`. A source gives its target,
    rounded to a word, so only its last block can be short. Documents without words are in no block.
    """
    require_at_least(1, block_words=block_words)
    quotas = targets.select(
        "source", "source_size", F.round("target").cast("long").alias("quota")
    ).filter("quota > 0")
    slots = schedule_blocks(
        quotas.select(
            "source",
            _integer_divide(col("quota") + block_words - 1, block_words).alias(
                "blocks"
            ),
        )
    )
    return join_group_aggregates(
        _split_into_blocks(sizes, quotas, block_words, seed),
        slots,
        ["source", "block"],
        "inner",
    )


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """The `slot` of every `block`, from 0, of sources that each have a number of `blocks`.

    The first 2^n van der Corput points are the multiples of 2^-n, in bit-reversed order. A source owns
    as many of them as it has blocks, and slots whose point lies past the last source stay empty.
    """
    shares = with_window_measures(sources, [], ["source"], end=running_sum("blocks"))
    shares, total = materialize_with_metrics(shares, F.max("end"))
    start = col("end") - col("blocks")
    cells = shares.withColumn(
        "cell", explode(_overlapping_cells(start, col("end"), _CELL_POINTS))
    )
    bits = max(1, ((total or 1) - 1).bit_length())
    points = (
        sources.sparkSession.range(2**bits)
        .toDF("slot")
        .withColumn("point", _reverse_bits(col("slot"), bits))
    )
    points = points.filter(col("point") < (total or 0)).withColumn(
        "cell", _integer_divide(col("point"), _CELL_POINTS)
    )
    slots = points.join(cells, "cell").filter(
        (col("point") >= start) & (col("point") < col("end"))
    )
    ranked = _with_running_total(
        slots.select("source", "slot"), lit(1), [col("slot")], bits
    )
    return ranked.select("slot", "source", (col("reached") - 1).alias("block"))


def with_sampled_word_counts(sizes: DataFrame, order: DataFrame) -> DataFrame:
    """`sizes` with the words that the training order has `taken` of each document, repeats counted."""
    taken = order.groupBy(*_DOCUMENT_COLUMNS).agg(F.sum("words").alias("taken"))
    return join_group_aggregates(sizes, taken, _DOCUMENT_COLUMNS).withColumn(
        "taken", coalesce("taken", lit(0))
    )


def mixed_documents(docs: DataFrame, order: DataFrame) -> DataFrame:
    """The rows of `docs`, whole and unchanged, each as many times as the training order takes it.

    A source's target ends inside one document, which counts if at least half of it is taken.
    """
    passes = order.groupBy(*_DOCUMENT_COLUMNS, "epoch", "size").agg(
        F.sum("words").alias("words")
    )
    taken = passes.filter(2 * col("words") >= col("size")).select(*_DOCUMENT_COLUMNS)
    return join_document_attributes(
        docs,
        taken,
        lambda rows, found: rows.filter(col("source").eqNullSafe(found["source"])),
        "inner",
    )


def mixed_blocks(docs: DataFrame, order: DataFrame) -> DataFrame:
    """The training order with its texts: each block's `slot`, `source`, number of `words` and `parts`.

    A part is the `text` of one document from its `first_word`, each word with the white space after it, so the
    parts of one pass spell the document from its first word on. Repeated rows give their parts once. A block
    is as large whatever its source, and no other columns than `doc_id`, `text` and `source` are read.
    """
    places = collect_list(struct("slot", "offset", "first_word", "words")).alias(
        "places"
    )
    spaced_words = regexp_extract_all(
        text_or_empty(), lit(WORD_PATTERN + WHITESPACE_PATTERN), 0
    )

    def filled(place: Column, words: Column) -> Column:
        first, count = (place[name].cast("int") for name in ("first_word", "words"))
        return place.withField("text", array_join(F.slice(words, first + 1, count), ""))

    def cut(rows: DataFrame, found: Column) -> DataFrame:
        parts = let(
            spaced_words,
            lambda words: transform(
                found["places"], lambda place: filled(place, words)
            ),
        )
        return rows.filter(col("source").eqNullSafe(found["source"])).select(
            "doc_id", "source", inline(parts)
        )

    parts = join_document_attributes(
        docs.select("doc_id", "text", "source"),
        order.groupBy(*_DOCUMENT_COLUMNS).agg(places),
        cut,
        "inner",
    )
    in_order = sort_array(
        collect_set(struct("offset", "doc_id", "first_word", "words", "text"))
    )
    words = aggregate(
        "parts.words", lit(0).cast("long"), lambda total, more: total + more
    ).alias("words")
    return (
        parts.groupBy("slot", "source")
        .agg(in_order.alias("parts"))
        .select("slot", "source", words, "parts")
    )


def _split_into_blocks(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Lay each source's shuffled passes end to end, up to its quota, and cut them at the borders of blocks."""
    epochs = explode(_overlapping_cells(lit(0), col("quota"), col("source_size")))
    passes = join_group_aggregates(
        sizes.filter("size > 0"), quotas, "source", "inner"
    ).withColumn("epoch", epochs)
    shuffled = [
        xxhash64(lit(seed), "epoch", *DOCUMENT_KEY_COLUMNS),
        *DOCUMENT_KEY_COLUMNS,
    ]
    stream = _with_running_total(passes, col("size"), shuffled, 64, "epoch")
    stream = stream.withColumn(
        "reached", col("reached") + col("epoch") * col("source_size")
    )
    start = col("reached") - col("size")
    end = least("reached", "quota")
    block_start = col("block") * block_words
    first = greatest(start, block_start)
    last = least(end, block_start + block_words)
    return (
        stream.filter(start < end)
        .withColumn("block", explode(_overlapping_cells(start, end, block_words)))
        .select(
            "doc_id",
            *_DOCUMENT_COLUMNS,
            "size",
            "epoch",
            "block",
            (first - block_start).alias("offset"),
            (first - start).alias("first_word"),
            (last - first).alias("words"),
        )
    )


def _with_running_total(
    rows: DataFrame, value: Column, order: list, bits: int, *apart: str
) -> DataFrame:
    """Add `reached`, the running sum of `value` within each source and the columns `apart`.

    The first key of `order` is spread evenly over `bits` bits. Its leading bits therefore cut a source of any size into
    even buckets, each of which is summed on its own and then raised by the total of the buckets before it.
    """
    leading = (4 * shuffle_partitions(rows.sparkSession)).bit_length()
    rows = rows.withColumn("bucket", shiftright(order[0], max(0, bits - leading)))
    group = ["source", *apart]
    bucket = ["source", *apart, "bucket"]
    before = F.sum("total").over(Window.partitionBy(*group).orderBy("bucket")) - col(
        "total"
    )
    offsets = (
        rows.groupBy(*bucket)
        .agg(F.sum(value).alias("total"))
        .select(*bucket, before.alias("before"))
    )
    within = F.sum(value).over(Window.partitionBy(*bucket).orderBy(*order))
    return (
        join_group_aggregates(rows, offsets, bucket)
        .withColumn("reached", col("before") + within)
        .drop("bucket", "before")
    )


def _overlapping_cells(start: Column, end: Column, width: Column | int) -> Column:
    """The numbers of the cells of `width` that the range from `start` up to `end` touches."""
    return sequence(_integer_divide(start, width), _integer_divide(end - 1, width))


def _integer_divide(value: Column, by: Column | int) -> Column:
    return call_function("div", value.cast("long"), lit(by).cast("long"))


def _reverse_bits(value: Column, bits: int) -> Column:
    return conv(reverse(lpad(F.bin(value), bits, "0")), 2, 10).cast("long")
