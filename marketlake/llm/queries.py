"""Queries that apply the operators, with production settings, to the corpus tables at a given location."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from marketlake.llm import (
    bpe,
    language,
    licenses,
    line_dedup,
    mixing,
    passage_dedup,
    search,
    simhash,
)
from marketlake.llm.corpus import read_table, text_bytes
from marketlake.llm.lattice import Vocabulary
from marketlake.operators.joins import join_group_aggregates

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "byte_bpe_multi_50k.tiktoken"


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and report the lines removed per document."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, location, "documents"))
    return deduplicated.select("doc_id", "text", "lines_removed", "removed_runs")


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Return the license families detected in each document and the paragraphs that mention them."""
    docs = read_table(spark, location, "documents")
    scanned = licenses.scan_licenses(docs, licenses.train_license_model(docs))
    return scanned.select("doc_id", "license", "licenses", "findings")


def simhash_components(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and the minimum id in its connected component (Hamming distance <= 4)."""
    components = simhash.near_duplicates(
        read_table(spark, location, "documents"), shingle_words=4, radius=4
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. One fifth of the documents are `held_out` from training for evaluation."""
    docs = read_table(spark, location, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    model = language.train_language_model(
        docs.filter(~held_out), piece_vocabulary(spark, tokenizer_dir)
    )
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 10 other vectors by integer inner product for each vector whose id is divisible by 100."""
    vectors = search.quantize(read_table(spark, location, "embeddings"), scale=1024)
    return search.top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Return per-document statistics from removing every occurrence of any repeated 400-byte substring."""
    docs = read_table(spark, location, "documents")
    byte_count = length(text_bytes()).cast("long")
    return passage_dedup.remove_repeated_passages(
        docs, min_bytes=400, keep_first=False
    ).select(
        "doc_id",
        byte_count.alias("n_bytes"),
        (byte_count - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        _sha256(col("kept")).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's sampled word count for a mix with cyclic source weights 1, 2, 3 and up to three epochs."""
    sizes = mixing.document_sizes(read_table(spark, location, "documents"))
    targets = mixing.source_targets(
        sizes, mixing.cyclic_weights(sizes, (1, 2, 3)), share=1.0, max_passes=3
    )
    sampled_counts = mixing.with_sampled_word_counts(sizes, mixing.mix(sizes, targets))
    return join_group_aggregates(sampled_counts, targets, "source").select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def token_round_trip(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, location, "documents")
    return bpe.with_tokens(
        docs, bpe_tokenizer(spark, tokenizer_dir), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        _sha256(col("token_ids")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def bpe_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    return bpe.Tokenizer(spark, _tokenizer_path(tokenizer_dir, BPE_FILE))


def piece_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    return language.load_vocabulary(spark, _tokenizer_path(tokenizer_dir, PIECES_FILE))


def _tokenizer_path(directory: str | None, filename: str) -> str:
    """Return the URI of a file in `directory` (default: `$TOKENIZER_DIR`). Paths without a scheme are treated as local."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    return (
        f"{directory}/{filename}"
        if "://" in directory
        else f"file://{Path(directory, filename).resolve()}"
    )


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
