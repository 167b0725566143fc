"""Jobs that run the corpus operators on Parquet tables. Existing output paths are never overwritten."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from marketlake.files import FileSystemClient
from marketlake.llm import (
    bpe,
    chat,
    language,
    licenses,
    line_dedup,
    mixing,
    passage_dedup,
    search,
    simhash,
    syncmers,
)
from marketlake.llm.queries import bpe_tokenizer, piece_vocabulary
from marketlake.session import apply_defaults


def train_languages(
    spark: SparkSession, documents: str, model: str, documents_per_language: int = 5000
) -> None:
    """Train a language identification model on labelled documents and save it to a file."""
    trained_model = language.train_language_model(
        _read_parquet(spark, documents), piece_vocabulary(spark), documents_per_language
    )
    trained_model.save(spark, model)


def identify_languages(
    spark: SparkSession, documents: str, model: str, output: str
) -> None:
    """Add each document's predicted language and its probability using a saved model."""
    language_model = language.LanguageModel.load(spark, model)
    language.identify_languages(
        _read_parquet(spark, documents), language_model
    ).write.parquet(output)


def train_licenses(
    spark: SparkSession, documents: str, model: str, background_paragraphs: int = 1500
) -> None:
    """Train a model to distinguish license notices from ordinary document text and save it to a file."""
    licenses.train_license_model(
        _read_parquet(spark, documents), background_paragraphs
    ).save(spark, model)


def scan_licenses(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    min_probability: float = 0.5,
) -> None:
    """Add the licenses detected in each document using a saved model."""
    license_model = licenses.LicenseModel.load(spark, model)
    licenses.scan_licenses(
        _read_parquet(spark, documents), license_model, min_probability
    ).write.parquet(output)


def dedup_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    min_lines: int = 3,
    min_chars: int = 50,
    min_documents: int = line_dedup.MIN_DOCUMENTS,
) -> None:
    """Deduplicate repeated line sequences, keeping the first occurrence, and drop documents with no other content."""
    deduped_df = line_dedup.drop_repeated_lines(
        _read_parquet(spark, documents), min_lines, min_chars, min_documents
    )
    _update_char_counts(deduped_df).write.parquet(output)


def dedup_passages(
    spark: SparkSession, documents: str, output: str, min_bytes: int = 400
) -> None:
    """Deduplicate repeated passages, keeping the first occurrence, and add the removed byte ranges."""
    deduped_df = passage_dedup.remove_repeated_passages(
        _read_parquet(spark, documents), min_bytes
    )
    text = when(
        col("text").isNotNull(), passage_dedup.decode_remaining_text(col("kept"))
    )
    _update_char_counts(deduped_df.withColumn("text", text).drop("kept")).write.parquet(
        output
    )


def dedup_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 4,
    radius: int = 4,
) -> None:
    """Remove near-duplicate documents, keeping the one with the smallest id in each group."""
    simhash.drop_near_duplicates(
        _read_parquet(spark, documents), shingle_words, radius
    ).write.parquet(output)


def fingerprint(
    spark: SparkSession, documents: str, output: str, k: int = 32, s: int = 8
) -> None:
    """Add each document's fingerprint: its closed syncmers of k bytes, selected by their s-byte substrings."""
    syncmers.with_fingerprints(
        _read_parquet(spark, documents), syncmers.Syncmers(k, s)
    ).write.parquet(output)


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    share: float = 1.0,
    max_passes: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> None:
    """Mix sources into equal-sized blocks, to be read by slot. Weights are a CSV file with the header source,weight."""
    docs = _read_parquet(spark, documents)
    weights_df = spark.read.csv(
        weights,
        "source string, weight double",
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    sizes = mixing.document_sizes(docs)
    targets = mixing.source_targets(sizes, weights_df, share, max_passes)
    mixing.mixed_blocks(
        docs, mixing.mix(sizes, targets, block_words, seed)
    ).write.parquet(output)


def format_chats(
    spark: SparkSession, conversations: str, output: str, template: str = "instruct"
) -> None:
    """Validate turn order and write formatted turns with loss masks. The template is instruct, chatml or a JSON file."""
    if template in chat.TEMPLATES:
        chat_format = chat.TEMPLATES[template], chat.ALTERNATING
    else:
        chat_format = chat.parse_chat_format(
            json.loads(FileSystemClient(spark, template).read_text(template))
        )
    chat.format_conversations(
        _read_parquet(spark, conversations), *chat_format
    ).write.parquet(output)


def encode(spark: SparkSession, documents: str, output: str) -> None:
    """Replace each document's text with its token ids."""
    bpe.with_tokens(_read_parquet(spark, documents), bpe_tokenizer(spark)).drop(
        "text"
    ).write.parquet(output)


def decode(spark: SparkSession, tokens: str, output: str) -> None:
    """Replace each row's token ids with the decoded text."""
    text = bpe_tokenizer(spark).decode(col("token_ids"))
    _read_parquet(spark, tokens).withColumn("text", text).drop(
        "token_ids"
    ).write.parquet(output)


def nearest(
    spark: SparkSession,
    queries: str,
    embeddings: str,
    output: str,
    k: int = 10,
    scale: int = 1024,
) -> None:
    """Find the top k embeddings by inner product for each query, excluding any with the query's own id."""
    queries_df, embeddings_df = (
        search.quantize(_read_parquet(spark, path), scale)
        for path in (queries, embeddings)
    )
    search.top_k(queries_df, embeddings_df, k).write.parquet(output)


JOBS = [
    train_languages,
    identify_languages,
    train_licenses,
    scan_licenses,
    dedup_lines,
    dedup_passages,
    dedup_documents,
    fingerprint,
    mix,
    format_chats,
    encode,
    decode,
    nearest,
]


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(path)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the updated text if the column exists."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
