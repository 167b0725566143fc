"""Corpus preprocessing pipeline: language filtering, deduplication, source mixing and tokenization.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <output folder>

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. One table per stage is
written to the output directory. Rerun the same command to resume an interrupted run.
"""

import hashlib
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from marketlake.llm import bpe, language, line_dedup, mixing, simhash
from marketlake.llm.corpus import read_table
from marketlake.llm.queries import bpe_tokenizer, piece_vocabulary
from marketlake.operators.frames import create_local_df
from marketlake.operators.lineage import materialize_result, scratch_scope
from marketlake.session import apply_defaults, build_session
from marketlake.sources.database import open_database


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with a low language score.

    Documents with null text or no letters are dropped. The result is empty if no document is labelled.
    """
    model = language.train_language_model(docs, piece_vocabulary(apply_defaults(spark)))
    return language.filter_by_language_score(docs, model, min_score=0.5)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence, and drop emptied documents. Null texts are kept."""
    apply_defaults(spark)
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    apply_defaults(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match cyclic source weights of 1, 2, 3. Texts without words are dropped."""
    apply_defaults(spark)
    sizes = mixing.document_sizes(docs)
    targets = mixing.source_targets(
        sizes, mixing.cyclic_weights(sizes, (1, 2, 3)), share=1.0, max_passes=3
    )
    return mixing.mixed_documents(docs, mixing.mix(sizes, targets))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token ids and flag whether it round-trips. Null text is treated as empty."""
    encoded = bpe.with_tokens(docs, bpe_tokenizer(apply_defaults(spark)), decode=True)
    round_trip = col("decoded") == coalesce("text", lit(""))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each result is materialized as Parquet and deleted once the next is written."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def run_with_checkpoints(spark: SparkSession, corpus: str, output: str) -> DataFrame:
    """Like `run`, but checkpoint each stage as a table under `output` and report its row counts and path.

    A table built from the same input files is `reused`, so completed stages are not rerun after an interruption.
    Inputs are fingerprinted by path only: a file overwritten in place is not detected as a change.
    """
    database = open_database(spark, output)
    docs = read_table(spark, corpus, "documents")
    report_rows = []
    for name, stage in STAGES:
        metadata = {
            "input": hashlib.sha256(
                "\n".join(sorted(docs.inputFiles())).encode()
            ).hexdigest()
        }
        if not (reused := database.notes(name) == metadata):
            with scratch_scope():
                database.write(name, stage(spark, docs, corpus), notes=metadata)
        rows_in, docs = docs.count(), database.read(name)
        report_rows.append(
            (
                name,
                reused,
                rows_in,
                docs.count(),
                f"{database.root}/{database.folders(name)[0]}",
            )
        )
    return create_local_df(
        spark,
        report_rows,
        "stage string, reused boolean, rows_in long, rows_out long, folder string",
    )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run_with_checkpoints(build_session(), *sys.argv[1:]).show(truncate=False)
