"""Text models for review comments: low-score classification and topic modeling."""

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marketlake.functions.status import has_low_score, has_valid_score
from marketlake.functions.text import is_filled, words
from marketlake.functions.times import timestamp_literal
from marketlake.models.store import load_model, store_model
from marketlake.models.training import TRAIN_TEST_CUTOFF, positive_probability
from marketlake.operators.frames import create_local_df, union_all
from marketlake.operators.lineage import materialize, materialize_with_count
from marketlake.operators.ranking import max_row_per_key, top_per_key
from marketlake.sources.database import Database, open_database
from marketlake.sources.market import read_market

LOW_SCORE_MODEL = "low_score_text_model"
TOPIC_MODEL = "review_topics_model"
MESSAGE_COLUMN = "review_comment_message"

# Feature hashing keeps every term while bounding the size of both models, regardless of the number of reviews.
NUM_HASH_BUCKETS = 1 << 16

LABEL_TERMS = 6


def latest_comments(reviews: DataFrame) -> DataFrame:
    """Return the latest record with a message for each review id."""
    order_cols = [
        "review_answer_timestamp",
        "review_score",
        "review_creation_date",
        MESSAGE_COLUMN,
    ]
    return max_row_per_key(
        reviews.filter(is_filled(MESSAGE_COLUMN)).select("review_id", *order_cols),
        ["review_id"],
        order_cols,
    )


def with_term_features(comments: DataFrame) -> DataFrame:
    """Add `features`, a binary vector of the hashed unigrams and bigrams in the full message."""
    tokens = col("tokens")
    bigrams = zip_with(
        tokens, F.slice(tokens, 2, size(tokens)), lambda a, b: concat_ws(" ", a, b)
    )
    tokenized = comments.withColumn("tokens", words(MESSAGE_COLUMN)).withColumn(
        "terms", concat(tokens, bigrams)
    )
    hasher = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_BUCKETS,
        binary=True,
    )
    return hasher.transform(tokenized).drop("tokens", "terms")


def score_comments(lake: Database, comments: DataFrame) -> DataFrame:
    """Add `low_probability` to new comments using the saved model."""
    return _apply_score_model(
        load_model(lake, LOW_SCORE_MODEL, LogisticRegressionModel)[0], comments
    )


def _apply_score_model(
    model: LogisticRegressionModel, comments: DataFrame
) -> DataFrame:
    scored = model.transform(with_term_features(comments))
    return scored.select(
        *comments.columns, positive_probability().alias("low_probability")
    )


def low_score_text_model(
    spark: SparkSession,
    location: str,
    lake: str | None = None,
    cutoff: str = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Train on reviews created before `cutoff` and predict the probability of a score of 1 or 2 for the rest."""
    valid_reviews = (
        read_market(spark, location)
        .reviews.filter(has_valid_score())
        .dropna(subset="review_creation_date")
    )
    comments = materialize(
        latest_comments(valid_reviews).withColumn("is_low", has_low_score().cast("int"))
    )
    is_before_cutoff = col("review_creation_date") < timestamp_literal(cutoff)
    # One empty message per class acts as a weak prior, so the model can be fitted with little or no history.
    prior = create_local_df(
        spark, [("", 0), ("", 1)], f"{MESSAGE_COLUMN} string, is_low int"
    )
    labelled = union_all(
        [comments.filter(is_before_cutoff).select(prior.columns), prior]
    )
    examples = materialize(with_term_features(labelled).select("features", "is_low"))
    estimator = LogisticRegression(
        labelCol="is_low", maxIter=20, regParam=0.002, standardization=False
    )
    model = store_model(
        open_database(spark, lake), LOW_SCORE_MODEL, estimator.fit(examples)
    )
    return _apply_score_model(model, comments.filter(~is_before_cutoff)).select(
        "review_id", "is_low", "low_probability"
    )


def review_topics(
    spark: SparkSession,
    location: str,
    lake: str | None = None,
    topics: int = 8,
    passes: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Fit an LDA topic model on the comments and return each review's topic distribution.

    Returns one row per review and topic. Each review's `weight`s sum to 1, and `topic_terms` holds
    the topic's most distinctive words. Each of the `passes` training iterations draws a full-size
    sample with replacement, omitting about 37% of reviews, so a review is never sampled with
    probability `exp(-passes)`. Sampled reviews are not truncated, and every review gets a
    distribution whether or not it was sampled.
    """
    comments = latest_comments(read_market(spark, location).reviews)
    documents = _with_term_buckets(
        comments.select("review_id", words(MESSAGE_COLUMN).alias("terms"))
    )
    documents, non_empty_count = materialize_with_count(documents, size("terms") > 0)
    if not non_empty_count:
        fallback_topic = {"topic": lit(0), "topic_terms": lit(""), "weight": lit(1.0)}
        return documents.select("review_id").withColumns(fallback_topic)
    # Exclude empty hash buckets; otherwise their prior would dominate a small set of reviews.
    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="features", vocabSize=NUM_HASH_BUCKETS
    ).fit(documents)
    lda = LDA(
        k=topics, maxIter=passes, seed=seed, subsamplingRate=1.0, learningOffset=1.0
    )
    model = PipelineModel(
        [
            vectorizer,
            lda.fit(materialize(vectorizer.transform(documents).select("features"))),
        ]
    )
    labels = _topic_labels(model, documents)
    return _apply_topic_model(
        store_model(open_database(spark, lake), TOPIC_MODEL, model, labels=labels),
        labels,
        documents,
    )


def infer_topic_distribution(lake: Database, comments: DataFrame) -> DataFrame:
    """Infer topic weights for new comments using the saved model. Comments with no words get uniform weights."""
    model, metadata = load_model(lake, TOPIC_MODEL, PipelineModel)
    return _apply_topic_model(
        model,
        metadata["labels"],
        _with_term_buckets(comments.withColumn("terms", words(MESSAGE_COLUMN))),
    )


def _with_term_buckets(documents: DataFrame) -> DataFrame:
    return documents.withColumn("slots", transform("terms", _term_bucket))


def _term_bucket(term: Column) -> Column:
    return pmod(xxhash64(term), lit(NUM_HASH_BUCKETS)).cast("string")


def _topic_labels(model: PipelineModel, documents: DataFrame) -> list[str]:
    """Label each topic with terms that are frequent in it and rare in other topics."""
    vectorizer, lda = model.stages
    topic_matrix = lda.topicsMatrix().toArray()
    shares = (topic_matrix / topic_matrix.sum(axis=1, keepdims=True)).tolist()
    buckets = documents.sparkSession.createDataFrame(
        pa.table({"slot": vectorizer.vocabulary, "shares": shares})
    )
    term_counts = (
        documents.select(explode("terms").alias("term")).groupBy("term").count()
    )
    bucketed_terms = term_counts.join(
        broadcast(buckets), _term_bucket(col("term")) == col("slot")
    )
    term_topics = bucketed_terms.select(
        "term", "count", posexplode("shares").alias("topic", "share")
    )
    top_terms = top_per_key(
        term_topics,
        ["topic"],
        [desc(col("count") * col("share") ** 3), "term"],
        LABEL_TERMS,
    )
    rows = sorted(top_terms.select("topic", "place", "term").collect())
    return [
        " ".join(row.term for row in rows if row.topic == topic)
        for topic in range(topic_matrix.shape[1])
    ]


def _apply_topic_model(
    model: PipelineModel, labels: list[str], documents: DataFrame
) -> DataFrame:
    distribution = col("mix")
    return (
        model.transform(documents)
        .select("review_id", vector_to_array("topicDistribution").alias("mix"))
        .select(
            "review_id",
            (array_max(distribution) > 0).alias("known"),
            posexplode(distribution).alias("topic", "weight"),
        )
        .select(
            "review_id",
            "topic",
            lit(labels)[col("topic")].alias("topic_terms"),
            when(col("known"), col("weight"))
            .otherwise(1 / len(labels))
            .alias("weight"),
        )
    )
