"""Prediction of delivery duration and late delivery at purchase time.

Both models are linear in the features known at checkout, plus target encodings: the maximum over the
order's sellers, the maximum over its routes, and that of its calendar day. Seller cardinality is too high
for per-seller coefficients, so the encoding statistics are stored in a lake table alongside the model.
"""

import sys
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    concat,
    count,
    date_format,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
)

from marketlake.functions.geo import great_circle_km
from marketlake.functions.numbers import zero_if_null
from marketlake.functions.text import normalize_state_code
from marketlake.functions.times import (
    calendar_days,
    as_date,
    days_between,
    timestamp_literal,
)
from marketlake.models.store import load_model, store_model
from marketlake.models.training import (
    TRAIN_TEST_CUTOFF,
    feature_vector,
    positive_probability,
    add_prior_examples,
)
from marketlake.operators.lineage import materialize
from marketlake.plans.by_order import distinct_items
from marketlake.plans.geography import with_coordinates, materialize_zip_centroids
from marketlake.plans.sales import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    dated_orders,
)
from marketlake.sources.database import Database, open_database
from marketlake.sources.market import Market, read_market

LATE_MODEL = "late_delivery_model"
DAYS_MODEL = "delivery_days_model"

# Columns to target-encode, and the pseudo-count of orders used to shrink each encoding towards the global mean.
TARGET_ENCODING_KEYS = ("seller", "route", "calendar_day")
TARGET_ENCODING_SHRINKAGE = 20

_ORDER_COLUMNS = ["order_id", PURCHASED_AT, ESTIMATED_DELIVERY_AT, DELIVERED_AT]


def checkout_facts(market: Market, with_distance: bool = False) -> DataFrame:
    """Return the attributes known at checkout per dated order and seller, plus the delivery time as the outcome.

    An order without items yields one row. Duplicate item rows do not affect the result.
    """
    sellers_df = market.sellers
    customers_df = market.customers
    distance_km = lit(None).cast("double")
    if with_distance:
        centroids_df = materialize_zip_centroids(market.geolocation)
        sellers_df = with_coordinates(sellers_df, "seller", centroids_df)
        customers_df = with_coordinates(customers_df, "customer", centroids_df)
        distance_km = great_circle_km(
            "seller_lat", "seller_lng", "customer_lat", "customer_lng"
        )
    order_sellers_df = (
        distinct_items(market, "seller_id", "freight_value")
        .groupBy("order_id", "seller_id")
        .agg(count("*").alias("items"), F.sum("freight_value").alias("freight_value"))
        .join(sellers_df, "seller_id", "left")
    )
    origin = normalize_state_code("seller_state")
    destination = normalize_state_code("customer_state")
    return (
        dated_orders(market)
        .join(customers_df, "customer_id", "left")
        .join(order_sellers_df, "order_id", "left")
        .select(
            "order_id",
            PURCHASED_AT,
            ESTIMATED_DELIVERY_AT,
            DELIVERED_AT,
            col("seller_id").alias("seller"),
            concat(origin, lit(">"), destination).alias("route"),
            date_format(as_date(PURCHASED_AT), "MM-dd").alias("calendar_day"),
            (origin == destination).alias("same_state"),
            col("freight_value").cast("double").alias("freight"),
            distance_km.alias("km"),
            "items",
        )
    )


@dataclass(frozen=True)
class DeliveryModel:
    """A fitted linear model with its target encoding statistics (`records`)."""

    fitted: Model
    records: DataFrame

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        estimator: Estimator,
        prior_labels: list[float],
        lake: Database,
        name: str,
    ) -> "DeliveryModel":
        """Fit the model on `checkout_facts` rows that have a `label`, and save it under `name`.

        Uses leave-one-out target encoding, because leaking an example's own label would make the
        model overfit to the encodings.
        """
        label_mean = (
            train_df.select("order_id", "label").distinct().agg(avg("label")).first()[0]
            or 0.0
        )
        train_df = train_df.withColumn("surprise", col("label") - label_mean)
        encoding_stats_df = lake.write(
            f"{name}_records",
            train_df.unpivot(
                ["order_id", "surprise"], list(TARGET_ENCODING_KEYS), "kind", "key"
            )
            .dropna(subset="key")
            .distinct()
            .groupBy("kind", "key")
            .agg(F.sum("surprise").alias("surprises"), count("*").alias("orders")),
        )
        features_df = _with_features(
            train_df, encoding_stats_df, own_surprise=col("surprise"), own_orders=1
        )
        model = estimator.fit(
            add_prior_examples(
                features_df,
                prior_labels,
                len(_checkout_features()) + len(TARGET_ENCODING_KEYS),
            )
        )
        return cls(store_model(lake, name, model), encoding_stats_df)

    @classmethod
    def load(cls, lake: Database, name: str) -> "DeliveryModel":
        model_class = {
            LATE_MODEL: LogisticRegressionModel,
            DAYS_MODEL: LinearRegressionModel,
        }[name]
        return cls(load_model(lake, name, model_class)[0], lake.read(f"{name}_records"))

    def score(self, facts_df: DataFrame) -> DataFrame:
        """Score `checkout_facts` rows, returning one row per order with its timestamps and the model output."""
        return self.fitted.transform(
            _with_features(facts_df, self.records, own_surprise=lit(0.0), own_orders=0)
        )


def _checkout_features() -> list[Column]:
    """Return order-level feature aggregates, each followed by an indicator for missing or invalid values."""
    estimated_days = days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT)
    base_features = [
        when(estimated_days >= 0, log1p(estimated_days)),
        when(F.sum("freight") > 0, log1p(F.sum("freight"))),
        log(F.sum("items")),
        sqrt(F.max("km")),
        bool_and("same_state").cast("double"),
    ]
    return [
        feature for column in base_features for feature in (column, column.isNull())
    ]


def _with_features(
    facts_df: DataFrame,
    encoding_stats_df: DataFrame,
    own_surprise: Column,
    own_orders: int,
) -> DataFrame:
    target_encodings = []
    for key_col in TARGET_ENCODING_KEYS:
        key_stats_df = encoding_stats_df.filter(col("kind") == key_col).select(
            col("key").alias(key_col),
            struct("surprises", "orders").alias(f"{key_col}_record"),
        )
        facts_df = facts_df.join(key_stats_df, key_col, "left")
        residual_sum = col(f"{key_col}_record.surprises")
        order_count = col(f"{key_col}_record.orders")
        target_encodings.append(
            F.max(
                zero_if_null(
                    (residual_sum - own_surprise)
                    / (order_count - own_orders + TARGET_ENCODING_SHRINKAGE)
                )
            )
        )
    by_order = facts_df.groupBy(*_ORDER_COLUMNS, *{"label"} & {*facts_df.columns})
    return by_order.agg(
        feature_vector(*_checkout_features(), *target_encodings).alias("features")
    )


def predicted_days() -> Column:
    """Convert the log-scale prediction to days, clamped to a finite, non-negative value."""
    return least(greatest(expm1("prediction"), lit(0.0)), lit(sys.float_info.max))


def late_delivery_model(
    spark: SparkSession,
    location: str,
    lake: str | None = None,
    cutoff: str = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Train on orders delivered before `cutoff` and predict the late delivery probability of each later order."""
    is_late = (calendar_days(ESTIMATED_DELIVERY_AT, DELIVERED_AT) > 0).cast("int")
    facts_df = materialize(checkout_facts(read_market(spark, location)))
    train_df, test_df = _train_test_split(facts_df, is_late.cast("double"), cutoff)
    estimator = LogisticRegression(maxIter=25, regParam=0.001, tol=1e-4)
    model = DeliveryModel.train(
        train_df, estimator, [0.0, 1.0], open_database(spark, lake), LATE_MODEL
    )
    scored_df = model.score(test_df)
    return scored_df.select(
        "order_id",
        is_late.alias("is_late"),
        positive_probability().alias("late_probability"),
    )


def delivery_days_model(
    spark: SparkSession,
    location: str,
    lake: str | None = None,
    cutoff: str = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Train on orders delivered before `cutoff` and predict the days to delivery for each later order.

    Fitting on a log scale targets the median, which keeps the absolute error low.
    """
    actual_days = when(
        col(DELIVERED_AT) >= col(PURCHASED_AT), days_between(PURCHASED_AT, DELIVERED_AT)
    )
    facts_df = materialize(
        checkout_facts(read_market(spark, location), with_distance=True)
    )
    train_df, test_df = _train_test_split(facts_df, log1p(actual_days), cutoff)
    estimator = LinearRegression(solver="normal", regParam=0.001)
    model = DeliveryModel.train(
        train_df, estimator, [2.0], open_database(spark, lake), DAYS_MODEL
    )
    scored_df = model.score(test_df)
    return scored_df.select(
        "order_id",
        actual_days.alias("actual_days"),
        predicted_days().alias("predicted_days"),
    )


def _train_test_split(
    facts_df: DataFrame, label: Column, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split into labelled orders delivered before the cutoff and orders placed at or after it."""
    purchased_before_cutoff = col(PURCHASED_AT) < timestamp_literal(cutoff)
    train_df = facts_df.filter(
        purchased_before_cutoff & (col(DELIVERED_AT) < timestamp_literal(cutoff))
    ).withColumn("label", label)
    return train_df.dropna(subset="label"), facts_df.filter(~purchased_before_cutoff)
