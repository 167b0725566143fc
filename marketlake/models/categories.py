"""Category prediction for uncategorized products.

Two signals are combined as in naive Bayes: a classifier's probabilities based on the product's
measurements and price, and each category's lift among its sellers' products relative to the catalogue.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    element_at,
    lit,
    log,
    map_from_entries,
    right,
    struct,
    try_element_at,
    when,
    zip_with,
)

from marketlake.functions.numbers import is_finite, zero_if_null
from marketlake.functions.text import null_if_empty
from marketlake.models.store import load_model, store_model
from marketlake.models.training import feature_vector
from marketlake.operators.lineage import materialize
from marketlake.plans.products import clean_products
from marketlake.sources.database import Database, open_database
from marketlake.sources.market import Market, read_market
from marketlake.sources.schemas import PRODUCT_MEASURES

CATEGORY_MODEL = "missing_category_model"
FEATURE_COLUMNS = (*PRODUCT_MEASURES, "price")

# Total pseudo-count used to smooth seller category counts towards the catalogue-wide distribution.
RANGE_SHRINKAGE = 3


def product_features(market: Market) -> DataFrame:
    """Return each product's `category` and log-transformed measurements and minimum price, null if invalid."""
    min_price = F.min("price").cast("double")
    prices_df = (
        market.items.filter(col("price") > 0)
        .groupBy("product_id")
        .agg(min_price.alias("price"))
    )
    return (
        clean_products(market.products)
        .join(prices_df, "product_id", "left")
        .select(
            "product_id",
            null_if_empty("product_category_name").alias("category"),
            *(
                when(is_finite(feature), log(feature)).alias(feature)
                for feature in FEATURE_COLUMNS
            ),
        )
    )


def product_seller_pairs(market: Market) -> DataFrame:
    """Return the distinct non-null (`product_id`, `seller_id`) pairs in the order items."""
    return market.items.select("product_id", "seller_id").dropna().distinct()


@dataclass(frozen=True)
class CategoryModel:
    """A classifier with seller category counts (`ranges`), category priors (`shares`) and feature means."""

    classifier: LogisticRegressionModel
    ranges: DataFrame
    shares: dict[str, float]
    means: dict[str, float]

    @classmethod
    def train(
        cls, train_df: DataFrame, product_sellers_df: DataFrame, lake: Database
    ) -> "CategoryModel":
        """Fit the model on `product_features` rows, which must all have a category, and save it."""
        counts = dict(sorted(train_df.groupBy("category").count().collect()))
        priors = {
            category: count / sum(counts.values()) for category, count in counts.items()
        }
        means = (
            train_df.agg(
                *(
                    zero_if_null(avg(feature)).alias(feature)
                    for feature in FEATURE_COLUMNS
                )
            )
            .first()
            .asDict()
        )
        label = (array_position(lit(list(priors)), col("category")) - 1).cast("double")
        estimator = LogisticRegression(
            family="multinomial", maxIter=30, regParam=0.001, tol=1e-4
        )
        classifier = estimator.fit(
            _with_features(train_df, means).withColumn("label", label)
        )
        seller_counts_df = lake.write(
            f"{CATEGORY_MODEL}_ranges",
            product_sellers_df.join(train_df, "product_id")
            .groupBy("seller_id", "category")
            .agg(F.count("*").alias("products")),
        )
        return cls(
            store_model(lake, CATEGORY_MODEL, classifier, shares=priors, means=means),
            seller_counts_df,
            priors,
            means,
        )

    @classmethod
    def load(cls, lake: Database) -> "CategoryModel":
        classifier, metadata = load_model(lake, CATEGORY_MODEL, LogisticRegressionModel)
        return cls(
            classifier,
            lake.read(f"{CATEGORY_MODEL}_ranges"),
            metadata["shares"],
            metadata["means"],
        )

    def predict(
        self, features_df: DataFrame, product_sellers_df: DataFrame
    ) -> DataFrame:
        """Return each product in `features_df` with its original `category` and its `predicted_category`."""
        category_counts_df = (
            product_sellers_df.join(features_df, "product_id", "semi")
            .join(self.ranges, "seller_id")
            .groupBy("product_id", "category")
            .agg(F.sum("products").alias("products"))
            .groupBy("product_id")
            .agg(
                map_from_entries(collect_list(struct("category", "products"))).alias(
                    "nearby"
                )
            )
        )
        categories = lit(list(self.shares))
        pseudo_counts = lit([RANGE_SHRINKAGE * prior for prior in self.shares.values()])
        lift = zip_with(
            categories,
            pseudo_counts,
            lambda category, pseudo_count: 1
            + zero_if_null(try_element_at("nearby", category)) / pseudo_count,
        )
        best_index = array_position("belief", array_max("belief")).cast("int")
        return (
            self.classifier.transform(_with_features(features_df, self.means))
            .select(
                "product_id",
                "category",
                vector_to_array("probability").alias("by_traits"),
            )
            .join(category_counts_df, "product_id", "left")
            .withColumn(
                "belief",
                zip_with(
                    "by_traits", lift, lambda probability, factor: probability * factor
                ),
            )
            .select(
                "product_id",
                "category",
                element_at(categories, best_index).alias("predicted_category"),
            )
        )


def _with_features(df: DataFrame, means: dict[str, float]) -> DataFrame:
    """Add a mean-centred `features` vector, imputing missing values with the mean."""
    return df.withColumn(
        "features",
        feature_vector(*(col(feature) - mean for feature, mean in means.items())),
    )


def missing_category_model(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Predict categories for uncategorized products and for a one-eighth holdout set used for evaluation.

    The holdout set contains products whose id ends in 0 or 1; their category is returned as `known_category`.
    """
    market = read_market(spark, location)
    features_df = materialize(product_features(market))
    product_sellers_df = materialize(product_seller_pairs(market))
    needs_prediction = col("category").isNull() | right("product_id", lit(1)).isin(
        "0", "1"
    )
    if features_df.filter(~needs_prediction).isEmpty():
        predictions_df = features_df.withColumn(
            "predicted_category", lit(None).cast("string")
        )
    else:
        model = CategoryModel.train(
            features_df.filter(~needs_prediction),
            product_sellers_df,
            open_database(spark, lake),
        )
        predictions_df = model.predict(
            features_df.filter(needs_prediction), product_sellers_df
        )
    return predictions_df.select(
        "product_id", col("category").alias("known_category"), "predicted_category"
    )
