"""Cluster buyers by recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p, stddev_pop

from marketlake.models.store import load_model, store_model
from marketlake.models.training import feature_vector
from marketlake.plans.sales import compute_buyer_rfm
from marketlake.sources.database import Database, open_database
from marketlake.sources.market import read_market

SEGMENT_MODEL = "customer_segments_model"
FEATURE_COLUMNS = ("recency_days", "order_count", "spend")


@dataclass(frozen=True)
class Segments:
    """A k-means model with the mean and standard deviation used to standardize each log-transformed feature."""

    centres: KMeansModel
    scaling: dict[str, list[float]]

    @classmethod
    def train(
        cls, buyers: DataFrame, segments: int = 5, num_runs: int = 2, seed: int = 1
    ) -> "Segments":
        """Fit k-means `num_runs` times and keep the lowest-cost model, as a run can reach a poor local optimum."""
        moments = buyers.agg(
            *(
                array(avg(_log_transform(c)), stddev_pop(_log_transform(c))).alias(c)
                for c in FEATURE_COLUMNS
            )
        ).first()
        scaling = moments.asDict()
        features = _with_scaled_features(buyers, scaling).select("features")
        # The block solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(k=segments, tol=0.01, solver="row", predictionCol="segment")
        models = [kmeans.setSeed(seed + run).fit(features) for run in range(num_runs)]
        return cls(min(models, key=lambda model: model.summary.trainingCost), scaling)

    @classmethod
    def load(cls, lake: Database) -> "Segments":
        model, metadata = load_model(lake, SEGMENT_MODEL, KMeansModel)
        return cls(model, metadata["scaling"])

    def store(self, lake: Database) -> None:
        store_model(lake, SEGMENT_MODEL, self.centres, scaling=self.scaling)

    def assign(self, buyers: DataFrame) -> DataFrame:
        """Add each buyer's nearest `segment`."""
        return self.centres.transform(_with_scaled_features(buyers, self.scaling)).drop(
            "features"
        )


def _log_transform(col_name: str) -> Column:
    return log1p(greatest(col(col_name).cast("double"), lit(0.0)))


def _with_scaled_features(
    buyers: DataFrame, scaling: dict[str, list[float]]
) -> DataFrame:
    """Add log-transformed, standardized `features`. Zero-variance features are set to 0."""
    scaled = [
        (_log_transform(c) - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for c, (mean, stddev) in scaling.items()
    ]
    return buyers.withColumn("features", feature_vector(*scaled))


def customer_segments(
    spark: SparkSession, location: str, lake: str | None = None, segments: int = 5
) -> DataFrame:
    """Return every buyer with their segment, saving the model and scaling parameters for assigning new buyers."""
    buyers = compute_buyer_rfm(read_market(spark, location))
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))
    model = Segments.train(buyers, segments)
    model.store(open_database(spark, lake))
    return model.assign(buyers)
