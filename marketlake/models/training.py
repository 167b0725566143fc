"""Shared helpers for model training and scoring."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, coalesce, lit

from marketlake.operators.frames import create_local_df

# Models are trained on data available before this date and evaluated on later data.
TRAIN_TEST_CUTOFF = "2023-07-01"


def feature_vector(*features: Column) -> Column:
    """Assemble the features into a vector, replacing nulls with 0."""
    return array_to_vector(
        array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))
    )


def positive_probability() -> Column:
    """Return the probability of label 1 from a binary classifier's output."""
    return vector_to_array("probability")[1]


def add_prior_examples(
    examples: DataFrame, labels: list[float], num_features: int
) -> DataFrame:
    """Add one all-zero example per label as a weak prior, so a model can be fitted with little or no history."""
    prior = create_local_df(
        examples.sparkSession, [(label,) for label in labels], "label double"
    )
    zero_vector = array_to_vector(array_repeat(lit(0.0), num_features))
    return examples.select("label", "features").unionByName(
        prior.withColumn("features", zero_vector)
    )
