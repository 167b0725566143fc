"""Geocoding of sellers and customers by zip code prefix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from marketlake.functions.text import zip_prefix
from marketlake.operators.lineage import materialize
from marketlake.operators.medians import median_per_group


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute the median latitude and longitude of the distinct points in each zip prefix.

    Out-of-range points and (0, 0) are filtered out. The median is robust to outliers with mirrored coordinates.
    """
    lat = col("geolocation_lat")
    lng = col("geolocation_lng")
    points = (
        geolocation.filter(
            lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))
        )
        .select(
            zip_prefix("geolocation_zip_code_prefix").alias("zip_code_prefix"),
            lat.alias("lat"),
            lng.alias("lng"),
        )
        .dropna(subset="zip_code_prefix")
        .distinct()
    )
    coordinates = points.unpivot("zip_code_prefix", ["lat", "lng"], "axis", "degrees")
    return (
        median_per_group(coordinates, ["zip_code_prefix", "axis"], "degrees")
        .groupBy("zip_code_prefix")
        .agg(
            F.max("value_count").alias("point_count"),
            *(
                F.max(when(col("axis") == axis, col("median"))).alias(axis)
                for axis in ("lat", "lng")
            ),
        )
    )


def materialize_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Materialize the zip centroids for reuse across joins."""
    return materialize(compute_zip_centroids(geolocation).drop("point_count"))


def with_coordinates(df: DataFrame, role: str, centroids: DataFrame) -> DataFrame:
    """Add `<role>_lat` and `<role>_lng` to sellers or customers. Both are null for unmatched zip prefixes."""
    # Safe to broadcast: there are at most 100,000 five-digit prefixes, regardless of data volume.
    zip_lookup = broadcast(
        centroids.withColumnsRenamed({"lat": f"{role}_lat", "lng": f"{role}_lng"})
    )
    join_condition = zip_prefix(f"{role}_zip_code_prefix") == col("zip_code_prefix")
    return df.join(zip_lookup, join_condition, "left").drop("zip_code_prefix")
