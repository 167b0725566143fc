"""Top-down forecasting of weekly units per category.

Individual categories are too sparse to estimate seasonality, so total demand is forecast by day and
then allocated to categories. Spark aggregates sales into daily totals and category shares; only the
daily totals, one value per calendar day, are fitted on the driver.
"""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    lit,
    posexplode,
    try_divide,
)

from marketlake.functions.numbers import zero_if_null
from marketlake.functions.times import as_date, week_of
from marketlake.operators.lineage import materialize
from marketlake.plans.sales import (
    CATEGORY,
    PURCHASED_AT,
    categorized_products,
    sold_items,
)
from marketlake.sources.market import read_market

# Exponential decay half-lives for weighting days in the trend fit and sales in the category shares.
TREND_HALF_LIFE_DAYS = 365
SHARE_HALF_LIFE_DAYS = 270

# A date is a seasonal peak if last year's sales were at least this multiple of the trend and weekday baseline.
PEAK_FACTOR = 1.75

# After this many days without a sale, the market is treated as closed rather than as having zero demand.
CLOSED_AFTER_DAYS = 28


def forecast_days(daily_units: pd.Series, dates: pd.DatetimeIndex) -> pd.Series:
    """Forecast units on `dates` from earlier `daily_units`, as trend x weekday factor x last year's peak lift.

    Missing dates count as zero sales. All observations are used, with older ones weighted less.
    """
    open_dates = np.unique(
        daily_units.index.to_numpy("datetime64[D]")[:, None]
        + np.arange(CLOSED_AFTER_DAYS + 1)
    )
    dates = dates.as_unit("s")
    history = daily_units.reindex(
        pd.DatetimeIndex(open_dates[open_dates < dates[0].to_numpy()]), fill_value=0
    ).astype(float)
    baseline = _baseline_units(history, history.index)
    is_peak = (
        (history >= PEAK_FACTOR * baseline)
        & (history - baseline >= 3 * np.sqrt(baseline))
        & (baseline > 0)
    )
    baseline = _baseline_units(history[~is_peak], history.index.append(dates))
    peak_lift = (history / baseline)[history.index][is_peak].replace(np.inf, 1.0)
    last_year_lift = (
        peak_lift.reindex(dates - pd.DateOffset(years=1)).fillna(1.0).to_numpy()
    )
    return baseline[dates] * last_year_lift


def _baseline_units(history: pd.Series, dates: pd.DatetimeIndex) -> pd.Series:
    """Return a linear trend scaled by weekday factors, falling back to the mean with under eight weeks of history."""
    if len(history) < 56 or not history.any():
        return pd.Series(history.mean(), dates)
    last_date = history.index[-1]
    age_days = (last_date - history.index).days.to_numpy()
    slope, intercept = np.polyfit(
        -age_days,
        history,
        1,
        w=np.sqrt(0.5 ** (age_days / TREND_HALF_LIFE_DAYS)) + 1e-9,
    )
    weekday_factors = history.groupby(history.index.dayofweek).mean() / history.mean()
    trend = np.maximum(intercept + slope * (dates - last_date).days.to_numpy(), 0)
    return pd.Series(
        trend * weekday_factors.reindex(dates.dayofweek).fillna(1.0).to_numpy(), dates
    )


def category_demand_forecast(
    spark: SparkSession, location: str, first_week: str = "2023-10-02", weeks: int = 12
) -> DataFrame:
    """Return weekly forecast and actual units per category for `weeks` weeks starting at `first_week`.

    `first_week` must be a Monday. The forecast uses only purchases made before that date.
    """
    start_date = dt.date.fromisoformat(first_week)
    if start_date.weekday():
        raise ValueError(f"{first_week} is not a Monday")
    market = read_market(spark, location)
    daily_df = materialize(
        sold_items(market, "product_id")
        .join(categorized_products(market), "product_id")
        .groupBy(CATEGORY, as_date(PURCHASED_AT).alias("day"))
        .agg(count("*").alias("units"))
    )
    history_df = daily_df.where(col("day") < start_date).withColumn(
        "age", datediff(lit(start_date), "day")
    )
    units_by_age = dict(history_df.groupBy("age").agg(F.sum("units")).collect())
    daily_units = pd.Series(
        list(units_by_age.values()),
        pd.DatetimeIndex(np.datetime64(start_date) - np.array(list(units_by_age), int)),
    )
    dates = pd.date_range(start_date, periods=7 * weeks)
    weekly_forecast = (
        forecast_days(daily_units, dates).to_numpy().reshape(weeks, 7).sum(axis=1)
        if units_by_age
        else np.zeros(weeks)
    )

    weights_df = history_df.groupBy(CATEGORY).agg(
        F.sum(col("units") * F.pow(lit(0.5), col("age") / SHARE_HALF_LIFE_DAYS)).alias(
            "weight"
        )
    )
    category_share = zero_if_null(
        try_divide("weight", weights_df.agg(F.sum("weight")).scalar())
    )
    exploded_weeks = posexplode(lit(weekly_forecast.tolist())).alias("week", "units")
    forecast_df = weights_df.select(
        CATEGORY, category_share.alias("share"), exploded_weeks
    )
    actuals_df = daily_df.groupBy(CATEGORY, week_of("day").alias("week_start")).agg(
        F.sum("units").alias("actual_units")
    )
    return (
        forecast_df.withColumn("week_start", date_add(lit(start_date), 7 * col("week")))
        .join(actuals_df, [CATEGORY, "week_start"], "left")
        .select(
            CATEGORY,
            "week_start",
            zero_if_null("actual_units").alias("actual_units"),
            (col("share") * col("units")).alias("forecast_units"),
        )
    )
