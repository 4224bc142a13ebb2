"""Short-term forecast of each category's hourly calls from its series.

A least-squares line is fitted per category to hourly_calls against the
hour (in hours since the epoch) with Spark's built-in regression aggregates,
and extended over the next hours. The counter forecast adds the predicted
changes to the last known counter. The fit is one aggregation per category
(partial on the map side), so it costs the same whatever the category's
size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HORIZON = 6


def linear_trend_forecast(series: DataFrame, horizon: int = DEFAULT_HORIZON, key: str = "category") -> DataFrame:
    """(key, step, hour, hourly_calls_forecast, calls_forecast) for steps 1..horizon after the last hour.

    With a single point the slope is 0 and the forecast is that point's value.
    """
    x = F.unix_seconds("hour") / F.lit(3600.0)
    y = F.col("hourly_calls").cast("double")
    fit = series.groupBy(key).agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.avg(y).alias("mean"),
        F.max("hour").alias("last_hour"),
        F.max_by("calls", "hour").alias("last_calls"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    hour = F.col("last_hour") + F.make_dt_interval(hours=F.col("step"))
    at = F.unix_seconds(hour) / F.lit(3600.0)
    predicted = F.when(F.col("slope").isNull(), F.col("mean")).otherwise(F.col("intercept") + F.col("slope") * at)
    out = steps.select(key, "step", hour.alias("hour"), predicted.alias("hourly_calls_forecast"), "last_calls",
                       "slope", "intercept", "mean", "last_hour")
    # Cumulative counter: last counter plus the sum of predicted changes up to this step.
    last_x = F.unix_seconds("last_hour") / F.lit(3600.0)
    summed = F.when(
        F.col("slope").isNull(), F.col("mean") * F.col("step")
    ).otherwise(F.col("intercept") * F.col("step") + F.col("slope") * (
        F.col("step") * last_x + F.col("step") * (F.col("step") + 1) / 2))
    return out.select(key, "step", "hour", "hourly_calls_forecast",
                      (F.col("last_calls").cast("double") + summed).alias("calls_forecast"))
