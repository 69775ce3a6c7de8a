"""Forecast the number of approved transactions per day and channel."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lastro.model.labels import CHANNELS


def forecast_volume(
    summary: DataFrame, origin: date, horizon_days: int = 14, half_life_days: float = 28
) -> DataFrame:
    """Forecast the days after ``origin`` from a daily summary, alongside the actual counts.

    The model is a linear trend with multiplicative weekday seasonality, fitted per channel to all
    days up to ``origin``. Weights decay exponentially with age, halving every ``half_life_days``.
    Days missing from the summary are treated as outages, not as low demand.
    """
    horizon_df = summary.sparkSession.range(
        1, horizon_days + 1, numPartitions=1
    ).select(
        F.date_add(F.lit(origin), F.col("id").cast("int")).alias("data"),
        F.explode(F.lit(list(CHANNELS))).alias("canal"),
    )
    daily_df = summary.join(horizon_df, ["data", "canal"], "full")
    daily_df = daily_df.withColumn("day", F.datediff("data", F.lit(origin)))

    is_past = F.col("day") <= 0
    last_observed_day = F.max(F.when(is_past, F.col("day"))).over(
        Window.partitionBy("canal")
    )
    observed_count = F.when(is_past, F.col("n_transacoes"))
    weight = F.when(
        is_past, F.pow(0.5, (last_observed_day - F.col("day")) / half_life_days)
    )
    return (
        _with_forecast(daily_df.withColumns({"seen": observed_count, "weight": weight}))
        .where(F.col("day").between(1, horizon_days))
        .select(
            "canal", "data", F.zeroifnull("n_transacoes").alias("actual"), "forecast"
        )
    )


def _with_forecast(daily_df: DataFrame) -> DataFrame:
    """Fit the ``seen`` counts and extrapolate to every ``day``. Windows hold one row per day."""
    channel_window = Window.partitionBy("canal")
    weekday_window = Window.partitionBy("canal", F.weekday("data"))
    seasonal_factor = F.try_divide(
        _weighted_mean("seen", weekday_window), _weighted_mean("seen", channel_window)
    )
    slope = F.try_divide(
        _weighted_mean("level * offset", channel_window),
        _weighted_mean("offset * offset", channel_window),
    )
    trend = _weighted_mean("level", channel_window) + F.zeroifnull(slope) * F.col(
        "offset"
    )
    return (
        daily_df.withColumn("factor", F.coalesce(seasonal_factor, F.lit(1)))
        .withColumn("level", F.try_divide("seen", "factor"))
        .withColumn("offset", F.col("day") - _weighted_mean("day", channel_window))
        .withColumn("forecast", F.greatest(F.col("factor") * trend, F.lit(0)))
    )


def _weighted_mean(value_sql: str, window: WindowSpec) -> Column:
    """Return the weighted mean of ``value_sql`` over the observed days in ``window``."""
    return F.try_divide(
        F.expr(f"sum(weight * {value_sql})").over(window), F.sum("weight").over(window)
    )
