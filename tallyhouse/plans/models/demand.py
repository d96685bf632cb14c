"""Forecast each station's daily departures.

Per-station daily counts are too noisy to extrapolate, so the forecast is top-down: the network's
daily total comes from a regression on weekday, seasonality and trend, and is then allocated to
stations by their recent shares of working-day and weekend departures.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_or_zero
from tallyhouse.functions.times import is_weekend
from tallyhouse.operators.counting import count_by
from tallyhouse.plans.trips import BASE_SNAPSHOT_DATE, with_valid_start
from tallyhouse.sources.datasets import load_snapshots
from tallyhouse.sources.scratch import scratch_tables
from tallyhouse.sources.warehouse import Warehouse

FORECAST_TABLE = "station_demand_forecast"
ERROR_TABLE = "station_demand_errors"

# Half-life of the sample weights in the network-level model.
TOTAL_HALF_LIFE_DAYS = 365
# Ridge penalty on weekday, seasonality and trend, equivalent to this many days with no effect.
PRIOR_DAYS = 1.0
NEWTON_STEPS = 50
# Half-life of the daily weights used to compute station shares.
SHARE_HALF_LIFE_DAYS = 60
# Pseudo-count that shrinks a station's working-day or weekend share towards its overall share.
PRIOR_DEPARTURES = 5.0


def daily_departures(trips: DataFrame) -> DataFrame:
    """Count ``departures`` per ``station`` and ``day``, omitting days with no departures."""
    valid_trips = with_valid_start(trips.filter(F.col("start_station").isNotNull()))
    departures = valid_trips.selectExpr(
        "start_station AS station", "CAST(started_at AS date) AS day"
    )
    return count_by(departures, ["station", "day"], "departures")


def forecast_totals(totals: Mapping[date, int], days: Sequence[date]) -> list[float]:
    """Forecast the network's daily totals for ``days``, treating gaps in the history as 0.

    Fits a single Poisson regression regardless of history length. The ridge penalty shrinks
    seasonality and trend when the history is too short to separate them.
    """
    if not totals:
        return [0.0] * len(days)
    offsets = np.arange((min(totals) - days[0]).days, 0)
    observed = np.zeros(len(offsets))
    observed[[(day - days[0]).days for day in totals]] = list(totals.values())
    # Ramp up the weights with cumulative volume, so that an early outlier date is not treated as
    # the start of years of zero demand.
    mean_total = observed.sum() / len(totals)
    weights = -np.expm1(-np.cumsum(observed) / mean_total) * 0.5 ** (
        -offsets / TOTAL_HALF_LIFE_DAYS
    )

    x_train = _build_calendar_features(offsets)
    penalty = np.diag([1e-6, *[PRIOR_DAYS] * (x_train.shape[1] - 1)])
    coefs = np.zeros(x_train.shape[1])
    for _ in range(NEWTON_STEPS):
        expected = np.exp(x_train @ coefs)
        gradient = (
            x_train.T @ (weights * (observed / mean_total - expected)) - penalty @ coefs
        )
        step = np.linalg.solve(
            x_train.T * (weights * expected) @ x_train + penalty, gradient
        )
        coefs += step / max(1, np.abs(step).max())
    x_forecast = _build_calendar_features(
        np.array([(day - days[0]).days for day in days])
    )
    return (mean_total * np.exp(x_forecast @ coefs)).tolist()


def _build_calendar_features(offsets: np.ndarray) -> np.ndarray:
    """Build the daily design matrix: intercept, weekday, seasonality and a saturating trend."""
    years = offsets / 365.25
    weekdays = [offsets % 7 == weekday for weekday in range(7)]
    seasonality = np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)
    return np.column_stack(
        [np.ones(len(years)), *weekdays, *seasonality, 5 * np.tanh(years / 5)]
    )


def forecast_departures(history: DataFrame, first_day: date, horizon: int) -> DataFrame:
    """Return ``predicted`` per station and day, given `daily_departures` before ``first_day``."""
    age_days = F.datediff(F.lit(first_day), "day")
    days = [first_day + timedelta(offset) for offset in range(horizon)]
    # Safe to collect: there is one row per day, and valid dates have four-digit years.
    totals = history.groupBy("day").agg(F.sum("departures")).collect()
    network_forecast = F.lit(forecast_totals(dict(totals), days))

    weighted_departures = F.col("departures") * F.pow(
        0.5, age_days / SHARE_HALF_LIFE_DAYS
    )
    volume_aggs = [
        sum_or_zero(F.when(is_weekend("day"), weighted_departures)).alias("weekend"),
        sum_or_zero(F.when(~is_weekend("day"), weighted_departures)).alias("working"),
    ]
    network_volumes = history.agg(*volume_aggs).first()

    def share(day_type: str) -> Column:
        overall_share = (F.col("weekend") + F.col("working")) / (
            sum(network_volumes) or 1.0
        )
        expected = overall_share * network_volumes[day_type]
        return (
            overall_share
            * (F.col(day_type) + PRIOR_DEPARTURES)
            / (expected + PRIOR_DEPARTURES)
        )

    station_share = F.when(is_weekend("forecast_day"), share("weekend")).otherwise(
        share("working")
    )
    return (
        history.groupBy("station")
        .agg(*volume_aggs)
        .select("*", F.posexplode(network_forecast).alias("offset", "total"))
        .withColumn("forecast_day", F.date_add(F.lit(first_day), "offset"))
        .select(
            "station",
            "forecast_day",
            (F.col("total") * station_share).alias("predicted"),
        )
    )


def forecast_errors(
    forecast: DataFrame, history: DataFrame, first_day: date
) -> DataFrame:
    """Compute the MSE of the model, a weekly seasonal naive baseline and a zero baseline."""
    last_week = history.filter(F.datediff(F.lit(first_day), "day") <= 7).select(
        "station", F.weekday("day").alias("weekday"), "departures"
    )
    predictions = {
        "model_error": F.col("predicted"),
        "last_week_error": F.coalesce("departures", F.lit(0)),
        "zero_error": F.lit(0),
    }
    errors = [
        F.avg(F.pow(pred - F.col("actual"), 2)).alias(name)
        for name, pred in predictions.items()
    ]
    by_weekday = forecast.withColumn("weekday", F.weekday("forecast_day"))
    return by_weekday.join(last_week, ["station", "weekday"], "left").agg(*errors)


def station_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_day: date = BASE_SNAPSHOT_DATE,
    horizon: int = 28,
) -> DataFrame:
    """Forecast daily departures from the base snapshot only, and join the newer snapshot's actuals.

    Every station with a departure before ``first_day`` is forecast for ``horizon`` days. Error
    metrics are written for the model and two baselines: repeating the last week and predicting zero.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    old_df, new_df = load_snapshots(spark, data_dir)
    last_day = first_day + timedelta(horizon - 1)
    actuals = daily_departures(new_df).filter(F.col("day").between(first_day, last_day))
    actuals = actuals.toDF("station", "forecast_day", "actual")
    with scratch_tables(spark) as stage:
        history = stage(daily_departures(old_df).filter(F.col("day") < first_day))
        forecast = forecast_departures(history, first_day, horizon)
        joined = forecast.join(actuals, ["station", "forecast_day"], "left").fillna(
            {"actual": 0}
        )
        published = warehouse.publish(FORECAST_TABLE, joined)
        warehouse.publish(ERROR_TABLE, forecast_errors(published, history, first_day))
    return published
