"""Predict ride duration, to impute missing values and validate recorded ones.

Log duration is modelled as a linear function of distance, rider type and day type, plus an offset
per route. Offsets are shrunk towards zero, so a busy route is predicted from its own history and a
rare or unseen one from its distance.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.geo import great_circle_km
from tallyhouse.functions.text import equals_ignore_case
from tallyhouse.functions.times import is_weekend
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.trips import (
    BASE_SNAPSHOT_DATE,
    STATION_PAIR,
    TRIP_ID,
    with_valid_start,
)
from tallyhouse.sources.datasets import load
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

MODEL_TABLE = "duration_model"
OFFSET_TABLE = "duration_model_routes"
ERROR_TABLE = "duration_model_errors"
PREDICTION_TABLE = "trip_duration_predictions"

# Trips with the same values in these columns get the same prediction.
RIDE_CATEGORY_COLUMNS = [*STATION_PAIR, "is_casual", "is_weekend"]

MAX_PLAUSIBLE_SECONDS = 86_400
# Fallback prediction when there is no training data.
DEFAULT_SECONDS = 600.0
# Pseudo-count of zero-residual trips that shrinks each route's offset towards zero.
PRIOR_TRIPS = 4.0
# Log residuals are clipped to this magnitude to limit one category's effect on its route's offset.
MAX_RESIDUAL = 1.5
# Added to distances, since even the shortest ride takes some time.
OVERHEAD_KM = 0.2


@dataclass(frozen=True)
class DurationModel:
    """Fitted regression coefficients, baseline median duration and per-route offsets."""

    intercept: float
    weights: list[float]
    median_seconds: float
    offsets: DataFrame

    @classmethod
    def fit(cls, rides: DataFrame, stations: DataFrame) -> "DurationModel":
        """Fit the model on the rows from `with_ride_category` that have a plausible duration.

        Least squares on category means, weighted by trip count, has the same solution as on the
        individual trips, so the regression needs only one row per category.
        """
        training = rides.filter(_is_plausible_duration())
        category_stats = training.groupBy(RIDE_CATEGORY_COLUMNS).agg(
            F.count("*").alias("trips"), F.avg(F.log("duration")).alias("label")
        )
        examples = materialize(_with_features(category_stats, stations))
        # Plausible durations take at most 86,400 values, which bounds the exact median's memory use.
        [median] = training.agg(F.median("duration")).first()
        intercept, weights = math.log(DEFAULT_SECONDS), []
        if median is not None:
            regression = LinearRegression(
                solver="normal", regParam=1e-4, weightCol="trips"
            )
            vectors = examples.withColumn(
                "features", array_to_vector(F.col("features"))
            )
            model = regression.fit(vectors)
            intercept = model.intercept
            weights = model.coefficients.toArray().tolist()
        residual = _clamp(
            F.col("label") - _linear_predictor(intercept, weights),
            -MAX_RESIDUAL,
            MAX_RESIDUAL,
        )
        offset = F.sum(residual * F.col("trips")) / (F.sum("trips") + PRIOR_TRIPS)
        offsets = examples.groupBy(STATION_PAIR).agg(offset.alias("offset"))
        return cls(intercept, weights, median or DEFAULT_SECONDS, offsets)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "DurationModel":
        return cls(*warehouse.read(MODEL_TABLE).first(), warehouse.read(OFFSET_TABLE))

    def save(self, warehouse: Warehouse) -> None:
        model_params = warehouse.spark.range(1, numPartitions=1).select(
            F.lit(self.intercept).alias("intercept"),
            F.lit(self.weights).cast("array<double>").alias("weights"),
            F.lit(self.median_seconds).alias("median_seconds"),
        )
        warehouse.publish(OFFSET_TABLE, self.offsets)
        warehouse.publish(MODEL_TABLE, model_params)

    def score(self, rides: DataFrame, stations: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to `with_ride_category` rows, clamped to a plausible range."""
        log_duration = _linear_predictor(self.intercept, self.weights) + F.coalesce(
            "offset", F.lit(0.0)
        )
        predicted = _clamp(F.exp(log_duration), 1, MAX_PLAUSIBLE_SECONDS)
        with_offsets = lookup(
            _with_features(rides, stations), self.offsets, STATION_PAIR, "left"
        )
        return with_offsets.select(*rides.columns, predicted.alias("predicted_seconds"))


def with_ride_category(trips: DataFrame) -> DataFrame:
    """Return the trips that have a valid start, with ``started_at`` and `RIDE_CATEGORY_COLUMNS`."""
    is_casual = equals_ignore_case(F.col("rider_type"), "casual")
    category_flags = {"is_casual": is_casual, "is_weekend": is_weekend("started_at")}
    return with_valid_start(trips).withColumns(category_flags)


def prediction_errors(predictions: DataFrame, median_seconds: float) -> DataFrame:
    """Compute the mean absolute log error of the model and of the training-median baseline."""

    def mean_abs_log_error(predicted: Column) -> Column:
        return F.avg(F.abs(F.log(predicted / F.col("duration"))))

    return predictions.filter(_is_plausible_duration()).agg(
        F.count("*").alias("checked_trips"),
        mean_abs_log_error(F.col("predicted_seconds")).alias("model_error"),
        mean_abs_log_error(F.lit(median_seconds)).alias("baseline_error"),
    )


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_scored_day: date = BASE_SNAPSHOT_DATE,
) -> DataFrame:
    """Train the duration model on trips before ``first_scored_day``, save it, and score the rest.

    A scored trip's duration and end time never leak into the predictions. Error metrics are written
    for both the model and the median baseline.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    rides = with_ride_category(load(spark, data_dir, "trip_data_new"))
    stations = load(spark, data_dir, "stations")
    is_holdout = F.col("started_at").cast("date") >= first_scored_day
    DurationModel.fit(rides.filter(~is_holdout), stations).save(warehouse)

    model = DurationModel.load(warehouse)
    predictions = model.score(rides.filter(is_holdout), stations)
    predictions = predictions.select(TRIP_ID, "duration", "predicted_seconds")
    published = warehouse.publish(PREDICTION_TABLE, predictions)
    warehouse.publish(ERROR_TABLE, prediction_errors(published, model.median_seconds))
    return published


def _with_features(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the regression's ``features`` array, including a missing-distance indicator."""
    with_positions = rides
    for role in ("start", "end"):
        positions = stations.select(
            F.col("station").alias(f"{role}_station"),
            F.struct("latitude", "longitude").alias(f"{role}_position"),
        )
        with_positions = with_positions.join(positions, f"{role}_station", "left")
    km = great_circle_km(F.col("start_position"), F.col("end_position"))
    is_round_trip = F.coalesce(
        F.col("start_station") == F.col("end_station"), F.lit(False)
    )
    log_km = F.when(~is_round_trip, F.log(F.col("km") + OVERHEAD_KM))
    is_distance_missing = ~is_round_trip & F.col("km").isNull()
    category_flags = F.col("is_casual"), F.col("is_weekend")
    features = [
        log_km,
        log_km * log_km,
        is_round_trip,
        is_distance_missing,
        *category_flags,
    ]
    feature_array = F.array(
        *[F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    )
    return with_positions.withColumn("km", km).select(
        *rides.columns, feature_array.alias("features")
    )


def _is_plausible_duration() -> Column:
    return F.col("duration").between(1, MAX_PLAUSIBLE_SECONDS)


def _linear_predictor(intercept: float, weights: list[float]) -> Column:
    terms = [weight * F.col("features")[index] for index, weight in enumerate(weights)]
    return sum(terms, F.lit(intercept))


def _clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))
