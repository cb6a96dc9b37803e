"""Logistic regression model for the probability that a device reports an error the next day."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    lit,
    log,
    log1p,
    unix_date,
    weekday,
)
from pyspark.sql.types import StructType

from wearmart.functions.metrics import ERROR, LOW_BATTERY_THRESHOLD
from wearmart.functions.predicates import finite_or_null
from wearmart.functions.time import day_of
from wearmart.operators.frames import create_literal_df
from wearmart.periods import DAY, Period
from wearmart.schemas import (
    DOUBLE,
    LONG,
    DEVICE_KEY,
    TEXT,
    nullable_fields,
    required_fields,
)
from wearmart.scratch import materialize
from wearmart.sources.files import Sources
from wearmart.sources.warehouse import Warehouse

RISK_MODEL_TABLE = "error_risk_model"
RISK_QUALITY_TABLE = "error_risk_quality"

FEATURES = [
    "events_today",
    "errors_today",
    "events_per_day",
    "error_rate",
    "active_day_share",
    "error_day_share",
    "noise_today",
    "low_battery_share",
    "weekend_follows",
]
_HISTORY_DAYS = 28
_INTERCEPT = "intercept"

_MODEL_SCHEMA = StructType(required_fields(feature=TEXT, weight=DOUBLE))
_QUALITY_SCHEMA = StructType(
    required_fields(cases=LONG)
    + nullable_fields(auc=DOUBLE, squared_error=DOUBLE, baseline_squared_error=DOUBLE)
)


def train_and_validate(
    warehouse: Warehouse,
    events: DataFrame,
    last_training_day: date,
    last_scored_day: date,
) -> DataFrame:
    """Train on a time-based split and return the holdout set with its predicted ``risk``.

    Publishes the model for later scoring, along with its holdout evaluation metrics.
    """
    day = col("event_day")
    examples = materialize(build_risk_examples(events), "risk-cases")
    training = examples.filter(day <= last_training_day)
    holdout = examples.filter((day > last_training_day) & (day <= last_scored_day))
    predictions = score_risk(
        holdout, warehouse.publish(RISK_MODEL_TABLE, fit_risk(training))
    )
    warehouse.publish(RISK_QUALITY_TABLE, evaluate_risk_model(predictions, training))
    return predictions


def score_day(warehouse: Warehouse, sources: Sources, day: date) -> DataFrame:
    """Predict ``risk`` for each user-device pair active on ``day`` using the published model.

    Reads only the days in the feature lookback window.
    """
    lookback_period = Period.days(day - (_HISTORY_DAYS - 1) * DAY, day)
    examples = build_risk_examples(sources.events(lookback_period)).filter(
        col("event_day") == day
    )
    return score_risk(examples, warehouse.published(RISK_MODEL_TABLE)).drop(
        "error_next_day"
    )


def build_risk_examples(events: DataFrame) -> DataFrame:
    """Build one example per user-device pair and active day, labelled with ``error_next_day``.

    Features use only data available by the end of that day.
    """
    daily_stats = events.groupBy(
        *DEVICE_KEY, day_of(col("event_ts")).alias("event_day")
    ).agg(
        F.count("*").alias("events"),
        count_if(col("event_type") == ERROR).alias("errors"),
        count_if(col("battery_level") < LOW_BATTERY_THRESHOLD).alias("low_battery"),
        avg(log1p(F.abs(finite_or_null(col("noise_level"))))).alias("noise"),
    )
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy(unix_date("event_day"))
    lookback = device_window.rangeBetween(1 - _HISTORY_DAYS, 0)
    active_days = F.count("*").over(lookback)
    observed_days = datediff("event_day", F.min("event_day").over(lookback)) + 1

    def smoothed_log_ratio(numerator: Column, denominator: Column) -> Column:
        """Return the log ratio, with additive smoothing to avoid extremes on short histories."""
        return log((numerator + 0.5) / (denominator + 2))

    features = {
        "events_today": log("events"),
        "errors_today": log1p("errors"),
        "events_per_day": log(avg("events").over(lookback)),
        "error_rate": smoothed_log_ratio(
            F.sum("errors").over(lookback), F.sum("events").over(lookback)
        ),
        "active_day_share": smoothed_log_ratio(active_days, observed_days),
        "error_day_share": smoothed_log_ratio(
            count_if(col("errors") > 0).over(lookback), active_days
        ),
        "noise_today": coalesce("noise", avg("noise").over(lookback), lit(0.0)),
        "low_battery_share": col("low_battery") / col("events"),
        "weekend_follows": weekday("event_day").isin(4, 5).cast("double"),
    }
    error_next_day = (
        count_if(col("errors") > 0).over(device_window.rangeBetween(1, 1)) > 0
    )
    return daily_stats.select(
        *DEVICE_KEY,
        "event_day",
        error_next_day.alias("error_next_day"),
        *(features[name].alias(name) for name in FEATURES),
    )


def fit_risk(examples: DataFrame) -> DataFrame:
    """Fit the model and return its weights as a DataFrame.

    Falls back to an intercept-only model of the smoothed base rate if either class is missing.
    """
    total_count, positive_count = examples.agg(
        F.count("*"), count_if("error_next_day")
    ).first()
    if positive_count in (0, total_count):
        weights = [
            (
                _INTERCEPT,
                math.log((positive_count + 1) / (total_count - positive_count + 1)),
            )
        ]
    else:
        training = examples.select(
            array_to_vector(array(*FEATURES)).alias("features"), _label()
        )
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(training)
        weights = [(_INTERCEPT, model.intercept)]
        weights += zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    return create_literal_df(examples.sparkSession, weights, _MODEL_SCHEMA).coalesce(1)


def score_risk(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Score examples with a fitted model, returning ``risk`` as a probability from 0 to 1."""
    weights = dict(model.collect())
    intercept = lit(weights.pop(_INTERCEPT))
    log_odds = sum((col(name) * weight for name, weight in weights.items()), intercept)
    risk = 1 / (1 + exp(-log_odds))
    return examples.select(
        *DEVICE_KEY, "event_day", "error_next_day", risk.alias("risk")
    )


def evaluate_risk_model(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the model's ROC AUC and MSE, plus the MSE of a base-rate baseline."""
    base_rate = training.agg(avg(_label())).first()[0]
    count, mse, baseline_mse = predictions.agg(
        F.count("*"),
        avg((col("risk") - _label()) ** 2),
        avg((lit(base_rate).cast("double") - _label()) ** 2),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(predictions.select("risk", _label())) if count else None
    return create_literal_df(
        predictions.sparkSession, [(count, auc, mse, baseline_mse)], _QUALITY_SCHEMA
    )


def _label() -> Column:
    return col("error_next_day").cast("double").alias("label")
