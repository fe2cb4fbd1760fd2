"""Predict whether an event caused a surge, using logistic regression trained on staff labels.

The fitted model is a table of weights, and scoring is a single column expression.
"""

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbwatch.functions import clock

MODEL_SCHEMA = {"feature": "string", "weight": "double"}

_INTERCEPT = "intercept"
_TIME_OF_DAY_ANGLE = f"2 * pi() * _minute / {clock.MINUTES_PER_DAY}"


def _safe_log1p(value: str) -> str:
    return f"if({value} BETWEEN 0 AND 1e18, log1p({value}), NULL)"


# Features are SQL expressions over an alert. Nulls become 0, and `no_band` flags a missing band.
FEATURES = {
    "size": _safe_log1p("dropoff_count"),
    "over_band": f"{_safe_log1p('dropoff_count')} - {_safe_log1p('upper_bound')}",
    "over_forecast": f"{_safe_log1p('dropoff_count')} - {_safe_log1p('expected_dropoffs')}",
    "no_band": "int(upper_bound IS NULL)",
    "no_forecast": "int(expected_dropoffs IS NULL)",
    "battery": "least(greatest(avg_battery_level, 0), 100) / 100",
    "day_sine": f"sin({_TIME_OF_DAY_ANGLE})",
    "day_cosine": f"cos({_TIME_OF_DAY_ANGLE})",
    "half_day_sine": f"sin(2 * {_TIME_OF_DAY_ANGLE})",
    "half_day_cosine": f"cos(2 * {_TIME_OF_DAY_ANGLE})",
}


def _with_features(alerts: DataFrame) -> DataFrame:
    features_sql = ", ".join(
        f"coalesce(double({feature}), 0)" for feature in FEATURES.values()
    )
    with_minute = alerts.withColumn("_minute", clock.minute_of_day("window_time"))
    return with_minute.selectExpr(
        *alerts.columns, f"array({features_sql}) AS _features"
    )


def fit(alerts: DataFrame) -> DataFrame:
    """Train on the alerts with a non-null ``event_confirmed`` label and return the weights."""
    training_data = _with_features(alerts.filter("event_confirmed IS NOT NULL")).select(
        array_to_vector("_features").alias("features"),
        expr("double(event_confirmed) AS label"),
    )
    min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        # With a single class or no labels, fall back to an intercept-only model.
        weights = {_INTERCEPT: 0.0 if min_label is None else 4 * min_label - 2}
    else:
        model = LogisticRegression(regParam=0.003, maxIter=30, tol=1e-3).fit(
            training_data
        )
        weights = dict(
            zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
        )
        weights[_INTERCEPT] = model.intercept
    table = pa.table({"feature": list(weights), "weight": list(weights.values())})
    return alerts.sparkSession.createDataFrame(table)


def predict(model: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add the ``probability`` that an event caused each surge, and the ``event_driven`` flag."""
    weights = dict(model.collect())
    terms = (
        f"{weights.get(name, 0.0)!r}D * _features[{i}]"
        for i, name in enumerate(FEATURES)
    )
    log_odds = " + ".join([f"{weights[_INTERCEPT]!r}D", *terms])
    return _with_features(alerts).selectExpr(
        *alerts.columns,
        f"1 / (1 + exp(-({log_odds}))) AS probability",
        "probability >= 0.5 AS event_driven",
    )
