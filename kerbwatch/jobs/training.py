"""Jobs that fit and persist models. Each function returns its model as read back from storage."""

from pyspark.sql import DataFrame

from kerbwatch.models import demand, event_classifier, term_weights
from kerbwatch.sources.schemas import Schema
from kerbwatch.sources.tables import Table


def _stored(model: DataFrame, target: str, schema: Schema) -> DataFrame:
    table = Table(model.sparkSession, target, schema)
    table.replace(model)
    return table.read()


def train_forecast(
    events: DataFrame, start_day: int, end_day: int, target: str
) -> DataFrame:
    """Fit the hourly forecast on events from ``start_day`` to ``end_day`` (exclusive)."""
    train_df = demand.filter_day_range(events, start_day, end_day)
    return _stored(
        demand.fit_forecast(train_df, end_day - start_day),
        target,
        demand.FORECAST_MODEL_SCHEMA,
    )


def train_bands(
    events: DataFrame, start_day: int, end_day: int, target: str
) -> DataFrame:
    """Fit the upper bands on events from ``start_day`` to ``end_day`` (exclusive)."""
    model = demand.fit_bands(demand.filter_day_range(events, start_day, end_day))
    return _stored(model, target, demand.BAND_MODEL_SCHEMA)


def train_event_classifier(alerts: DataFrame, target: str) -> DataFrame:
    """Fit the classifier for event-driven surges on the labelled alerts."""
    return _stored(event_classifier.fit(alerts), target, event_classifier.MODEL_SCHEMA)


def train_term_weights(
    term_counts: DataFrame, num_documents: int, target: str
) -> DataFrame:
    """Fit the text embedding on term counts from a corpus of ``num_documents`` documents."""
    return _stored(
        term_weights.fit(term_counts, num_documents), target, term_weights.MODEL
    )
