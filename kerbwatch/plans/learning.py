"""Queries that train a model, save it, and apply it to unseen data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from kerbwatch.functions import clock
from kerbwatch.functions.matrices import SparseTargets
from kerbwatch.functions.text import contains_ignore_case
from kerbwatch.jobs import training
from kerbwatch.models import demand, event_classifier, term_weights
from kerbwatch.operators import explain, search
from kerbwatch.operators.alerts import filter_surge_alerts
from kerbwatch.session import new_scratch_path, staged
from kerbwatch.sources.inputs import read_table, repartition_small_input

TEST_DAY_INTERVAL = 5


def dropoff_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly drop-offs per zone for the log's last day, training on earlier days."""
    events = read_table(spark, data_dir, "ride_events")
    first_day, last_day = demand.get_day_range(events)
    model = training.train_forecast(
        events, first_day, last_day, new_scratch_path(spark, "forecast")
    )
    return demand.forecast_day(model, events, last_day)


def learned_anomaly_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last day's windows against anomaly bands calibrated on earlier days."""
    events = read_table(spark, data_dir, "ride_events")
    first_day, last_day = demand.get_day_range(events)
    model = training.train_bands(
        events, first_day, last_day, new_scratch_path(spark, "bands")
    )
    return demand.score_with_bands(
        model, demand.filter_day_range(events, last_day, last_day + 1)
    )


def event_surge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each surge in the test set is event-driven.

    Every fifth day of the month is held out for testing; the model is trained on the rest.
    """
    surges = filter_surge_alerts(read_table(spark, data_dir, "surge_alerts"))
    is_test_day = dayofmonth(clock.utc_date("window_time")) % TEST_DAY_INTERVAL == 0
    model_path = new_scratch_path(spark, "classifier")
    model = training.train_event_classifier(surges.filter(~is_test_day), model_path)
    predictions = event_classifier.predict(model, surges.filter(is_test_day))
    return predictions.selectExpr(
        "alert_id", "event_confirmed", "probability", "event_driven"
    )


def learned_document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each surge alert's three nearest messages using term weights fitted to the corpus."""
    messages = read_table(spark, data_dir, "event_documents")
    message_terms = staged(
        term_weights.term_counts(
            repartition_small_input(messages), "message_id", "document_text"
        )
    )
    model = training.train_term_weights(
        message_terms, messages.count(), new_scratch_path(spark, "terms")
    )

    alert_questions = explain.with_question(
        filter_surge_alerts(read_table(spark, data_dir, "surge_alerts"))
    )
    questions = staged(alert_questions.select("question", "zone").distinct())
    question_terms = term_weights.term_counts(
        repartition_small_input(questions), "question", "question"
    )
    neighbours = search.find_nearest_neighbours(
        term_weights.embed(question_terms, model).join(questions, "question"),
        term_weights.embed(message_terms, model),
        layout=SparseTargets,
    )
    neighbours_with_text = search.with_documents(neighbours, messages, "message_id")
    hits = neighbours_with_text.withColumn(
        "on_topic", contains_ignore_case("document_text", "zone")
    )
    return alert_questions.join(hits, "question").selectExpr(
        "alert_id", "hit_rank", "message_id", "score", "on_topic"
    )
