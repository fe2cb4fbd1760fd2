"""Queries for assigning and dispatching crews and auditing the dispatch agent."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.functions import reports
from kerbwatch.jobs import agents, dispatching
from kerbwatch.jobs.backfill import backfill
from kerbwatch.jobs.work_orders import record_work_orders
from kerbwatch.models.calls import Model
from kerbwatch.models.offline import RULE_AGENT
from kerbwatch.operators import agent_answers, dispatch
from kerbwatch.operators.alerts import deduplicate_surge_alerts, filter_surge_alerts
from kerbwatch.operators.crew_bookings import book_crews
from kerbwatch.operators.crew_sharing import share_crews
from kerbwatch.session import new_scratch_path
from kerbwatch.sources import schemas
from kerbwatch.sources.inputs import read_table, repartition_small_input

_EVENT_CONFIRMED_COLUMN = "event_confirmed"


def _read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "surge_alerts")


def _read_crews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "swap_crews")


def _read_agent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "agent_calls"))


def _plan_alert_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    surges = filter_surge_alerts(_read_alerts(spark, data_dir))
    return dispatch.plan_dispatches(
        surges, _read_crews(spark, data_dir), _EVENT_CONFIRMED_COLUMN
    )


def swap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated battery swaps and crews needed per surge, with the underlying metrics."""
    surges = deduplicate_surge_alerts(_read_alerts(spark, data_dir))
    return dispatch.with_workload(surges.selectExpr(*schemas.WINDOW_METRICS))


def dispatch_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each surge alert's priority, move-task suppression and workload without dispatching."""
    return dispatch.decide_dispatch(
        filter_surge_alerts(_read_alerts(spark, data_dir)), _EVENT_CONFIRMED_COLUMN
    ).selectExpr(
        "alert_id",
        "zone",
        "window_time",
        "is_critical",
        "move_tasks_suppressed",
        "priority",
        "estimated_swaps",
        "crews_needed",
    )


def crew_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the zone's available crews to each surge alert's crew slots, keeping unfilled slots."""
    slots = dispatch.explode_crew_slots(_plan_alert_dispatches(spark, data_dir))
    return slots.selectExpr("alert_id", "crew_slot", "zone", "crew_id", "priority")


def crew_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule crews for successive surges without double-booking, and report shortfalls."""
    return book_crews(swap_estimates(spark, data_dir), _read_crews(spark, data_dir))


def city_crew_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each city's available crews among its concurrent surges, borrowing across zones."""
    decisions = dispatch.decide_dispatch(
        deduplicate_surge_alerts(_read_alerts(spark, data_dir)), _EVENT_CONFIRMED_COLUMN
    )
    zones = read_table(spark, data_dir, "service_zones")
    return share_crews(decisions, _read_crews(spark, data_dir), zones)


def dispatch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON request payload for the dispatch service for each surge alert."""
    return _plan_alert_dispatches(spark, data_dir).select("alert_id", "dispatch_json")


def ops_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three-section operator report for each surge alert."""
    alert_reports = dispatch.with_queued_response(
        _plan_alert_dispatches(spark, data_dir)
    ).withColumn("report", reports.report())
    crews_sent = "bigint(size(crew_ids)) AS crews_sent"
    return alert_reports.selectExpr(
        "alert_id", "estimated_swaps", crews_sent, "ops_summary", "report"
    )


def dispatch_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send one request per zone and window, and return the outbox log of requests and responses."""
    outbox = dispatching.Outbox(
        spark, new_scratch_path(spark, "outbox"), schemas.ALERT_REQUEST
    )
    dispatching.send_first_alerts(
        _read_alerts(spark, data_dir), _read_crews(spark, data_dir), outbox
    )
    return outbox.log.read().selectExpr("alert_id", *schemas.AGENT_REQUEST)


def dispatch_battery_crews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch battery-swap crews once per surge and return the action log."""
    output_dir = new_scratch_path(spark, "dispatch")
    actions = dispatching.dispatch_alerts(
        _read_alerts(spark, data_dir), _read_crews(spark, data_dir), output_dir
    )
    return actions.read().selectExpr(*schemas.ALERT_REQUEST)


def events_to_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill surges, explanations and dispatches from ride events, and return the action log."""
    actions = backfill(
        read_table(spark, data_dir, "ride_events"),
        repartition_small_input(read_table(spark, data_dir, "event_documents")),
        _read_crews(spark, data_dir),
        new_scratch_path(spark, "backfill"),
    )
    return actions.read().drop("hit_scores")


def agent_dispatch(
    spark: SparkSession, data_dir: str, agent: Model = RULE_AGENT
) -> DataFrame:
    """Run the tool-calling ``agent`` and return its stored responses, one per surge."""
    alerts = _read_alerts(spark, data_dir)
    crews = _read_crews(spark, data_dir)
    return agents.dispatch_by_agent(
        alerts, crews, new_scratch_path(spark, "agent"), agent
    ).read()


def suppressed_move_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute savings per city and month from suppressing scooter moves in event-driven surges."""
    zones = read_table(spark, data_dir, "service_zones")
    return dispatch.move_savings(
        deduplicate_surge_alerts(_read_alerts(spark, data_dir)),
        zones,
        _EVENT_CONFIRMED_COLUMN,
    )


def response_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each agent response into its three sections without storing them."""
    sections = agent_answers.with_response_sections(_read_agent_calls(spark, data_dir))
    return sections.selectExpr("call_id", *schemas.REPORT_SECTIONS)


def ops_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the action log parsed from the agent's free-text responses."""
    output_path = new_scratch_path(spark, "actions")
    return agents.log_agent_actions(
        _read_agent_calls(spark, data_dir), output_path
    ).read()


def crew_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return one work order for each crew listed in a delivered agent request."""
    orders = record_work_orders(
        _read_agent_calls(spark, data_dir), new_scratch_path(spark, "orders")
    ).read()
    detail_cols = ("ordered_ts", "assigned_zone", "priority")
    return orders.select("call_id", "crew_id", "item_no", *schemas.WINDOW, *detail_cols)


def latest_action_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest action for each zone from the agent's append-only log."""
    return agent_answers.latest_per_zone(read_table(spark, data_dir, "agent_calls"))


def agent_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each agent response for compliance with the dispatch rules."""
    return agent_answers.audit_rules(
        _read_agent_calls(spark, data_dir), _read_alerts(spark, data_dir)
    )


def agent_crew_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count agent dispatches per crew, identifying unknown crews and out-of-zone assignments."""
    return agent_answers.summarize_crew_load(
        _read_agent_calls(spark, data_dir), _read_crews(spark, data_dir)
    )


def undelivered_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surges with no confirmed request delivery to the dispatch service."""
    return agent_answers.find_undelivered_surges(
        _read_alerts(spark, data_dir), _read_agent_calls(spark, data_dir)
    )
