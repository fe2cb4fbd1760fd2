"""Dispatch through a user-supplied tool-calling agent, and log the agent's responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbwatch.functions.strict_json import parse_object, scalar
from kerbwatch.jobs.dispatching import Outbox
from kerbwatch.models.calls import Model
from kerbwatch.operators import dispatch
from kerbwatch.operators.agent import MAX_ROUNDS, Tool, run_agent_loop
from kerbwatch.operators.agent_answers import with_response_sections
from kerbwatch.operators.alerts import deduplicate_surge_alerts
from kerbwatch.operators.keyed import anti_join_null_safe
from kerbwatch.sources import schemas
from kerbwatch.sources.schemas import WINDOW_KEY
from kerbwatch.sources.tables import AppendLog, Table

INSTRUCTIONS = f"""\
You answer one drop-off surge of a scooter fleet, described as JSON in the next message.
Send battery-swap crews, and never plan to move scooters when move_tasks_suppressed is true.
To use a tool, reply with nothing but {{"tool": name, "arguments": object}}. The tools are:
- list_crews: gives the number of available crews in the zone and the first crew_ids, as many as
  its argument count says or else as many as are needed.
- send_dispatch: its arguments are the request, with action "{dispatch.ACTION}", zone, reason,
  estimated_swaps_needed, crews (crew_id, assigned_zone, priority), move_tasks_suppressed and
  suppression_reason. Only the first valid request is sent.
- notify_staff: its argument message is passed on to the staff on duty, once.
End with a report of three sections, each label on its own line after a blank one:
"Operations Summary:", "Dispatch JSON:" and "API Response:"."""


def build_agent_tools(
    crews: DataFrame, root: str, transport: Model | None = None
) -> dict[str, Tool]:
    """Build the dispatch agent's tools. Each is scoped to the surge the agent is handling."""
    outbox = Outbox(
        crews.sparkSession, f"{root}/outbox", schemas.AGENT_REQUEST, transport
    )
    notification_log = AppendLog(
        crews.sparkSession, f"{root}/notices", schemas.AGENT_NOTICE, WINDOW_KEY
    )

    def list_crews(tool_calls: DataFrame) -> DataFrame:
        count_sql = "coalesce(try_cast(get_json_object(arguments, '$.count') AS int), crews_needed)"
        crew_ids_sql = (
            f"slice(roster, 1, int(least(greatest({count_sql}, 0), size(roster))))"
        )
        return dispatch.with_roster(tool_calls, crews).selectExpr(
            "*",
            f"to_json(struct(size(roster) AS available, {crew_ids_sql} AS crew_ids)) AS result",
        )

    def send_dispatch(tool_calls: DataFrame) -> DataFrame:
        is_valid = (
            f"{scalar('request.action', 'string')} = '{dispatch.ACTION}'"
            f" AND {scalar('request.zone', 'string')} = zone"
        )
        parsed_calls = tool_calls.withColumn(
            "request", parse_object("arguments", ["action", "zone"])
        )
        outbox.send(
            parsed_calls.filter(is_valid).selectExpr(
                *WINDOW_KEY, "arguments AS dispatch_json"
            )
        )
        error_json = '{"error":"the request needs the dispatch action and the zone of this surge"}'
        responses = parsed_calls.join(
            outbox.log.read_around(tool_calls), WINDOW_KEY, "left"
        )
        return responses.selectExpr(
            "*", f"if({is_valid}, api_response, '{error_json}') AS result"
        )

    def notify_staff(tool_calls: DataFrame) -> DataFrame:
        message_sql = (
            "coalesce(get_json_object(arguments, '$.message'), arguments) AS message"
        )
        notification_log.append_unseen(tool_calls.selectExpr(*WINDOW_KEY, message_sql))
        return tool_calls.withColumn("result", lit(dispatch.QUEUED_REPLY))

    return {
        "list_crews": list_crews,
        "send_dispatch": send_dispatch,
        "notify_staff": notify_staff,
    }


def surge_answers_table(spark: SparkSession, root: str) -> Table:
    """Return the table under ``root`` that stores the agent's latest attempt per enriched surge."""
    return Table(spark, f"{root}/surge_answers", schemas.SURGE_RESPONSE, WINDOW_KEY)


def answer_pending_surges(
    decisions: DataFrame,
    response_table: Table,
    agent: Model,
    tools: dict[str, Tool],
    max_rounds: int = MAX_ROUNDS,
    logged: AppendLog | None = None,
) -> None:
    """Run ``agent`` on each new or previously failed surge, and upsert its responses.

    ``response_table`` also tracks each surge's ``attempts``. Only successful responses are appended
    to ``logged``.
    """
    existing_responses = response_table.read()
    pending_surges = anti_join_null_safe(
        decisions, existing_responses.filter("error IS NULL"), WINDOW_KEY
    )
    responses = with_response_sections(
        run_agent_loop(pending_surges, INSTRUCTIONS, agent, tools, max_rounds)
    )
    if logged:
        logged.append_unseen(responses.filter("error IS NULL"))
    prior_attempts = existing_responses.filter("error IS NOT NULL").selectExpr(
        *WINDOW_KEY, "attempts AS earlier"
    )
    response_table.upsert(
        responses.join(prior_attempts, WINDOW_KEY, "left").selectExpr(
            "*",
            "coalesce(earlier, 0) + 1 AS attempts",
            "if(error IS NULL, NULL, now()) failed_ts",
        )
    )


def dispatch_by_agent(
    alerts: DataFrame,
    crews: DataFrame,
    root: str,
    agent: Model,
    transport: Model | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> Table:
    """Run ``agent`` on the first surge alert per zone and window, and return the response table."""
    response_table = Table(
        alerts.sparkSession, f"{root}/answers", schemas.ALERT_RESPONSE, WINDOW_KEY
    )
    decisions = dispatch.decide_dispatch(
        deduplicate_surge_alerts(alerts), "event_confirmed"
    )
    answer_pending_surges(
        decisions,
        response_table,
        agent,
        build_agent_tools(crews, root, transport),
        max_rounds,
    )
    return response_table


def log_agent_actions(agent_calls: DataFrame, target_path: str) -> Table:
    """Overwrite the action log at ``target_path`` with one row per call, parsed into sections."""
    table = Table(agent_calls.sparkSession, target_path, schemas.AGENT_ACTION)
    table.replace(with_response_sections(agent_calls))
    return table
