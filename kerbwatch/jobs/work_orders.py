"""Crew work orders, extracted from the dispatch agent's responses by a pluggable rule."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.functions.strict_json import items, parse_object_array_sql, scalar
from kerbwatch.operators.agent_answers import with_response_sections
from kerbwatch.operators.dispatch import ACTION, DELIVERED_STATUSES
from kerbwatch.operators.lateral import Rule, SqlRule, expand
from kerbwatch.session import scratch_scope, staged
from kerbwatch.sources import schemas
from kerbwatch.sources.tables import Table

log = logging.getLogger(__name__)


def _string_field_sql(key: str) -> str:
    return scalar(f"try_variant_get(item, '$.{key}')", "string")


_IS_DELIVERED_SQL = f"""exists(
    {parse_object_array_sql("api_response", ["status"])},
    reply -> {scalar("reply.status", "string")} IN {DELIVERED_STATUSES})"""

_CREW_LISTS_SQL = f"""transform(
    {parse_object_array_sql("dispatch_json", ["action", "crews"])},
    request -> transform(
        if({scalar("request.action", "string")} = '{ACTION}', {items("request.crews")}, NULL),
        (item, place) -> struct(
            {_string_field_sql("crew_id")} AS crew_id, place + 1 AS item_no,
            {_string_field_sql("assigned_zone")} AS assigned_zone, {_string_field_sql("priority")} AS priority)))"""

# Emit one order per crew in a delivered dispatch request, keeping the first item for each crew_id.
CREW_ORDERS_RULE = SqlRule(
    f"""if({_IS_DELIVERED_SQL}, transform({_CREW_LISTS_SQL}, named -> filter(
        named, crew -> crew.item_no = array_position(named.crew_id, crew.crew_id)))[0], NULL)""",
    {
        "crew_id": "string",
        "item_no": "int",
        "assigned_zone": "string",
        "priority": "string",
    },
)


def failed_calls_table(spark: SparkSession, path: str) -> Table:
    """Return the table of calls that raised rule errors in the last run into ``path``."""
    return Table(
        spark, f"{path}/failed", {**schemas.WORK_ORDER_CALL, "error": "string"}
    )


def record_work_orders(
    calls: DataFrame, target: str, rule: Rule = CREW_ORDERS_RULE
) -> Table:
    """Overwrite the table at ``target`` with the orders that ``rule`` extracts from agent calls.

    The rule can reference a call's columns and its three response sections. Each order is stored
    with its call's id, zone and window, and the response timestamp as ``ordered_ts``.
    """
    spark = calls.sparkSession
    table = Table(spark, target, schemas.WORK_ORDER_CALL | rule.columns)
    error_table = failed_calls_table(spark, target)
    responses = with_response_sections(calls).selectExpr("*", "ended_ts AS ordered_ts")
    with scratch_scope():
        results = staged(expand(responses, rule).select(*table.schema, "error"))
        table.replace(results.filter("error IS NULL"))
        error_table.replace(results.filter("error IS NOT NULL"))
    if count := error_table.read().count():
        log.warning(
            "the rule failed on %d calls, which are kept in %s", count, error_table.path
        )
    return table
