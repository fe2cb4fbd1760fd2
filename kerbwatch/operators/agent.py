"""Run a tool-calling agent for many conversations at once, one Spark stage per round.

An agent is a ``Model`` that receives the conversation history as a JSON list of objects with
``role`` and ``content``. It calls a tool by returning ``{"tool": name, "arguments": ...}``; any
other response is final. Tools are DataFrame transforms that handle all of a round's calls together.
Each round's responses are checkpointed before its tools run, so recomputation after an executor
loss can't change a decision that has already been acted on.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_json, when

from kerbwatch.functions.strict_json import parse_object, scalar
from kerbwatch.models.calls import Model, generate
from kerbwatch.session import checkpoint_reliably

MAX_ROUNDS = 10

# Takes the tool-call rows, with the JSON column ``arguments``, and adds a ``result`` to each.
Tool = Callable[[DataFrame], DataFrame]

_UNKNOWN_TOOL = "?"


def _message_struct(role: str, content_col: str) -> str:
    return f"struct('{role}' AS role, {content_col} AS content)"


def _reject_unknown_tool(calls: DataFrame) -> DataFrame:
    return calls.withColumn("result", lit('{"error":"no such tool"}'))


def run_agent_loop(
    df: DataFrame,
    system_prompt: str,
    agent: Model,
    tools: Mapping[str, Tool],
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Prompt the agent with each row of ``df`` as JSON, and run it until it gives a final answer.

    Adds ``rounds``, ``response``, ``error`` and the ``outcome``: answered, failed or round_limit.
    """
    if max_rounds < 1:
        raise ValueError("an agent needs at least one round")
    initial_messages = f"{_message_struct('system', 'instructions')}, {_message_struct('user', 'brief')}"
    active_conversations = (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        .selectExpr("*", "to_json(struct(*), map('timeZone', 'UTC')) AS brief")
        .withColumn("instructions", lit(system_prompt))
        .selectExpr(*df.columns, f"array({initial_messages}) AS messages")
    )
    final_turns = []
    for round_number in range(1, max_rounds + 1):
        turn = _run_agent_turn(active_conversations, agent, list(tools)).withColumn(
            "rounds", lit(round_number)
        )
        if round_number == max_rounds:
            final_turns.append(turn)
            break
        final_turns.append(turn.filter("tool IS NULL"))
        requested_tools = [
            row.tool for row in turn.select("tool").dropna().distinct().collect()
        ]
        if not requested_tools:
            break
        new_messages = f"array({_message_struct('assistant', 'answer')}, {_message_struct('tool', 'result')})"
        updated_conversations = (
            tools.get(name, _reject_unknown_tool)(
                turn.filter(col("tool") == name)
            ).selectExpr(*df.columns, f"messages || {new_messages} AS messages")
            for name in requested_tools
        )
        active_conversations = reduce(DataFrame.union, updated_conversations)
    return reduce(DataFrame.union, final_turns).selectExpr(
        *df.columns,
        "CASE WHEN error IS NOT NULL THEN 'failed' WHEN tool IS NULL THEN 'answered'"
        " ELSE 'round_limit' END AS outcome",
        "rounds",
        "if(tool IS NULL, answer, NULL) AS response",
        f"if(tool IS NULL, error, 'no answer within {max_rounds} rounds') AS error",
    )


def _run_agent_turn(
    conversations: DataFrame, agent: Model, tool_names: list[str]
) -> DataFrame:
    responses = generate(
        conversations.withColumn("transcript", to_json("messages")),
        ["transcript"],
        agent,
    )
    parsed = responses.withColumn(
        "request", parse_object("answer", ["tool", "arguments"])
    ).selectExpr(
        *conversations.columns,
        "answer",
        "error",
        f"{scalar('request.tool', 'string')} AS tool",
        "to_json(request.arguments) AS arguments",
    )
    tool = col("tool")
    resolved_tool = when(
        ~tool.isin(tool_names) & tool.isNotNull(), _UNKNOWN_TOOL
    ).otherwise(tool)
    return checkpoint_reliably(parsed.withColumn("tool", resolved_tool))
