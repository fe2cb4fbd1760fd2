"""Deterministic stubs for a language model and an agent.

They let the model jobs run offline, and show the interface a real client must implement.
"""

import json
import re

from kerbwatch.functions.reports import SECTION_LABELS
from kerbwatch.models.calls import Model
from kerbwatch.operators import dispatch

_BEST_DOCUMENT = re.compile(
    r"^Document 1 \(Score: [^)]*\):\nSource: .*\n(?:# )?(.+)", re.MULTILINE
)


def quote_best_document(prompt: str) -> str:
    """Answer an explanation prompt with the first sentence of its top-ranked document."""
    match = _BEST_DOCUMENT.search(prompt)
    if not match:
        return "No document was found that explains this surge."
    first_sentence = match[1].split(". ")[0].rstrip(". ")
    return f'The closest note on this surge is "{first_sentence}".'


def follow_the_rules(transcript: str) -> str:
    """Act as a rule-based dispatch agent: list the crews, send one request, then report."""
    messages = json.loads(transcript)
    surge = json.loads(messages[1]["content"])
    tool_results = [
        message["content"] for message in messages if message["role"] == "tool"
    ]
    if not tool_results:
        return json.dumps({"tool": "list_crews", "arguments": {}})

    zone = surge["zone"]
    suppressed = surge["move_tasks_suppressed"]
    crew_ids = json.loads(tool_results[0])["crew_ids"]
    request = {
        "action": dispatch.ACTION,
        "zone": zone,
        "reason": dispatch.EVENT_REASON if suppressed else dispatch.PLAIN_REASON,
        "estimated_swaps_needed": surge["estimated_swaps"],
        "crews": [
            {"crew_id": crew_id, "assigned_zone": zone, "priority": surge["priority"]}
            for crew_id in crew_ids
        ],
        "move_tasks_suppressed": suppressed,
        "suppression_reason": dispatch.SUPPRESSION_REASON if suppressed else None,
    }
    if len(tool_results) == 1:
        return json.dumps({"tool": "send_dispatch", "arguments": request})

    summary = f"{len(crew_ids)} of {surge['crews_needed']} needed crews go to {zone}."
    bodies = [summary, json.dumps(request, ensure_ascii=False), tool_results[1]]
    sections = zip(SECTION_LABELS.values(), bodies, strict=True)
    return "\n\n".join(f"{label}\n{body}" for label, body in sections)


QUOTING_WRITER = Model(quote_best_document)
RULE_AGENT = Model(follow_the_rules)
