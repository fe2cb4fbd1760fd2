"""Pure-Python reference implementations of conversation repair and Merkle manifests."""

import hashlib
import re
from collections import Counter, defaultdict
from heapq import heappop, heappush
from itertools import batched, pairwise

WHITESPACE = " \t\n\v\f\r"
LEGAL = re.compile("(s?(ua)+)?")
LEGAL_START = re.compile("s?(ua)*u?")


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_turn_violations(turns: list[tuple[str, str]]) -> list[str | None]:
    """Return the first violation for each (role, text) turn, or None if it has none."""
    seen, violations = set(), []
    for role, text in turns:
        if not text.strip(WHITESPACE):
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(
                None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return violations


def find_min_cost_repair(
    turns: list[tuple[str, str]], exhaustive: bool = False
) -> tuple:
    """Return (cost, edit script, repaired turns) using uniform-cost search over edit scripts.

    Unless ``exhaustive``, a script is pruned if another has reached the same position and last
    role at a lower cost. Ties go to the script that sorts first in ASCII order.
    """
    violations = find_turn_violations(turns)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, script, position, repaired = heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(turns) and LEGAL.fullmatch(initials):
            return cost, script, repaired
        if not LEGAL_START.fullmatch(initials) or (position, initials[-1:]) in visited:
            continue
        if not exhaustive:
            visited.add((position, initials[-1:]))
        transitions = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            transitions.append((4, "D", 1, []))
            if violations[position] in (None, "truncated"):
                penalty, text = 3 * bool(violations[position]), turns[position][1]
                transitions.append((penalty, "K", 1, [turns[position]]))
                transitions += [
                    (3 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, emitted in transitions:
            heappush(
                heap,
                (
                    cost + edit_cost,
                    script + edit,
                    position + consumed,
                    (*repaired, *emitted),
                ),
            )


def repairs(rows: list[tuple]) -> dict[int, tuple[tuple, tuple]]:
    """Return each conversation's report and repaired turns from (conv_id, turn, role, text) rows."""
    conversations, results = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    conversations.pop(None, None)
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows if row[0]
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        counts = Counter(find_turn_violations(turns))
        illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, script, repaired = find_min_cost_repair(turns)
        violation_counts = counts["blank"], counts["duplicate"], counts["truncated"]
        results[conv_id] = (
            conv_id,
            gaps,
            *violation_counts,
            illegal_transitions,
            cost,
            script,
        ), repaired
    return results


def hash_leaf(row: tuple) -> str:
    return sha256_hex(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_merkle_tree(
    leaves: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root and each leaf's inclusion proof: its (left, right) siblings at each level."""
    nodes = leaves
    proofs = [[] for _ in leaves]
    leaves_per_node = 1
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(groups[group_index][:position]),
                    "".join(groups[group_index][position + 1 :]),
                )
            )
        nodes = [sha256_hex("".join(group)) for group in groups]
        leaves_per_node = leaves_per_node * fanout
    return nodes[0], proofs


def manifest_of(rows: list[tuple], fanout: int = 3) -> list[tuple]:
    """Build the Merkle manifest for (doc_id, source, lang, n_chars, text) rows."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append((row[0] is not None, row[0], hash_leaf(row)))
    sources = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        build_merkle_tree([leaf for *_, leaf in sorted(by_source[name])], fanout)
        for name in sources
    ]
    root, source_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (doc_id, source, position, leaf, subroot, root, proofs[position] + source_proof)
        for source, (subroot, proofs), source_proof in zip(
            sources, trees, source_proofs
        )
        for position, (_, doc_id, leaf) in enumerate(sorted(by_source[source]))
    ]


def compute_root_from_proof(node_hash: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        node_hash = sha256_hex(left + node_hash + right)
    return node_hash
