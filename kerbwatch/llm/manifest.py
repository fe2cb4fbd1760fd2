"""Merkle manifest of a dataset: a single root hash and an inclusion proof per document.

Each source's documents are the leaves of a tree, and the roots of those trees, the *subroots*, are
the leaves of a top-level tree. Both are built with ``time_forward`` processing. Nodes are labelled
in post-order, so a forward sweep sends the children's digests to each parent. A reverse sweep then
sends each child its proof: its siblings, followed by its parent's proof.

Each tree is split into bands of a few levels, and each band into subtrees of bounded size that are
processed in parallel. This avoids skew when one source holds most of the documents. Only the roots
of a band's subtrees, a few in every ten thousand nodes, are passed to the next band.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    sha2,
    split,
)

from kerbwatch.llm.ranks import rank_within_groups
from kerbwatch.llm.time_forward import Send, sweep
from kerbwatch.session import staged

# A node is keyed by ``tree``, ``level`` and ``index`` within the level. A leaf's ``tag`` is its id.
_NODE_BASE_SCHEMA = "tree bigint, level int, index bigint, digest string, tag bigint"
_NODES_SCHEMA = f"{_NODE_BASE_SCHEMA}, size bigint, is_root boolean, children array<string>, tags array<bigint>"
_PROOF_COLUMNS = ("tree", "level", "index", "digest", "tag", "proof")
# During the downward sweep a proof is serialised as one delimited string. Each step lists the
# sibling digests, with a placeholder for the node being proven.
_GAP, _NEXT = "_", ","


@dataclass(frozen=True)
class Layout:
    """Tree configuration: the ``fields`` hashed into a leaf, the ``fanout`` and the band height.

    A subtree has up to fanout ** band_levels nodes at its base. Banding does not affect digests.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    fanout: int = 3
    band_levels: int = 8

    def __post_init__(self):
        if self.fanout < 2 or self.band_levels < 1 or "doc_id" not in self.fields:
            raise ValueError(
                "a layout needs a fanout of 2, a level per band and the field doc_id"
            )

    def leaf(self) -> Column:
        """Hash a row, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
        values = (col(name).cast("string") for name in self.fields)
        encoded = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def build_manifest(docs: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Build and stage (doc_id, source, position, leaf, subroot, root, proof) for each row.

    Digests are SHA-256 in lower-case hex. Each source's leaves are sorted by doc_id. Each level is
    hashed in consecutive groups of ``fanout`` digests (the last group may be smaller) until one
    node remains. Subroots are sorted by source in byte order. ``proof`` has one step per level up
    to the root, holding the siblings ``before`` and ``after`` the path.

    Null ids and the null source sort first. Ties on id are broken by leaf digest, and duplicate
    rows get separate leaves. Other columns are ignored, and an empty input produces an empty
    manifest.
    """
    leaves, source_trees, top_tree = _build_trees(docs, layout)

    # Append the root, subroot and source to each proof to avoid joining them onto the leaves.
    subroot_proofs = top_tree.proofs(
        top_tree.roots.selectExpr("tree", "digest AS proof")
    )
    source_names = leaves.filter("rank = 0").selectExpr(
        "group AS tag", "coalesce(hex(source), '-') name"
    )
    suffixes = subroot_proofs.join(source_names, "tag").select(
        "tag", concat_ws(_NEXT, "proof", "digest", "name")
    )
    leaf_proofs = source_trees.proofs(suffixes.toDF("tree", "proof"))
    step_sql = f"struct(split_part(step, '{_GAP}', 1) before, split_part(step, '{_GAP}', 2) after)"
    return staged(
        leaf_proofs.withColumn("parts", split("proof", _NEXT)).selectExpr(
            "tag AS doc_id",
            "string(unhex(element_at(parts, -1))) AS source",
            "index AS position",
            "digest AS leaf",
            "element_at(parts, -2) AS subroot",
            "element_at(parts, -3) AS root",
            f"transform(slice(parts, 1, size(parts) - 3), step -> {step_sql}) AS proof",
        )
    )


def compute_merkle_root(docs: DataFrame, layout: Layout = Layout()) -> str | None:
    """Return the manifest root of ``docs``, or None if ``docs`` is empty.

    Runs only the forward sweeps and does not rely on a stored manifest: a copy is complete and
    unchanged if and only if the result equals the published root.
    """
    root_row = _build_trees(docs, layout)[-1].roots.select("digest").first()
    return root_row.digest if root_row else None


def diff_against_manifest(
    docs: DataFrame, manifest: DataFrame, layout: Layout = Layout()
) -> DataFrame:
    """Return (doc_id, changed, missing, extra) for ids where a full copy differs from its manifest.

    The values are row counts, so a dropped duplicate is missing and an added duplicate is extra;
    ``verify`` detects neither. Rows with a null id cannot be matched, so a changed one counts as
    both missing and extra. An intact copy returns no rows. Only digests are shuffled.
    """
    actual = docs.select(col("doc_id").cast("bigint"), layout.leaf(), lit(-1))
    signed_counts = manifest.select("doc_id", "leaf", lit(1).alias("owed")).union(
        actual
    )
    mismatches = (
        signed_counts.groupBy("doc_id", "leaf")
        .agg(F.sum("owed").alias("owed"))
        .filter("owed != 0")
    )
    counts_by_id = mismatches.groupBy("doc_id").agg(
        expr("sum(greatest(owed, 0)) AS lacking"),
        expr("sum(greatest(-owed, 0)) AS unknown"),
    )
    return counts_by_id.selectExpr(
        "doc_id",
        "if(doc_id IS NULL, 0, least(lacking, unknown)) AS changed",
        "lacking - changed AS missing",
        "unknown - changed AS extra",
    )


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a ``leaf`` digest and its inclusion ``proof``."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def verify(
    docs: DataFrame, manifest: DataFrame, layout: Layout = Layout()
) -> DataFrame:
    """Verify each row of ``docs``, a full dataset or any subset, against its inclusion proof.

    Returns the doc_id, the manifest's leaf, subroot, root and proof, the ``folded_root`` recomputed
    from the row's current content, and ``verified``, which is true if the two roots match.

    A row is checked against the first entry with the same digest, falling back to the minimum leaf
    with the same id. An unmatched row, such as a changed row with a null id, gets nulls and fails.
    """
    digests = staged(
        docs.select(col("doc_id").cast("bigint"), layout.leaf().alias("found"))
    )
    manifest_digests = manifest.select(col("leaf").alias("found"))
    min_leaf_by_id = manifest.groupBy("doc_id").agg(F.min("leaf").alias("least"))
    matched = digests.join(manifest_digests, "found", "semi").selectExpr(
        "doc_id", "found", "found AS leaf"
    )
    unmatched = digests.join(manifest_digests, "found", "anti").join(
        min_leaf_by_id, "doc_id", "left"
    )
    lookup_keys = matched.union(
        unmatched.selectExpr("doc_id", "found", "coalesce(least, found)")
    )

    row_number = F.row_number().over(
        Window.partitionBy("leaf").orderBy("source", "position")
    )
    entries = manifest.drop("doc_id").withColumn("copy", row_number).filter("copy = 1")
    recomputed = lookup_keys.join(entries, "leaf", "left").withColumn(
        "folded_root", root_from_proof("found", "proof")
    )
    return recomputed.selectExpr(
        "doc_id",
        "if(root IS NULL, NULL, leaf) AS leaf",
        "subroot",
        "root",
        "proof",
        "folded_root",
        "coalesce(folded_root = root, false) AS verified",
    )


def _build_trees(
    docs: DataFrame, layout: Layout
) -> tuple[DataFrame, "_Forest", "_Forest"]:
    """Return the ranked leaves, the per-source trees and the top-level tree over their roots."""
    digests = docs.select(
        col("source").cast("string"),
        col("doc_id").cast("bigint").alias("tag"),
        layout.leaf().alias("digest"),
    )
    leaves = rank_within_groups(digests, "source", "tag", "digest")
    source_trees = _Forest(leaves, layout)
    subroots = source_trees.roots.selectExpr("0 AS dataset", "tree AS tag", "digest")
    return (
        leaves,
        source_trees,
        _Forest(rank_within_groups(subroots, "dataset", "tag"), layout),
    )


class _Forest:
    """One Merkle tree per group of (digest, tag) rows ranked by ``rank_within_groups``."""

    def __init__(self, leaves: DataFrame, layout: Layout):
        self.fanout = layout.fanout
        self.height = layout.band_levels
        leaf_exprs = "group AS tree", "0 AS level", "rank AS index", "digest", "tag"
        nodes = leaves.selectExpr(
            *leaf_exprs, "group_size AS size", "group_size = 1 AS is_root"
        )
        max_leaf_count = nodes.agg(F.max("size")).first()[0] or 0
        roots = [nodes.filter("is_root")]
        self.bands = {}
        base_level = 0
        while self.fanout**base_level < max_leaf_count:
            base_nodes = nodes.filter(f"level = {base_level} AND NOT is_root")
            nodes = self.bands[base_level] = staged(
                self._sweep_up(base_nodes, base_level)
            )
            roots.append(nodes.filter("is_root").drop("children", "tags"))
            base_level += self.height
        self.roots = reduce(DataFrame.union, roots)

    def proofs(self, suffixes: DataFrame) -> DataFrame:
        """Return each leaf with its ``proof``, ending in its tree's entry in ``suffixes``."""
        root_proofs = staged(self.roots.join(suffixes, "tree").select(*_PROOF_COLUMNS))
        node_proofs = root_proofs.limit(0)
        for base_level in reversed(self.bands):
            band_root_proofs = root_proofs.filter(
                col("level").between(base_level + 1, base_level + self.height)
            )
            node_proofs = self._sweep_down(
                self.bands[base_level], node_proofs.union(band_root_proofs), base_level
            )
        return node_proofs.union(root_proofs.filter("level = 0"))

    def _sweep_up(self, base_nodes: DataFrame, base_level: int) -> DataFrame:
        """Compute the nodes of the band above ``base_level``.

        Labels are (tree, end, level), where end is the exclusive end of the node's leaf range,
        assuming a full subtree.
        """
        fanout = self.fanout
        top_level = base_level + self.height

        def hash_children(
            label: tuple, inbox: list[tuple], send: Send
        ) -> Iterator[tuple]:
            tree, end, level = label
            _, children, tags, (size, *_) = zip(*sorted(inbox))
            index = end // fanout**level - 1
            is_root = fanout**level >= size
            digest = hashlib.sha256("".join(children).encode()).hexdigest()
            yield tree, level, index, digest, None, size, is_root, children, tags
            if level < top_level and not is_root:
                parent_label = (
                    tree,
                    (index // fanout + 1) * fanout ** (level + 1),
                    level + 1,
                )
                send(parent_label, (index, digest, None, size))

        parent_end = expr(f"(index div {fanout} + 1) * {fanout ** (base_level + 1)}")
        return sweep(
            base_nodes,
            ["index", "digest", "tag", "size"],
            label=[col("tree"), parent_end, lit(base_level + 1)],
            tile=[col("tree"), expr(f"index div {fanout**self.height}")],
            visit=hash_children,
            columns=_NODES_SCHEMA,
        )

    def _sweep_down(
        self, band: DataFrame, node_proofs: DataFrame, base_level: int
    ) -> DataFrame:
        """Compute the proofs at ``base_level``. Negated labels sort parents before children."""
        fanout = self.fanout
        top_level = base_level + self.height

        def propagate_proof(
            label: tuple, inbox: list[tuple], send: Send
        ) -> Iterator[tuple]:
            tree, end, level = label[0], -label[1], -label[2]
            # Each node receives two messages: its stored row (with a null proof) and its proof.
            (_, children, tags), (parent_proof, _, _) = sorted(
                inbox, key=lambda msg: msg[0] is not None
            )
            for i, (digest, tag) in enumerate(zip(children, tags)):
                index = end // fanout ** (level - 1) - fanout + i
                proof = "".join(
                    [*children[:i], _GAP, *children[i + 1 :], _NEXT, parent_proof]
                )
                if level - 1 == base_level:
                    yield tree, base_level, index, digest, tag, proof
                else:
                    send(
                        (tree, -(index + 1) * fanout ** (level - 1), 1 - level),
                        (proof, (), ()),
                    )

        spans_sql = ", ".join(
            f"{min(fanout**level, 2**62)}L" for level in range(top_level + 1)
        )
        messages = band.unionByName(node_proofs, allowMissingColumns=True)
        return sweep(
            messages.selectExpr("*", f"(index + 1) * array({spans_sql})[level] AS end"),
            ["proof", "children", "tags"],
            label=[col("tree"), -col("end"), -col("level")],
            tile=[col("tree"), expr(f"(end - 1) div {fanout**top_level}")],
            visit=propagate_proof,
            columns=f"{_NODE_BASE_SCHEMA}, proof string",
        )
