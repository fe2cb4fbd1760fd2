"""Fixity audit of web archive replicas using Merkle trees.

Each replica's trees are built and persisted where its files are stored. An audit reads only the
trees: it compares one root per archive and descends only into branches that differ. Nodes cover
fixed offset ranges, so a missing or corrupt record does not renumber the branches after it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    expr,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from kerbwatch.session import staged
from kerbwatch.sources import folders

RANGE_BYTES = 1 << 16
FAN_OUT = 32

_LEAF, _BRANCH = b"\0", b"\1"
_COMPLETION_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class MerkleTrees:
    """One Merkle tree per archive, stored as one DataFrame per level from leaves to roots.

    Every row has an ``archive``, a ``parent`` index in the next level and a ``hash``. Non-leaf
    rows also have their own index, ``node``, and the number of ``records`` in their subtree.
    """

    levels: tuple[DataFrame, ...]

    def roots(self) -> DataFrame:
        """Return (archive, root, records), with the root hash hex-encoded."""
        return self.levels[-1].selectExpr(
            "archive", "lower(hex(hash)) AS root", "records"
        )

    def level(self, height: int) -> DataFrame:
        """Return the nodes at ``height``, or the roots if ``height`` is above the top level."""
        return self.levels[min(height, len(self.levels) - 1)]


def build_trees(records: DataFrame, folder: str) -> MerkleTrees:
    """Build Merkle trees from ``warc.read_records`` output and write them to a new ``folder``.

    A leaf hashes a record's offset, length and digest, and a branch hashes its children in order.
    A node with one child reuses that child's hash, so a root depends only on its own archive.
    Rows without an archive or a valid offset are dropped. The rest are deduplicated on archive,
    offset, length and digest, using null-safe equality for length and digest.
    """
    spark = records.sparkSession

    def persist_level(df: DataFrame, height: int) -> DataFrame:
        df.write.parquet(f"{folder}/level-{height:02d}")
        return spark.read.schema(df.schema).parquet(f"{folder}/level-{height:02d}")

    valid_records = records.filter("archive IS NOT NULL AND offset >= 0")
    deduplicated = valid_records.groupBy("archive", "offset", "length", "digest").agg(
        F.max("record_id").alias("record_id"), F.max("target_uri").alias("target_uri")
    )
    payload = format_string("%d:%d:%s", "offset", "length", F.hex("digest")).cast(
        "binary"
    )
    leaves = deduplicated.withColumns(
        {
            "hash": _hash_node(_LEAF, payload),
            "parent": expr(f"offset div {RANGE_BYTES}"),
        }
    )
    levels = [persist_level(leaves, 0)]
    max_node_index = levels[0].agg(F.max("parent")).first()[0] or 0
    nodes = levels[0].withColumns({"node": col("offset"), "records": lit(1)})
    while True:
        nodes = persist_level(_build_parent_level(nodes), len(levels))
        levels.append(nodes)
        if not max_node_index:
            folders.create_marker(spark, f"{folder}/{_COMPLETION_MARKER}")
            return MerkleTrees(tuple(levels))
        max_node_index //= FAN_OUT


def read_trees(spark: SparkSession, folder: str) -> MerkleTrees:
    """Load the output of ``build_trees`` from ``folder``, which must have a completion marker."""
    folders.require_exists(spark, f"{folder}/{_COMPLETION_MARKER}")
    level_names = folders.glob_paths(spark, folder, "level-*")
    return MerkleTrees(
        tuple(spark.read.parquet(f"{folder}/{name}") for name in level_names)
    )


def audit_replica(primary: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Compare a replica to the primary, returning one row per ``intact`` archive or discrepancy.

    ``finding`` describes the replica at an ``offset``: different bytes (``changed``), no record
    (``missing``), or a record not in the primary (``extra``). An intact record shifted by earlier
    corruption is reported as ``moved`` to ``replica_offset``. Every row has both archive roots.
    Discrepancies also have the record's ``length``, ``record_id``, ``target_uri`` and both digests.
    """
    roots = (
        primary.roots()
        .selectExpr("archive", "root AS primary_root")
        .join(
            replica.roots().selectExpr("archive", "root AS replica_root"),
            "archive",
            "full",
        )
    )
    mismatched_roots = roots.filter("NOT primary_root <=> replica_root")
    mismatched_nodes = mismatched_roots.selectExpr("archive", "0L AS parent")
    for height in reversed(range(max(len(primary.levels), len(replica.levels)) - 1)):
        # Staging gives Spark size statistics, so it broadcasts these nodes while they are few.
        mismatched_nodes = staged(mismatched_nodes)
        primary_df, replica_df = (
            trees.level(height).join(mismatched_nodes, ["archive", "parent"], "semi")
            for trees in (primary, replica)
        )
        if height:
            by_node = primary_df.unionByName(replica_df).groupBy(
                "archive", col("node").alias("parent")
            )
            differs = expr("count(*) = 1 OR min(hash) != max(hash)").alias("differs")
            mismatched_nodes = by_node.agg(differs).filter("differs").drop("differs")
    join_keys = ["archive", "hash"]
    findings = _reconcile_records(
        primary_df.join(replica_df, join_keys, "anti"),
        replica_df.join(primary_df, join_keys, "anti"),
    )
    report = roots.join(staged(findings), "archive", "left")
    return report.fillna({"finding": "intact"})


def _hash_node(type_prefix: bytes, content: Column) -> Column:
    return unhex(sha2(concat(lit(type_prefix), content), 256))


def _build_parent_level(nodes: DataFrame) -> DataFrame:
    child_hashes = sort_array(collect_list(struct("node", "hash")))["hash"].alias(
        "children"
    )
    parent_nodes = nodes.groupBy("archive", col("parent").alias("node")).agg(
        child_hashes, F.sum("records").alias("records")
    )
    payload = aggregate("children", lit(b""), lambda acc, child: concat(acc, child))
    node_hash = when(size("children") == 1, col("children")[0]).otherwise(
        _hash_node(_BRANCH, payload)
    )
    parent_index = expr(f"node div {FAN_OUT} AS parent")
    return parent_nodes.select(
        "archive", "node", parent_index, node_hash.alias("hash"), "records"
    )


def _reconcile_records(primary_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Pair the unmatched records of both sides by digest where it is unique, then by offset."""
    primary_df = staged(primary_df)
    replica_df = staged(replica_df)
    content_keys = ["archive", "digest"]

    def find_unique_digests(records: DataFrame) -> DataFrame:
        digest_counts = records.groupBy(*content_keys).agg(
            F.min("offset").alias("to"), count("*").alias("n")
        )
        return digest_counts.filter("n = 1").drop("n")

    moves = find_unique_digests(replica_df).join(
        find_unique_digests(primary_df), content_keys, "semi"
    )
    left = primary_df.join(moves, content_keys, "left").alias("a")
    right = replica_df.join(moves, content_keys, "anti").alias("b")
    join_condition = expr(
        "a.archive = b.archive AND a.offset = b.offset AND a.to IS NULL"
    )
    return left.join(right, join_condition, "full").selectExpr(
        "coalesce(a.archive, b.archive) AS archive",
        """CASE WHEN a.to IS NOT NULL THEN 'moved' WHEN b.offset IS NULL THEN 'missing'
        WHEN a.offset IS NULL THEN 'extra' ELSE 'changed' END AS finding""",
        *(
            f"coalesce(a.{c}, b.{c}) AS {c}"
            for c in ("offset", "length", "record_id", "target_uri")
        ),
        "coalesce(a.to, b.offset) AS replica_offset",
        "lower(hex(a.digest)) AS primary_digest",
        "lower(hex(if(a.to IS NULL, b.digest, a.digest))) AS replica_digest",
    )
