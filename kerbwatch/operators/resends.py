"""Detect which records in a publication have already been sent.

Identical records are matched by occurrence: the n-th copy is a resend of the n-th copy in an
earlier publication. Duplicate lines within one upload therefore all count, while republishing them
is idempotent. A *ledger* stores the latest publication number for every record ever sent.

Identical records are counted and then numbered in bundles of bounded size, so a heavily duplicated
record is spread across tasks instead of causing skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, first

LEDGER_SCHEMA = {"digest": "binary", "bundle": "bigint", "sent_in": "array<int>"}
NEVER_SENT = 0

BUNDLE_COPIES = 1024

# Lets the ledger join reuse the aggregation's partitioning, so records are shuffled only once.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def bundle_records(
    records: DataFrame, ledger: DataFrame, bundle_copies: int = BUNDLE_COPIES
) -> DataFrame:
    """Group ``records`` by ``digest`` into bundles of ``copies`` and join them to the ledger.

    Records with the same digest must be interchangeable. Unmatched ledger rows are kept with
    ``copies`` set to 0.
    """
    first_values = (
        first(name).alias(name) for name in records.columns if name != "digest"
    )
    digest_counts = records.groupBy("digest").agg(
        count("*").alias("count"), *first_values
    )
    bundles = digest_counts.selectExpr(
        "*", f"explode(sequence(0, (count - 1) div {bundle_copies})) AS bundle"
    )
    copies_sql = f"if(count IS NULL, 0, least(count - bundle * {bundle_copies}, {bundle_copies}))"
    return bundles.join(ledger, ["digest", "bundle"], "full").selectExpr(
        *records.columns,
        "bundle",
        f"int({copies_sql}) AS copies",
        "coalesce(sent_in, array()) sent_in",
    )


def unbundle_records(bundles: DataFrame) -> DataFrame:
    """Explode bundles, in order, into one row per record with its ``last_sent`` publication."""
    last_sent_sql = f"slice(sent_in || array_repeat({NEVER_SENT}, copies), 1, copies)"
    return bundles.selectExpr(
        "* EXCEPT (digest, copies, sent_in)", f"explode({last_sent_sql}) AS last_sent"
    )


def update_ledger(bundles: DataFrame, publication: int) -> DataFrame:
    """Return the ledger with the records in ``bundles`` marked as sent in ``publication``."""
    unchanged_entries_sql = "slice(sent_in, copies + 1, size(sent_in))"
    return bundles.selectExpr(
        "digest",
        "bundle",
        f"array_repeat({publication}, copies) || {unchanged_entries_sql} AS sent_in",
    )
