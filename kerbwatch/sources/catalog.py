"""Session catalog tables, for teams that query the results with SQL.

Each session caches a table's file listing. These writers refresh the table in their own session;
other sessions must run ``REFRESH TABLE`` to see new rows.
"""

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

from kerbwatch.sources import folders
from kerbwatch.sources.schemas import Schema, conform_to_schema, to_ddl
from kerbwatch.sources.versions import VersionedFolder


def declare_table(
    spark: SparkSession, name: str, schema: Schema, location: str
) -> None:
    """Create Parquet table ``name`` at ``location`` if missing; raise if it exists elsewhere."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(schema)})"
        f" USING parquet OPTIONS (recursiveFileLookup true) LOCATION {_quote_location(spark, location)}",
        args={"name": name},
    )
    _validate_table_location(spark, name, location)


def _validate_table_location(spark: SparkSession, name: str, location: str) -> None:
    metadata = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": name}
    )
    actual_location = json.loads(metadata.collect()[0][0]).get("location")
    expected_prefix = f"{folders.qualify_path(spark, location)}/"
    if (
        not actual_location
        or not f"{folders.qualify_path(spark, actual_location)}/".startswith(
            expected_prefix
        )
    ):
        raise ValueError(
            f"the name {name} belongs to another table, at {actual_location}"
        )


def insert_into(df: DataFrame, name: str) -> None:
    """Append ``df`` to the table ``name``, matching the columns by name."""
    conform_to_schema(df, dict(df.sparkSession.table(name).dtypes)).write.insertInto(
        name
    )


def replace_table_as(df: DataFrame, name: str, location: str) -> None:
    """Create or replace table ``name`` with ``df`` as a new version, leaving old files intact."""
    spark = df.sparkSession
    with VersionedFolder(spark, location).new_version() as version_dir:
        if not spark.catalog.tableExists(name):
            df.write.saveAsTable(
                name, format="parquet", path=folders.qualify_path(spark, version_dir)
            )
            return
        _validate_table_location(spark, name, location)
        df.write.parquet(version_dir)
    alter_sql = f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {_quote_location(spark, version_dir)}"
    spark.sql(alter_sql, args={"name": name})
    spark.catalog.refreshTable(name)


def _quote_location(spark: SparkSession, location: str) -> str:
    escaped = (
        folders.qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"'{escaped}'"


@dataclass(frozen=True)
class TableWriter:
    """Streaming writer for table ``name`` with the usual ``trigger`` and ``start`` methods."""

    spark: SparkSession
    writer: DataStreamWriter
    name: str

    def trigger(self, **trigger) -> "TableWriter":
        """Return a copy of this writer with the given Spark trigger."""
        return replace(self, writer=self.writer.trigger(**trigger))

    def start(self) -> StreamingQuery:
        """Start the query and refresh the table after every micro-batch until it terminates."""
        listener = _TableRefreshListener(self)
        self.spark.streams.addListener(listener)
        try:
            return self.writer.queryName(self.name).toTable(self.name)
        except Exception:
            self.spark.streams.removeListener(listener)
            raise

    def refresh(self) -> None:
        """Refresh the table so the session sees all rows written so far."""
        self.spark.catalog.refreshTable(self.name)


class _TableRefreshListener(StreamingQueryListener):
    def __init__(self, table: TableWriter) -> None:
        self.table, self.run_id = table, None

    def onQueryStarted(self, event) -> None:
        if event.name == self.table.name:
            self.run_id = self.run_id or event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.runId == self.run_id:
            self.table.refresh()

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.table.spark.streams.removeListener(self)
