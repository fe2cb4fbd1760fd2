"""Persisted search indexes. Each build or incremental update is committed atomically."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, isnull, lit, xxhash64

from kerbwatch.functions.vectors import DIMENSIONS
from kerbwatch.operators import index
from kerbwatch.operators.cells import Cells, fit_cells, fit_coarse_cells, with_cell
from kerbwatch.operators.growth import LOADED_CELL_SCHEMA, IndexShape, grow_index
from kerbwatch.operators.index import SearchIndex
from kerbwatch.operators.search import TOP_K, filter_usable_vectors
from kerbwatch.session import cached, scratch_scope, staged
from kerbwatch.sources.schemas import Schema, conform_to_schema
from kerbwatch.sources.tables import Table
from kerbwatch.sources.versions import VersionedFolder

STORE_ENTRY_SCHEMA = {"vector_id": "bigint", "document_id": "string"}
MESSAGE_ENTRY_SCHEMA = {"message_id": "bigint"}


def write_cells(
    raw_df: DataFrame, target: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Cluster the valid vectors into cells, then write the centroids and the clustered vectors.

    Returns the clustered vectors, read back from storage. A large cell spans several files.
    """
    spark = raw_df.sparkSession
    with (
        cached(
            filter_usable_vectors(raw_df, "vector_id", dimensions=dimensions)
        ) as vectors,
        VersionedFolder(spark, target).new_version() as folder,
    ):
        cells = fit_cells(vectors)
        cells.table.write.parquet(f"{folder}/cells")
        clustered = with_cell(vectors, cells).hint("rebalance", "cell_id")
        clustered.sortWithinPartitions("cell_id").write.parquet(f"{folder}/members")
    return spark.read.schema(clustered.schema).parquet(f"{folder}/members")


@dataclass(frozen=True)
class StoredIndex:
    """An approximate nearest-neighbour index stored at ``path``. Invalid vectors are excluded.

    ``entry`` is the schema of the columns stored with each ``embedding``, with the unique id first.
    Cells and members share one table, keyed by cell and id; cell rows have a null id. This makes
    changes atomic for searches and lets their cell filter be pushed down to every stored version.
    """

    spark: SparkSession
    path: str
    entry: Schema = field(default_factory=STORE_ENTRY_SCHEMA.copy)
    dimensions: int = DIMENSIONS
    shape: IndexShape = IndexShape()

    def exists(self) -> bool:
        """Return whether the index has been built, even if it is empty."""
        return self._table.exists()

    def declare(self) -> None:
        """Create an empty index if none exists."""
        if not self.exists():
            self._table.replace(self._table.read())

    def build(self, df: DataFrame) -> None:
        """Build the index from ``df``, replacing any existing index."""
        with scratch_scope(), cached(self._usable(df)) as vectors:
            distinct_count = vectors.select(
                count_distinct(xxhash64("embedding"))
            ).first()[0]
            cells = fit_coarse_cells(vectors, self.shape.cells_for(distinct_count))
            members = index.partition_into_leaves(with_cell(vectors, cells))
            self._table.replace(self._as_rows(members, cells.table))

    def extend(self, df: DataFrame) -> None:
        """Insert the rows of ``df`` with new ids, rebalancing the cells according to ``shape``.

        Only leaves that gain or lose a vector are rewritten.
        """
        self.declare()
        with scratch_scope():
            if change := grow_index(self.open(), self._usable(df), self.shape):
                updates = self._as_rows(change.members, change.cells)
                self._table.upsert(
                    updates, self._as_rows(change.departures, change.closed_cells)
                )

    def open(self) -> SearchIndex:
        """Load the current snapshot of the index."""
        snapshot = self._table.required().read()
        is_cell = isnull(next(iter(self.entry)))
        cells = staged(snapshot.filter(is_cell).select(*LOADED_CELL_SCHEMA))
        id_limit = cells.selectExpr("coalesce(max(cell_id) + 1, 0)").first()[0]
        members = snapshot.filter(~is_cell).select(*index.member_schema(self.entry))
        return SearchIndex(Cells(cells, id_limit), members)

    def search(
        self, queries: DataFrame, k: int = TOP_K, limit: int = index.NUM_CANDIDATES
    ) -> DataFrame:
        """Return the top ``k`` of ``limit`` candidates for each query (id, valid ``embedding``)."""
        return index.search_index(queries, self.open(), k, limit)

    def _usable(self, df: DataFrame) -> DataFrame:
        conformed = conform_to_schema(df, {**self.entry, "embedding": "array<float>"})
        return filter_usable_vectors(conformed, *self.entry, dimensions=self.dimensions)

    @property
    def _table(self) -> Table:
        schema = index.member_schema(self.entry) | LOADED_CELL_SCHEMA
        return Table(self.spark, self.path, schema, ["cell_id", next(iter(self.entry))])

    def _as_rows(self, members: DataFrame, cells: DataFrame) -> DataFrame:
        combined = members.unionByName(cells, allowMissingColumns=True)
        missing_columns = [
            name for name in self._table.schema if name not in combined.columns
        ]
        return combined.withColumns(dict.fromkeys(missing_columns, lit(None)))


def build_index(raw_df: DataFrame, target: str, dimensions: int = DIMENSIONS) -> None:
    """Build an approximate nearest-neighbour index over the valid vectors in a raw store."""
    StoredIndex(raw_df.sparkSession, target, dimensions=dimensions).build(raw_df)


def open_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load the latest index that ``build_index`` wrote to ``path``."""
    return StoredIndex(spark, path).open()
