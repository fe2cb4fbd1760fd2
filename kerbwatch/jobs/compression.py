"""A compressed vector store: searches scan PQ codes, then look up vectors and texts by id."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.jobs.code_index import MIN_SCANNED_CODES, CodeIndex
from kerbwatch.operators import quantization
from kerbwatch.operators.quantization import SHORTLIST_SIZE, Quantizer
from kerbwatch.operators.search import TOP_K, filter_usable_vectors, with_documents
from kerbwatch.session import cached, scratch_scope, staged
from kerbwatch.sources.lookup import LookupTable
from kerbwatch.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_VECTORS_SCHEMA = {"vector_id": "bigint", "embedding": "array<float>"}
_TEXTS_SCHEMA = {"vector_id": "bigint", "document_id": "string", "chunk": "string"}
# Rows-per-file multiplier for the codes table, since codes are small and read a cell at a time.
_CODES_PER_VECTOR = 32
_VECTORS_PER_PAGE = 4


@dataclass(frozen=True)
class StoreSize:
    """A store's vector count and the size in bytes of each component."""

    vectors: int
    code_bytes: int
    codebook_bytes: int
    vector_bytes: int
    text_bytes: int

    def __str__(self) -> str:
        return ", ".join(
            f"{count} {name.replace('_', ' ')}" for name, count in vars(self).items()
        )


@dataclass(frozen=True)
class CompressedStore:
    """Stores a raw vector store's valid rows at ``path`` as PQ codes, full vectors and texts.

    Each query scores at least ``scanned_codes`` codes from its nearest cells.
    """

    spark: SparkSession
    path: str
    quantizer: Quantizer = Quantizer()
    rows_per_range: int = LookupTable.rows_per_range
    scanned_codes: int = MIN_SCANNED_CODES

    def build(self, raw_vectors: DataFrame) -> StoreSize:
        """Rebuild the store from ``raw_vectors``. The old version serves reads until completion."""
        versions = VersionedFolder(self.spark, self.path)
        with cached(
            self._usable(raw_vectors)
        ) as valid_rows, versions.new_version() as folder:
            self._keep(valid_rows, folder)
            self._train(valid_rows.select(*_VECTORS_SCHEMA), folder)
        log.info("compressed into %s: %s", self.path, size := self.size())
        return size

    def extend(self, raw_vectors: DataFrame) -> None:
        """Append the rows with a new ``vector_id``. Safe to retry after a partial failure.

        The codebook and cells are retrained on all vectors whenever the store doubles in size, so
        it can start empty. The amortized cost is at most two extra encodings per vector, and
        neither vectors nor texts are rewritten. Codes are written last, so that a search never
        reads a code whose vector or text is missing.
        """
        live_versions = VersionedFolder(self.spark, self.path).live()
        if not live_versions:
            self.build(raw_vectors)
            return
        index = self._index(live_versions[0])
        vectors = self._vectors(live_versions[0])
        with cached(self._usable(raw_vectors)) as valid_rows, scratch_scope():
            self._keep(valid_rows, live_versions[0])
            if vectors.read().count() > 2 * index.trained_on():
                with cached(vectors.read()) as all_vectors:
                    self._train(all_vectors, live_versions[0])
            else:
                index.add_unseen(
                    staged(
                        vectors.around(valid_rows).join(
                            valid_rows, "vector_id", "left_semi"
                        )
                    )
                )

    def search(
        self, queries: DataFrame, k: int = TOP_K, limit: int = SHORTLIST_SIZE
    ) -> DataFrame:
        """Return the top ``k`` of ``limit`` candidates for each valid query (id, ``embedding``).

        Each hit has its exact ``score``, the ``estimated_score`` from its PQ code, and its text.
        Reads are pruned: codes by probed cell, full vectors by candidate id, and texts by hit id.
        """
        if limit < k:
            raise ValueError("a search needs at least as many candidates as hits")
        folder = VersionedFolder(self.spark, self.path).current()
        query_id_col = queries.columns[0]
        dimensions = self.quantizer.dimensions
        valid_queries = filter_usable_vectors(
            queries, query_id_col, dimensions=dimensions
        )
        candidates = staged(self._index(folder).shortlist(valid_queries, limit))
        hits = quantization.rerank_candidates(
            candidates, valid_queries, self._vectors(folder).around(candidates), k
        )
        return with_documents(hits, self._texts(folder).around, "vector_id")

    def size(self) -> StoreSize:
        """Return the store's current size. The cells are included in ``codebook_bytes``."""
        folder = VersionedFolder(self.spark, self.path).current()
        index = self._index(folder)
        vectors = self._vectors(folder)
        texts = self._texts(folder)
        index_stats = (
            index.codes.read().count(),
            index.codes.size(),
            index.model_bytes(),
        )
        return StoreSize(*index_stats, vectors.size(), texts.size())

    def _usable(self, raw_vectors: DataFrame) -> DataFrame:
        return filter_usable_vectors(
            raw_vectors, *_TEXTS_SCHEMA, dimensions=self.quantizer.dimensions
        )

    def _keep(self, rows: DataFrame, folder: str) -> None:
        """Append new rows, writing texts first because training encodes every stored vector."""
        self._texts(folder).append_unseen(rows.select(*_TEXTS_SCHEMA))
        self._vectors(folder).append_unseen(rows.select(*_VECTORS_SCHEMA))

    def _train(self, vectors: DataFrame, folder: str) -> None:
        with self._trainings(folder).new_version() as index_folder:
            self._index(folder, index_folder).train(vectors, self.quantizer)

    def _trainings(self, folder: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{folder}/index")

    def _index(self, folder: str, index_folder: str | None = None) -> CodeIndex:
        sizes = _CODES_PER_VECTOR * self.rows_per_range, self.scanned_codes
        return CodeIndex(
            self.spark, index_folder or self._trainings(folder).current(), *sizes
        )

    def _vectors(self, folder: str) -> LookupTable:
        sizes = self.rows_per_range, _VECTORS_PER_PAGE
        return LookupTable(self.spark, f"{folder}/vectors", _VECTORS_SCHEMA, *sizes)

    def _texts(self, folder: str) -> LookupTable:
        return LookupTable(
            self.spark, f"{folder}/texts", _TEXTS_SCHEMA, self.rows_per_range
        )
