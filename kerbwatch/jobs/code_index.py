"""Product quantization (PQ) codes indexed by cell, so a search reads only those near its queries.

This is the IVF-PQ index of Jegou, Douze and Schmid (2011). A store of n vectors has about sqrt(n)
cells. Each cell's codes are stored in one bucket, or in several if the cell is large. The ``shelf``
column identifies the bucket and is the lookup table's key.
"""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbwatch.operators import quantization
from kerbwatch.operators.cells import CELL_SCHEMA, Cells, fit_coarse_cells, with_cell
from kerbwatch.operators.index import nearest_cells
from kerbwatch.operators.quantization import CODEBOOK_SCHEMA, Codebook, Quantizer
from kerbwatch.session import scratch_scope, staged
from kerbwatch.sources import folders
from kerbwatch.sources.inputs import repartition_small_input
from kerbwatch.sources.lookup import LookupTable
from kerbwatch.sources.schemas import to_ddl

MIN_SCANNED_CODES = 16_384

_CODES_SCHEMA = {"shelf": "bigint", "vector_id": "bigint", "code": "binary"}
_CODES_PER_PAGE = 512
_KEYS_PER_CELL = 1 << 32
# Number of buckets per cell. This is part of the storage format.
_SHELVES = "ceil(cell_size / 262144)"


@dataclass(frozen=True)
class CodeIndex:
    """An IVF-PQ index stored in ``folder`` as a codebook, coarse cells and PQ codes.

    Each query scores at least ``scanned_codes`` codes from its nearest cells. A smaller index would
    be scanned in full anyway, so it uses a single cell.
    """

    spark: SparkSession
    folder: str
    rows_per_range: int
    scanned_codes: int = MIN_SCANNED_CODES

    def train(self, vectors: DataFrame, quantizer: Quantizer) -> None:
        """Fit the codebook and cells on cached (vector_id, embedding) rows, then index the rows."""
        count = vectors.count()
        quantizer.fit(vectors).write.parquet(f"{self.folder}/codebook")
        if count > self.scanned_codes:
            with scratch_scope():
                cells = fit_coarse_cells(vectors, math.isqrt(count))
                cells.table.write.parquet(f"{self.folder}/cells")
        folders.write_if_absent(self.spark, f"{self.folder}/_TRAINED_ON", str(count))
        self._file(vectors)

    def trained_on(self) -> int:
        """Return the vector count at training time."""
        return int(folders.read_text(self.spark, f"{self.folder}/_TRAINED_ON"))

    def add_unseen(self, vectors: DataFrame) -> None:
        """Index the stored ``vectors`` that have no code. With increasing ids, no code is read."""
        id_range = vectors.select(F.min("vector_id"), F.max("vector_id")).first()
        existing_codes = self.codes.read().filter(col("vector_id").between(*id_range))
        self._file(vectors.join(existing_codes, "vector_id", "left_anti"))

    def shortlist(self, queries: DataFrame, size: int) -> DataFrame:
        """Return the top ``size`` codes by ``estimated_score`` from each valid query's cells."""
        if self._cells is None:
            codes = repartition_small_input(self.codes.read().drop("shelf"))
            return quantization.shortlist(queries, codes, self._codebook, size)
        probes = staged(
            nearest_cells(queries, self._cells, max(self.scanned_codes, size))
        )
        probed_cells = self._cells.table.join(
            probes.select("cell_id").distinct(), "cell_id"
        )
        buckets = probed_cells.selectExpr(
            "cell_id", f"explode(sequence(0, {_SHELVES} - 1)) place"
        )
        bucket_rows = self.codes.around(buckets.selectExpr(_cell_key_sql("place")))
        codes = bucket_rows.selectExpr(
            "vector_id", "code", f"int(shelf div {_KEYS_PER_CELL}) cell_id"
        )
        return quantization.shortlist(
            queries, codes, self._codebook, size, visits=probes
        )

    def model_bytes(self) -> int:
        """Return the stored size in bytes of the codebook and cells, which every search reads."""
        subdirs = ["codebook"] if self._cells is None else ["codebook", "cells"]
        return sum(
            folders.size(self.spark, f"{self.folder}/{subdir}") for subdir in subdirs
        )

    @property
    def codes(self) -> LookupTable:
        """The lookup table of PQ codes, keyed by bucket (``shelf``)."""
        path = f"{self.folder}/codes"
        return LookupTable(
            self.spark, path, _CODES_SCHEMA, self.rows_per_range, _CODES_PER_PAGE
        )

    @cached_property
    def _codebook(self) -> Codebook:
        reader = self.spark.read.schema(to_ddl(CODEBOOK_SCHEMA))
        return Codebook.from_rows(reader.parquet(f"{self.folder}/codebook"))

    @cached_property
    def _cells(self) -> Cells | None:
        if not folders.exists(self.spark, f"{self.folder}/cells"):
            return None
        table = self.spark.read.schema(to_ddl(CELL_SCHEMA)).parquet(
            f"{self.folder}/cells"
        )
        return Cells(table, math.isqrt(self.trained_on()))

    def _file(self, vectors: DataFrame) -> None:
        with scratch_scope():
            if self._cells is None:
                bucketed_vectors = vectors.selectExpr("*", "0L AS shelf")
            else:
                bucket_key_sql = _cell_key_sql(f"pmod(xxhash64(vector_id), {_SHELVES})")
                bucketed_vectors = with_cell(vectors, self._cells).selectExpr(
                    *vectors.columns, bucket_key_sql
                )
            self.codes.append(
                staged(quantization.encode_vectors(bucketed_vectors, self._codebook))
            )


def _cell_key_sql(place: str) -> str:
    return f"cell_id * {_KEYS_PER_CELL} + {place} AS shelf"
