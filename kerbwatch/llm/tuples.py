"""Stream partitions through a Python generator of plain tuples using Arrow."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 2048


def map_tuples(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows in order, returning rows with the DDL ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for output_rows in batched(func(input_rows), _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(map(pa.array, zip(*output_rows), arrow_schema.types)), arrow_schema
            )

    return df.mapInArrow(process_partition, schema)
