"""Apply a model to every row of a table or stream, keeping the rows on which it fails.

A model is any picklable function, such as a client for a hosted service. It runs in Spark tasks
on Arrow batches.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from kerbwatch.functions.vectors import DIMENSIONS
from kerbwatch.operators.blocks import release_memory
from kerbwatch.session import limit_arrow_batch_size

Outcome = tuple[Any, str | None]

# Cap the rows embedded at once: Spark sizes batches by input text, but vectors may be far larger.
EMBEDDING_BATCH_ROWS = 1024


class UnusableText(ValueError):
    """Non-retryable error raised by a model for a text that it will never accept."""


@dataclass(frozen=True)
class Model:
    """A text-to-text function with its retry and concurrency settings.

    A call that raises is tried up to ``attempts`` times, with exponential backoff starting at
    ``retry_seconds``. Each task runs up to ``threads`` calls concurrently. If ``tasks`` is set, the
    input is repartitioned into that many partitions, which also limits the load on a hosted service.
    """

    call: Callable[..., Any]
    attempts: int = 1
    retry_seconds: float = 1.0
    threads: int = 1
    tasks: int | None = None

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.threads < 1:
            raise ValueError("attempts and threads must be positive")

    def outcomes(self, inputs: Sequence[tuple]) -> list[Outcome]:
        """Return a (result, error) pair per argument tuple. Duplicate inputs share one call."""
        distinct_inputs = list(dict.fromkeys(inputs))
        if self.threads == 1:
            results = [self._attempt(arguments) for arguments in distinct_inputs]
        else:
            with ThreadPoolExecutor(self.threads) as pool:
                results = list(pool.map(self._attempt, distinct_inputs))
        results_by_input = dict(zip(distinct_inputs, results, strict=True))
        return [results_by_input[arguments] for arguments in inputs]

    def accept(self, result: Any) -> Any:
        """Validate and normalise a model result. Raises if the result is invalid."""
        if not isinstance(result, str) or not result.strip():
            raise ValueError("the model returned no text")
        return result.strip()

    def _attempt(self, arguments: tuple) -> Outcome:
        if None in arguments:
            return None, "no input"
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.retry_seconds * 2 ** (attempt - 1))
            try:
                return self.accept(self.call(*arguments)), None
            except UnusableText as error:
                return None, f"{UnusableText.__name__}: {error}"
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
        return None, last_error


@dataclass(frozen=True)
class Embedder(Model):
    """A model that embeds a text as a vector of length ``dimensions``."""

    dimensions: int = DIMENSIONS

    def accept(self, result: Any) -> np.ndarray:
        """Return a float32 vector. Raises if it has the wrong shape, is all zero or is not finite."""
        vector = np.asarray(result, dtype=np.float32)
        if vector.shape != (self.dimensions,):
            raise ValueError(
                f"expected {self.dimensions} values, got shape {vector.shape}"
            )
        if not 0 < np.abs(vector).max() < np.inf:
            raise ValueError("the vector is all zero or not finite")
        return vector


def embed(df: DataFrame, text_col: str, embedder: Embedder) -> DataFrame:
    """Add the ``embedding`` of ``text_col``, or an ``error`` for rows that fail."""
    vector_types = "array<float>", pa.list_(pa.float32())
    return _apply_model(
        df, [text_col], embedder, "embedding", *vector_types, EMBEDDING_BATCH_ROWS
    )


def generate(df: DataFrame, input_cols: Sequence[str], model: Model) -> DataFrame:
    """Add the model's trimmed ``answer`` for ``input_cols``, or the ``error`` it raised."""
    return _apply_model(df, input_cols, model, "answer", "string", pa.string())


def _apply_model(
    df: DataFrame,
    input_cols: Sequence[str],
    model: Model,
    output_col: str,
    spark_type: str,
    arrow_type: pa.DataType,
    max_batch_rows: int | None = None,
) -> DataFrame:
    def predict_batch(columns: Sequence[pa.Array]) -> pa.Array:
        outcomes = model.outcomes(
            list(zip(*(col.to_pylist() for col in columns), strict=True))
        )
        results = pa.array([result for result, _ in outcomes], arrow_type)
        errors = pa.array([error for _, error in outcomes], pa.string())
        return pa.StructArray.from_arrays([results, errors], [output_col, "error"])

    @arrow_udf(f"{output_col} {spark_type}, error string")
    def call_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            for offset in range(0, len(batch), max_batch_rows or len(batch)):
                yield predict_batch(batch.slice(offset, max_batch_rows).flatten())
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    partitioned = df.repartition(model.tasks) if model.tasks else df
    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    with_outcome = partitioned.withColumn(
        "_outcome", call_model.asNondeterministic()(struct(*input_cols))
    )
    return with_outcome.selectExpr(*df.columns, "_outcome.*")
