"""Lateral joins that expand each input row into the zero or more rows produced by a rule.

A rule is a table function over some of the row's columns. Spark's lateral join evaluates it within
the row's partition, so no shuffle is needed and it works on both batch and streaming DataFrames.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, udtf

from kerbwatch.sources.schemas import Schema, to_ddl

_ERROR_SCHEMA = {"error": "string"}


@dataclass(frozen=True)
class PythonRule:
    """A picklable function that maps the ``inputs`` columns to tuples matching ``columns``."""

    call: Callable[..., Iterable[tuple] | None]
    inputs: Sequence[str]
    columns: Schema

    def joined(self, df: DataFrame, keep_empty: bool) -> DataFrame:
        """See ``expand``. Only the ``inputs`` columns are sent to Python, in Arrow batches."""
        rule_fn = self.call
        nulls = (None,) * len(self.columns)

        def validate_row(row: tuple) -> tuple:
            if not isinstance(row, tuple | list) or len(row) != len(nulls):
                raise TypeError(f"expected a tuple of {len(nulls)} values, got {row!r}")
            return *row, None

        class Apply:
            def eval(self, *args):
                try:
                    output_rows = [validate_row(row) for row in rule_fn(*args) or ()]
                except Exception as error:
                    output_rows = [(*nulls, f"{type(error).__name__}: {error}")]
                yield from output_rows or [(*nulls, None)] * keep_empty

        rule_udtf = udtf(
            Apply, returnType=to_ddl(self.columns | _ERROR_SCHEMA), useArrow=True
        )
        return df.lateralJoin(rule_udtf(*(col(name).outer() for name in self.inputs)))


@dataclass(frozen=True)
class SqlRule:
    """An SQL ``expression`` over a row that returns an array of structs matching ``columns``."""

    expression: str
    columns: Schema

    def joined(self, df: DataFrame, keep_empty: bool) -> DataFrame:
        """See ``expand``. Runs entirely in the JVM."""
        output_array = expr(
            f"CAST({self.expression} AS array<struct<{to_ddl(self.columns)}>>)"
        )
        tvf = df.sparkSession.tvf
        inline = tvf.inline_outer if keep_empty else tvf.inline
        joined = df.withColumn("_given", output_array).lateralJoin(
            inline(col("_given").outer())
        )
        return joined.selectExpr("* EXCEPT (_given)", "string(NULL) AS error")


Rule = PythonRule | SqlRule


def expand(df: DataFrame, rule: Rule, keep_empty: bool = False) -> DataFrame:
    """Lateral-join each row of ``df`` with the output of ``rule`` and add an ``error`` column.

    A row with no output is dropped, or kept once with nulls if ``keep_empty`` is set. If a Python
    rule raises, the row is kept once with the error and its partial output is discarded.
    """
    added_columns = [name.lower() for name in (*rule.columns, *_ERROR_SCHEMA)]
    all_columns = [*(name.lower() for name in df.columns), *added_columns]
    if duplicates := sorted(
        {name for name in added_columns if all_columns.count(name) > 1}
    ):
        raise ValueError(f"the rule would repeat the columns {', '.join(duplicates)}")
    return rule.joined(df, keep_empty)
