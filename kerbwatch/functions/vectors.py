"""Validation and norm functions for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull

DIMENSIONS = 1024


def vector_validation_error(vector: str, dimensions: int = DIMENSIONS) -> Column:
    """Return the first validation error for ``vector``, or null if it is valid for search."""
    # array_contains returns true if there is a NaN, and otherwise null if any element is null.
    return expr(f"""CASE
            WHEN {vector} IS NULL THEN 'no_vector'
            WHEN size({vector}) != {dimensions} THEN 'wrong_length'
            WHEN array_contains({vector}, float('NaN')) IS NOT FALSE
                OR array_max({vector}) = float('Infinity')
                OR array_min({vector}) = float('-Infinity') THEN 'not_finite'
            WHEN array_max({vector}) = 0 AND array_min({vector}) = 0 THEN 'all_zero'
        END""")


def is_valid_vector(vector: str, dimensions: int = DIMENSIONS) -> Column:
    """Check if ``vector`` has exactly ``dimensions`` finite values, not all zero."""
    return isnull(vector_validation_error(vector, dimensions))


def norm(vector: str) -> Column:
    """Return the L2 norm of ``vector`` in double precision."""
    return expr(
        f"sqrt(aggregate({vector}, 0D, (total, x) -> total + double(x) * double(x)))"
    )
