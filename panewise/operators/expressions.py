"""Validate and evaluate SQL expressions passed to a job as strings."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ExpressionError(ValueError):
    """Raised when an expression cannot be evaluated against the input records."""


def evaluate_expressions(
    df: DataFrame, expressions: Mapping[str, str], table_alias: str = "tmp"
) -> DataFrame:
    """Return one column per named expression, with the input aliased as ``table_alias``.

    Raises ``ExpressionError`` before any data is read if an expression fails to parse, references
    an unknown field or is not a row-level scalar expression.
    """
    aliased_df = df.alias(table_alias)
    for name, expr in expressions.items():
        try:
            # Unlike a projection, a filter also rejects aggregates, windows and generators.
            aliased_df.filter(F.expr(expr).isNull())
        except AnalysisException as error:
            raise ExpressionError(
                f"Invalid expression for {name}: {expr!r}. {error}"
            ) from error
    return aliased_df.select(
        *[F.expr(expr).alias(name) for name, expr in expressions.items()]
    )
