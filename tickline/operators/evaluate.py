"""Evaluating expensive columns once per row.

Catalyst pushes a filter below the projection that computes the columns it
tests, substituting each column reference by its whole expression. For a
JSON parse referenced many times by a validation rule, that would repeat
the parse once per reference. Columns that leave a generator are not
substituted, so :func:`pin` passes finished columns through a one-row
``inline``: they are still computed in ordinary code-generated projections
(where shared subexpressions are evaluated once), and later filters stay
above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pin(df: DataFrame, names) -> DataFrame:
    """``df`` with the columns ``names`` made opaque to filter pushdown."""
    names = list(names)
    packed = F.struct(*[F.col(n).alias(n) for n in names])
    others = [F.col(c) for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(packed)))


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added, each evaluated exactly once per row."""
    return pin(df.withColumns(columns), columns.keys())
