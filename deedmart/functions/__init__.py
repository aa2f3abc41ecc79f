"""Scalar rules and aggregate measures, written as Spark SQL expressions.

Each function takes SQL expressions (usually column names) and returns a SQL expression. The same
rule therefore works in ``selectExpr``, ``where`` and hand-written SQL, and a wide projection needs
only one JVM call per column. User-supplied values never go through these functions; they are bound
as literals with the Column API.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns for methods such as ``agg`` and ``groupBy``."""
    return [expr(expression) for expression in expressions]
