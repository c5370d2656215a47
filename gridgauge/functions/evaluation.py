"""Helpers that control where and how often Spark evaluates an expression."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, inline


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    The optimizer inlines a regular column's expression into every downstream filter and may push
    that filter below an aggregate. It does neither with the output of a generator.
    """
    return inline(array(struct))


def evaluate_constant(spark: SparkSession, expression: Column):
    """Evaluate an expression with no column references, without triggering a Spark job."""
    return spark.sql("VALUES (0)").select(expression).first()[0]
