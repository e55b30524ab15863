"""Data-quality checks of catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def _long_values(df: DataFrame, keys: list[str], fields: list[str], prefix: str) -> DataFrame:
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    items = [
        F.struct(
            F.lit(f).alias("field"),
            F.col(f).cast("string").alias("text"),
            (F.col(f).cast("double") if f in numeric else F.lit(None).cast("double")).alias("num"),
        )
        for f in fields
    ]
    exploded = df.select(*keys, F.explode(F.array(*items)).alias("_v"))
    return exploded.select(
        *keys, F.col("_v.field").alias("field"),
        F.col("_v.text").alias(f"{prefix}_text"), F.col("_v.num").alias(f"{prefix}_num"),
    )


def check_expectations(
    actual: DataFrame, expected: DataFrame, keys: list[str], fields: list[str], rel_tol: float = 0.01
) -> DataFrame:
    """Per key and field: 'missing' (no actual value), 'equal', 'within' (numbers within rel_tol of expected) or 'wrong'."""
    a = _long_values(actual, keys, fields, "a")
    e = _long_values(expected, keys, fields, "e")
    joined = a.join(e, [*keys, "field"], "left")
    status = (
        F.when(F.col("a_text").isNull(), "missing")
        .when(F.col("a_text") == F.col("e_text"), "equal")
        .when(
            F.col("a_num").isNotNull() & F.col("e_num").isNotNull()
            & (F.abs(F.col("a_num") - F.col("e_num")) <= F.lit(rel_tol) * F.abs(F.col("e_num"))),
            "within",
        )
        .otherwise("wrong")
    )
    return joined.select(*keys, "field", status.alias("status"))
