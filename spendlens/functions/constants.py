"""Small datasets embedded as query plan literals, avoiding Python workers and shuffles."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def constant_array(rows: Iterable[Sequence], schema: str) -> Column:
    """Return the rows as a constant array of structs."""
    struct = StructType.fromDDL(schema)
    records = json.dumps(
        [dict(zip(struct.names, row, strict=True)) for row in rows], default=str
    )
    return from_json(lit(records), ArrayType(struct), {"mode": "FAILFAST"})


def constant_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Return the rows as a single-partition DataFrame."""
    return spark.range(0, 1, numPartitions=1).select(
        inline(constant_array(rows, schema))
    )
