"""Column expressions shared by the corpus operators."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def digest(*cols: Column) -> Column:
    """Return a 128-bit hash; 64 bits would collide across the billions of records in a corpus."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from a plan literal; `createDataFrame` would start Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )
