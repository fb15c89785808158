"""Stored tables in hash buckets, of which a write replaces only some.

A table is split into `buckets` folders by a hash of its bucket columns. New contents
of some buckets are written as a new version beside the old ones. Each bucket is read
from the latest committed version that has it, so a stop at any point loses nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from salesmart.sources.versions import latest_partitions, next_version

BUCKET = "merge_bucket"
DEFAULT_BUCKETS = 64


def with_bucket(df: DataFrame, columns: Sequence[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int"))


def stored_schema(schema: StructType) -> StructType:
    return StructType([f for f in schema.fields if f.name != BUCKET] + [StructField(BUCKET, IntegerType(), True)])


def read_buckets(spark: SparkSession, location: str, schema: StructType | None = None,
                 only: list[int] | None = None) -> DataFrame | None:
    """Stored rows (optionally of some buckets), or None when nothing is stored yet."""
    found = latest_partitions(spark, location, BUCKET)
    paths = [path for bucket, path in found.items() if only is None or int(bucket) in only]
    if not paths:
        return None
    reader = spark.read if schema is None else spark.read.schema(stored_schema(schema))
    return reader.option("basePath", location).parquet(*paths).drop("version")


def overwrite_buckets(df: DataFrame, location: str) -> None:
    """Store new versions of the buckets present in `df`; other buckets keep theirs."""
    df.repartition(BUCKET).write.partitionBy(BUCKET).parquet(next_version(df.sparkSession, location))
