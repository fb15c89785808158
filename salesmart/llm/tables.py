"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import salesmart

from salesmart.session import work_dir

# Bits of a membership test per row, and its largest size (16 MB).
BITS_PER_ROW = 16
MOST_BITS = 1 << 27


def _let_workers_import(spark: SparkSession) -> None:
    """Add this package's folder to the Python path of workers, which may run in another folder than the driver."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(salesmart.__file__)))
    env = spark.sparkContext.environment
    if root not in env.get("PYTHONPATH", "").split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(filter(None, [root, env.get("PYTHONPATH")]))


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one corpus table (`documents`, `pages`, `embeddings`, `benchmark` or `labels`)."""
    _let_workers_import(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet below the session's checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs at most a re-read, and gives the
    planner real sizes to choose joins by.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def membership(rows: DataFrame, column: str):
    """A test on hashes (`xxhash64`) of `column` that is true for all values in the stored table `rows` and for few others.

    It is a bitmap sized by the number of rows. Beyond its largest size it lets more
    values pass, which go on to the exact join.
    """
    bits = 1 << 15
    while bits < min(MOST_BITS, BITS_PER_ROW * rows.count()):
        bits *= 2
    bit = F.pmod(F.xxhash64(column), F.lit(bits)) + 1
    found = rows.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    table = np.zeros(bits // 8, dtype=np.uint8)
    for bucket, part in found.toLocalIterator():
        table[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(part, dtype=np.uint8)

    def test(hashes: pd.Series) -> pd.Series:
        place = hashes.to_numpy() % bits
        return pd.Series((table[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool))

    return F.pandas_udf(test, "boolean")
