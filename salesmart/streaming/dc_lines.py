"""The line-only channel's feed as a stream: drop rows sent twice.

A repeat may arrive at any later time, so the dedup keeps every seen
`line_id` in the state store (no watermark; a RocksDB state store keeps that
state on disk). Output goes to a file sink, which with its checkpoint commits
each micro-batch exactly once, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmart.sources.schemas import DC_LINES


def dc_feed(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The line-channel feed as a stream of parquet files, oldest file first."""
    return (spark.readStream.schema(DC_LINES).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(path))


def start_dc_dedup(feed: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each distinct line once; rows equal in `line_id` are copies."""
    deduped = feed.dropDuplicates(["line_id"])
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def deduplicated_lines(spark: SparkSession, target: str) -> DataFrame:
    """Rows committed by the dedup stream (read through the sink's commit log)."""
    return spark.read.schema(DC_LINES).parquet(target)
