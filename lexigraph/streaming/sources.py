"""Streaming sources: dump lines arriving as Parquet files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DUMP_SCHEMA = "line_id long, src_file string, line_no long, line string"


def dump_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of every Parquet file that lands in ``landing_dir``, oldest first,
    ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(DUMP_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(landing_dir))
