"""Read dumps stored as trees of (compressed) N-Triples text files."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_line_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root``, recursively, decompressed by its
    suffix (.bz2, .gz): (line_id, src_file relative to root, 1-based line_no, line), the
    columns of a stored dump.  Only newlines end a line.  ``line_id`` holds the file's rank
    by path and the line number, so it stays the same while the files do.

    Files are read with the splittable line reader, so a large file is read by
    many tasks and no task holds more than one split.  A line's number is its
    position inside its split (read order) plus the line counts of the earlier
    splits of the same file.  The lines are shuffled once, by (file, split); the
    numbering window and the per-split counts share that exchange, and only the
    small table of split offsets moves again.
    """
    base = urlparse(root).path.rstrip("/") + "/"
    raw = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("pos"),
                   F.col("value").alias("line"))
           .repartition("path", "block"))
    local = raw.withColumn(
        "idx", F.row_number().over(Window.partitionBy("path", "block").orderBy("pos")))
    sizes = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rank = F.dense_rank().over(Window.orderBy("path")).cast("bigint")
    offsets = sizes.select("path", "block", rank.alias("file_no"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    rel = F.substring_index(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), base, -1)
    line_no = (F.col("offset") + F.col("idx")).cast("bigint")
    return local.join(offsets, ["path", "block"]).select(
        (F.shiftleft("file_no", 40) + line_no).alias("line_id"), rel.alias("src_file"), line_no.alias("line_no"), "line")


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """(line_id, line) of a text file or of all files below a folder, decompressed by suffix (.bz2, .gz).

    For jobs that need neither file names nor line numbers: nothing is shuffled, and ``line_id`` only tells lines apart.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


PARTITIONS_CONF = "spark.lexigraph.scanPartitions"


def spread(lines: DataFrame) -> DataFrame:
    """Deal a line table onto ``spark.lexigraph.scanPartitions`` partitions before the
    CPU-heavy parse, when that is set.  It helps with a dump stored as a few large row
    groups, which only a few tasks can scan; by default lines stay where the scan has them.
    """
    n = int(lines.sparkSession.conf.get(PARTITIONS_CONF, "0"))
    return lines.repartition(n) if n > 0 else lines
