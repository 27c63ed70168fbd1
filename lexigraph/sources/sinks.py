"""Writers: text lexicons, Parquet tables, and lineage cuts through written tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_lines(lines: DataFrame, path: str, one_file: bool = False) -> None:
    """Write the ``line`` column as UTF-8 text at ``path``, replacing what was there.

    With ``one_file`` the lines are shuffled into a single task so that the
    folder holds exactly one data file; the upstream work stays parallel.
    """
    out = lines.select("line")
    if one_file:
        out = out.repartition(1)
    out.write.mode("overwrite").option("compression", "none").text(path)


def file_system(spark: SparkSession, path: str):
    """The store that holds a path, and the path as its own object."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target`` in one step; readers see the file that was there before or the new one."""
    fs, src = file_system(spark, source)
    _, dst = file_system(spark, target)
    src, dst = (x.makeQualified(fs.getUri(), fs.getWorkingDirectory()) for x in (src, dst))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(dst.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(src, dst, how)


def write_file(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as one UTF-8 text file, which replaces an earlier file at ``path`` once it is complete.

    The lines are gathered in one task for writing; the work before that stays parallel.
    """
    spark, (folder, name) = lines.sparkSession, os.path.split(path)
    staged = os.path.join(folder, f"_{name}-{uuid.uuid4().hex[:12]}")
    write_lines(lines, staged, one_file=True)
    fs, made = file_system(spark, staged)
    parts = [f.getPath() for f in fs.listStatus(made) if f.getPath().getName().startswith("part-")]
    if not parts:  # no lines at all
        parts = [file_system(spark, os.path.join(staged, "part-none"))[1]]
        fs.create(parts[0], True).close()
    replace_file(spark, parts[0].toString(), path)
    fs.delete(made, True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing what was there."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Used to cut long lineages and to let several outputs share one computation
    without holding it in executor memory; the folder must be on storage shared
    by all executors.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
