"""Number the rows of each group, however many of all rows one group holds."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.sinks import materialize
from .relations import ROWS


def number_rows(rows: DataFrame, group: list[str], order: list[str | Column], place: str = "place",
                size: str | None = None) -> DataFrame:
    """Add the ``place`` of each row in its group, from 0 in the given order, and on request the
    group's ``size``.

    A window would gather each group in one task.  Here rows are dealt to tasks by ranges of group
    and order, so a large group spans several tasks.  Numbers run on within a task; the sizes of the
    earlier tasks (one row for each) and the group's first number make places of them.  The sorted
    rows are written below the shared folder, so numbers stay the same when an executor is lost.

    Nulls come first, unless the order says otherwise, and form one group.  Rows alike in group and order are numbered in any order.
    """
    spark = rows.sparkSession
    # Ranges are drawn from a first look at the rows: written once, they are not computed twice.
    given = materialize(rows, scratch_path(spark, "to-number"))
    # Ranges are as many as the rows ask for, since rows that take few bytes would else be sorted together.
    ordered = given.repartitionByRange(2 + given.count() // ROWS, *group, *order).sortWithinPartitions(*group, *order)
    numbered = materialize(ordered.withColumn("__at", F.monotonically_increasing_id()), scratch_path(spark, "numbered"))
    task = F.shiftright("__at", 33)
    sizes = sorted(tuple(r) for r in numbered.groupBy(task.alias("task")).agg(F.count(F.lit(1))).collect())  # a row for each task
    total = sum(n for _, n in sizes)
    earlier = [(t, end - n) for (t, n), end in zip(sizes, accumulate(n for _, n in sizes), strict=True)]
    before = F.broadcast(spark.createDataFrame(earlier, "__task long, __before long"))

    def numbers(df: DataFrame, name: str) -> DataFrame:
        """The number of a row among all rows."""
        within = F.col("__at").bitwiseAND((1 << 33) - 1)
        return df.withColumn("__task", task.cast("long")).join(before, "__task").withColumn(name, F.col("__before") + within)

    found = numbers(numbered, "__no")
    if group:
        firsts = numbered.groupBy(*group).agg(F.min("__at").alias("__at"), F.count(F.lit(1)).alias("__size"))
        names = [f"__group{i}" for i in range(len(group))]
        starts = numbers(firsts, "__first").select(*(F.col(g).alias(n) for g, n in zip(group, names, strict=True)), "__first", "__size")
        found = found.join(starts, reduce(Column.__and__, (found[g].eqNullSafe(starts[n]) for g, n in zip(group, names, strict=True))))
    else:
        found = found.withColumns({"__first": F.lit(0), "__size": F.lit(total)})
    extra = {size: F.col("__size").cast("long")} if size else {}
    return found.withColumns({place: F.col("__no") - F.col("__first"), **extra}).select(*rows.columns, place, *extra)
