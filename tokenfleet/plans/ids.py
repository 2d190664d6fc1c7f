"""Surrogate ids for rows inserted into the records table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.windows import ID_CHUNK, rank_within

# Files are numbered in this many groups, so that no window sees all of them.
FILE_GROUPS = 1024


def assign_ids(rows: DataFrame, start_after: int | DataFrame, file_col: str = "db_path", seq_col: str = "src_seq",
               out: str = "id") -> DataFrame:
    """Give each row ``id = start_after + rows of earlier files + position in its file``.

    Positions follow ``seq`` and count rows that repeat it one by one, so ids are unique even for exact repeats.  Files come in the order of
    a hash group and their path: row counts are summed over the groups and then inside each group.
    """
    placed = rank_within(rows, [file_col], [F.col(seq_col)], F.floor(F.coalesce(F.col(seq_col), F.lit(0)) / F.lit(ID_CHUNK)), "__position")
    files = (rows.groupBy(file_col).agg(F.count(F.lit(1)).alias("__rows"))
             .withColumn("__group", F.pmod(F.xxhash64(file_col), F.lit(FILE_GROUPS))))
    before = lambda window: F.coalesce(F.sum("__rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = (files.groupBy("__group").agg(F.sum("__rows").alias("__rows"))
              .select("__group", before(Window.orderBy("__group")).alias("__earlier_groups")))
    offsets = (files.withColumn("__earlier", before(Window.partitionBy("__group").orderBy(file_col))).join(groups, "__group")
               .withColumn("__offset", F.col("__earlier") + F.col("__earlier_groups")))
    if isinstance(start_after, DataFrame):
        base = start_after.agg(F.coalesce(F.max("id"), F.lit(0)).alias("__base"))
        offsets = offsets.crossJoin(F.broadcast(base))
    else:
        offsets = offsets.withColumn("__base", F.lit(int(start_after)))
    return (placed.join(offsets.select(file_col, "__offset", "__base"), file_col, "left")
            .withColumn(out, (F.col("__base") + F.col("__offset") + F.col("__position")).cast("bigint"))
            .drop("__offset", "__base", "__position"))
