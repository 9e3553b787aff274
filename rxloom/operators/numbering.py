"""Global row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxloom.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: Sequence[str], tiebreak: Sequence[str],
                      name: str = "row_id", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in (order, tiebreak) order.

    Rows are range-partitioned on the full sort key (Spark samples the key, so
    one hot ``order`` value is split across partitions by ``tiebreak``) and
    sorted within partitions.  A row's number is its position in its partition
    plus the row count of all earlier partitions; those counts form a table of
    one row per partition, the only input of the running sum.  A plain
    ``row_number()`` over the whole table would sort it in one task.

    The sorted rows with their partition and position are checkpointed to the
    session's checkpoint folder, so every later use reads the same numbering
    even when plans recompute or executors are lost.  ``tiebreak`` should end
    in a unique column so the order is total.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in [*order, *tiebreak]]
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    ranged = ranged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)).checkpoint()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_pid").alias("_opid"),
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), ranged["_pid"] == offsets["_opid"])
            .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
            .drop("_pid", "_pos", "_opid", "_offset"))
