"""Change tables written by streaming aggregations.

A stateful streaming aggregation in update mode emits, per micro-batch, the
new value of every group it touched.  ``changes_writer`` appends those rows
tagged with the batch id; :func:`current_rows` keeps each group's row from the
latest batch.  Spark's checkpointed state makes the emitted values exact after
a restart; a replayed batch re-emits identical rows, so duplicates never change
the current view.

Measures that only add up need no state: each batch writes the sums of its own
rows, and :func:`added_rows` adds up the batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "_batch_id"

_STORE = "spark.sql.streaming.stateStore"
# New streams keep their groups on the workers' disks and only a bounded part in memory; the
# in-memory store would hold every group and copy its index in each batch.
STATE_STORE = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
}


def changes_writer(path: str, summed: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending each batch's updated groups, or what ``summed`` makes of its rows, to ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = summed(batch) if summed else batch
        rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Each group's row from its latest batch."""
    changes = spark.read.parquet(path)
    latest = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(BATCH).desc())
    return (changes.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1)
            .drop("_rn", BATCH))


def added_rows(spark: SparkSession, path: str, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Each group's ``sums`` added up over the batches that wrote it.

    A replayed batch has written the same rows again; they count once.
    """
    changes = spark.read.parquet(path).repartition(*keys).distinct()
    return changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def start_changes_stream(stream_df: DataFrame, checkpoint: str, changes: str,
                         processing_time: str | None = None, name: str | None = None,
                         summed: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start an update-mode query writing changed groups to ``changes``.

    A stream of plain rows is written as each batch's own groups, made by ``summed``.

    With ``processing_time`` (e.g. '1 minute') it runs until stopped; without,
    it processes everything available now and then stops on its own.  A new
    stream uses ``STATE_STORE``; one that goes on keeps the store it began with.
    """
    writer = (stream_df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(changes_writer(changes, summed)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    conf = stream_df.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        return writer.start()  # the query copies the session's settings here
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)

