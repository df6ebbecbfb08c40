"""Starting streaming queries with a deliberate number of state partitions and store.

A stateful streaming query (deduplication, aggregation, custom state) splits
its state into ``spark.sql.shuffle.partitions`` partitions when it first
starts and keeps that number in its checkpoint for the rest of its life.
``start`` sets the number for the start only -- by default the cluster's
total cores, so every core holds one slice of the state -- and restores the
session's setting afterwards; the running query keeps its own copy. A query
restarted from an existing checkpoint reads the number back from it, so the
setting does not matter then.

State goes to the RocksDB store, which keeps it on the executors' disks and
only a cache in memory, so it can outgrow memory: the ids of every loan seen,
for instance. Each micro-batch uploads only its changes to the checkpoint.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_PARTITIONS = "spark.sql.shuffle.partitions"
_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(writer: DataStreamWriter, spark, checkpoint: str, trigger: dict | None = None,
          state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint, trigger (default: all available data) and state partitions."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    n = state_partitions or max(1, spark.sparkContext.defaultParallelism)
    settings = {_PARTITIONS: str(n), **_STORE}
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
