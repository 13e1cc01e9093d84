"""Ready-made streaming jobs over a folder of tables.

Each job streams a table's files, runs to the end of the available input (``availableNow``), then
starts again from the same checkpoint, as a restarted job would; the second run finds nothing new.
The result is the job's output folder read back, without its micro-batch partition column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sealwright.plans.common import INSERT_COLUMNS, INSERTS, KEY_CATALOG, table, usable_key_ids
from sealwright.sources import scratch
from sealwright.streaming import inserts as streams


#: Files that one micro-batch takes, so that a first start works through a backlog piece by piece.
FILES_PER_BATCH = 200


def _run_twice(start) -> None:
    for _ in range(2):
        start().awaitTermination()


def stream_dedupe_inserts(spark: SparkSession, folder: str) -> DataFrame:
    state = scratch.fresh_folder(spark, "stream-dedupe")
    out = f"{state}/deduped"
    _run_twice(lambda: streams.start_dedupe(streams.read_table_stream(spark, folder, INSERTS, FILES_PER_BATCH), out, f"{state}/checkpoint"))
    return spark.read.parquet(out).select(*INSERT_COLUMNS)


def _encrypt_inserts(spark: SparkSession, folder: str) -> str:
    master_keys = table(spark, folder, KEY_CATALOG)
    ref = usable_key_ids(master_keys)[0]
    state = scratch.fresh_folder(spark, "stream-encrypt")
    _run_twice(lambda: streams.start_encrypt(streams.read_table_stream(spark, folder, INSERTS, FILES_PER_BATCH), master_keys, ref, state))
    return state


def stream_encrypt_inserts(spark: SparkSession, folder: str) -> DataFrame:
    state = _encrypt_inserts(spark, folder)
    return spark.read.parquet(f"{state}/target").select("insert_id", "id", "name", "birthdate", "encrypted_id")


def stream_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    state = _encrypt_inserts(spark, folder)
    return streams.batch_counts(spark, f"{state}/counts")


def stream_encrypt_events(spark: SparkSession, folder: str) -> DataFrame:
    master_keys = table(spark, folder, KEY_CATALOG)
    ref = usable_key_ids(master_keys)[0]
    state = scratch.fresh_folder(spark, "stream-events")
    _run_twice(
        lambda: streams.start_encrypt_events(streams.read_table_stream(spark, folder, "events", FILES_PER_BATCH), master_keys, ref, state)
    )
    return spark.read.parquet(f"{state}/events").select(
        "event_id", "ts", "user_id", "event_type", "value", "props", "encrypted_user_id"
    )
