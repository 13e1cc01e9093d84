"""Jobs that hand data to others: linked by pseudonym, coarsened for release, and listed for one customer's request.

Each takes the folder that holds its tables.  What a job hands out is written first and read back, so that the
result is what was stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sealwright import service
from sealwright.operators import encryption, privacy, pseudonyms, retention
from sealwright.plans.common import (
    ARCHIVE,
    CONNECTED_ROWS,
    INSERTS,
    KEY_CATALOG,
    KEY_SERVICE,
    SOURCE,
    TARGET,
    table,
    usable_key_ids,
)
from sealwright.sources import scratch

log = logging.getLogger(__name__)


def linked_counts(orders: DataFrame, inserts: DataFrame) -> DataFrame:
    """Per pseudonym: its orders, its distinct inserts however often delivered, and the first insert's time.

    Inserts are first reduced to one row each and both tables are then grouped together, so that a pseudonym with
    very many rows is combined on every partition before anything is shuffled.
    """
    once = inserts.groupBy("pseudonym", "insert_id").agg(F.min("inserted_at").alias("inserted_at"))
    both = orders.select("pseudonym", F.lit(1).alias("o"), F.lit(0).alias("i"), F.lit(None).cast("timestamp").alias("at")).unionByName(
        once.select("pseudonym", F.lit(0).alias("o"), F.lit(1).alias("i"), F.col("inserted_at").alias("at"))
    )
    return both.filter("pseudonym is not null").groupBy("pseudonym").agg(
        F.sum("o").alias("n_orders"), F.sum("i").alias("n_inserts"), F.min("at").alias("first_inserted_at")
    )


def link_by_pseudonym(spark: SparkSession, folder: str) -> DataFrame:
    """Write orders and inserts with a keyed pseudonym in place of the id, and count both per customer."""
    master_keys = table(spark, folder, KEY_CATALOG)
    ref = usable_key_ids(master_keys)[0]
    released = [scratch.stored(pseudonyms.pseudonymize(table(spark, folder, name), master_keys, ref), f"{name}-pseudonyms") for name in (SOURCE, INSERTS)]
    return linked_counts(*released)


def reidentification_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How far name, birthdate and both together still single out customers whose id is encrypted."""
    return privacy.anonymity_profile(table(spark, folder, SOURCE), [("name",), ("birthdate",), ("name", "birthdate")])


def generalized_release(spark: SparkSession, folder: str) -> DataFrame:
    """Release encrypted ids with birthdates only as fine as groups of five customers allow, and no names."""
    master_keys = table(spark, folder, KEY_CATALOG)
    coarse = privacy.generalized_birthdates(table(spark, folder, SOURCE).select("id", "birthdate"))
    sealed = encryption.encrypt_column(coarse, master_keys, usable_key_ids(master_keys)[0], keep_plaintext=False)
    return scratch.stored(sealed.select("encrypted_id", "level", "period_start"), "release")


def customer_data_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's records in every store: ``id, store, n_records``.

    Inserts count once however often they were delivered.  Archive rows count for the id that their envelope opens
    to; the number of those that do not open is logged.
    """
    client = service.trial_client(table(spark, folder, KEY_SERVICE), table(spark, folder, KEY_CATALOG))
    seen = Observation("archive")
    archive = retention.open_sealed_ids(table(spark, folder, ARCHIVE), client).observe(
        seen, F.count_if(F.col("encrypted_id").isNotNull() & F.col("id").isNull()).alias("n_unopened")
    )
    inserts = table(spark, folder, INSERTS).select("id", "insert_id").distinct()
    stores = [(table(spark, folder, SOURCE), SOURCE), (table(spark, folder, TARGET), TARGET), (inserts, INSERTS), (archive, ARCHIVE)]
    rows = [df.select("id", F.lit(name).alias("store")) for df, name in stores]
    rows.append(table(spark, folder, CONNECTED_ROWS).select("id", F.concat_ws(".", "connection_name", "db_schema", "db_table").alias("store")))
    held = rows[0]
    for more in rows[1:]:
        held = held.unionByName(more)
    out = scratch.stored(held.filter("id is not null").groupBy("id", "store").agg(F.count(F.lit(1)).alias("n_records")), "data-map")
    log.info("archive rows that could not be opened: %d", seen.get["n_unopened"])
    return out
