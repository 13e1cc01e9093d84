"""Deleting rows of former customers from a table that holds their ids as ciphertext only."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sealwright import keys
from sealwright.functions import envelope as env
from sealwright.operators import encryption
from sealwright.sources import scratch, tables

_PLAIN, _OPENED, _STATE, _DIGEST, _KNOWN = "__sw_plain", "__sw_opened", "__sw_state", "__sw_digest", "__sw_known"


def open_sealed_ids(sealed: DataFrame, client_factory: Callable, column: str = "encrypted_id", output: str = "id") -> DataFrame:
    """``sealed`` with the id that each envelope opens to in ``output``; NULL where it does not open.

    An envelope opens only if it is exactly the Base64 that encryption writes, its data key opens through the
    client, and its plaintext is valid UTF-8.  An error of the key service fails the run, since such rows were
    not judged.
    """
    opened = encryption.decrypt_column_external(sealed, client_factory, column, _OPENED, _STATE, fail_on_error=True)
    canonical = env.one_line_base64(env.strict_base64_decode(F.col(column))) == F.col(column)
    ok = (F.col(_STATE) == encryption.STATUS_OK) & canonical & F.is_valid_utf8(_OPENED)
    return opened.withColumn(output, F.when(ok, F.col(_OPENED))).drop(_OPENED, _STATE)


def without_former(archive: DataFrame, source: DataFrame, client_factory: Callable, column: str = "encrypted_id") -> tuple[DataFrame, Observation]:
    """The rows of ``archive`` except those opening to an id that ``source`` (column ``id``) lacks.

    Ids are compared byte for byte.  Rows without an envelope, or with one that does not open, stay.  The
    observation counts ``n_deleted`` and ``n_unopened`` rows, the latter with an envelope, when the result is written.

    Only digests of ids under a secret of this run are shuffled and stored, never ids.  The source's digests are
    stored first: Spark then splits the join where many archive rows belong to one customer.
    """
    spark = archive.sparkSession
    secret = keys.secret_column(spark, os.urandom(32))

    def digest(name: str):
        return F.sha2(F.concat(secret, env.utf8_bytes(F.col(name))), 256)

    scratch.ensure_checkpoint_dir(spark)
    current = source.filter(F.col("id").isNotNull()).select(digest("id").alias(_DIGEST)).distinct().withColumn(_KNOWN, F.lit(True)).checkpoint()
    opened = open_sealed_ids(archive, client_factory, column, _PLAIN)
    judged = opened.withColumn(_DIGEST, digest(_PLAIN)).drop(_PLAIN).join(current, _DIGEST, "left")
    former = F.col(_DIGEST).isNotNull() & F.col(_KNOWN).isNull()
    seen = Observation("retention")
    counted = judged.observe(
        seen, F.count_if(former).alias("n_deleted"), F.count_if(F.col(_DIGEST).isNull() & F.col(column).isNotNull()).alias("n_unopened")
    )
    return counted.filter(~former).select(*archive.columns), seen


def purge_former(table: str, source: DataFrame, client_factory: Callable, column: str = "encrypted_id") -> DataFrame:
    """Delete the rows of former customers from the catalog table ``table``; one row: ``n_deleted, n_unopened``.

    The table changes only after every row was judged and written; any failure leaves it as it was.
    """
    spark = source.sparkSession
    kept, seen = without_former(spark.table(table), source, client_factory, column)
    tables.refresh_table(kept, table)
    return spark.createDataFrame([(seen.get["n_deleted"], seen.get["n_unopened"])], "n_deleted bigint, n_unopened bigint")
