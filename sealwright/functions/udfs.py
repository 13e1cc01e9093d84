"""The library's only Python UDFs, all Arrow-batched.

This module registers itself for pickling by value, so the UDF code travels with each task and
executors need no installed copy of the package (``--py-files`` still works, but is not required).

- ``fresh_data_key``: one new 256-bit data key per row from the operating system's CSPRNG.  It sees
  only a boolean "skip" flag, never a value, so no plaintext crosses into Python.  Spark's ``rand``
  and ``uuid`` are seeded and replay on retry, so they are unfit for keys.
- ``fold_identifier``: Unicode NFKC plus trimming of White_Space characters, which Spark has no
  built-in for.  Jobs call it once per distinct value, not per row.
- ``external_issuer`` and ``external_unwrapper``: data keys from an outside key service, through one
  client per task.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DATA_KEY_BYTES = 32


def _fresh_data_keys(skip: pd.Series) -> pd.Series:
    """One fresh 256-bit data key per row; NULL where ``skip`` is true."""
    pool = os.urandom(DATA_KEY_BYTES * len(skip))
    return pd.Series(
        [None if s else pool[i * DATA_KEY_BYTES:(i + 1) * DATA_KEY_BYTES] for i, s in enumerate(skip)],
        dtype=object,
    )


fresh_data_key = pandas_udf(_fresh_data_keys, BinaryType()).asNondeterministic()


# Characters with the Unicode White_Space property (Unicode 15), stripped from both ends of a folded id.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _fold(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFKC", v).strip(UNICODE_WHITE_SPACE)
    )


fold_identifier = pandas_udf(_fold, StringType())


def external_issuer(client_factory, key_id: str):
    """An Arrow-batched UDF that gets new data keys from an outside key service: a struct ``dk, wrapped``.

    It takes a "skip" flag for each row and sees no value.  The keys of a batch are asked for in one request to
    ``issue(key_id, count)``; skipped rows get NULL and ask for none.  An error of the service fails the run.
    """

    def issue(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for skip in batches:
            wanted = int((~skip).sum())
            issued = client.issue(key_id, wanted) if wanted else []
            if len(issued) != wanted:
                raise RuntimeError(f"the key service issued {len(issued)} data keys instead of {wanted}")
            following = iter(issued)
            yield pd.DataFrame([(None, None) if s else next(following) for s in skip], columns=["dk", "wrapped"], dtype=object)

    return pandas_udf(issue, "dk binary, wrapped binary").asNondeterministic()


def external_unwrapper(client_factory, fail_on_error: bool = False):
    """An Arrow-batched UDF that opens wrapped data keys through an outside key service.

    ``client_factory()`` is called once per task and must return an object with ``unwrap(bytes) ->
    bytes``, or None for a value that does not open.  An error for one value gives NULL for that value, so
    the caller reports a key error for that row; with ``fail_on_error`` it fails the run instead.
    """

    def unwrap(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        client = client_factory()

        def one(wrapped):
            if wrapped is None:
                return None
            try:
                key = client.unwrap(bytes(wrapped))
                return None if key is None else bytes(key)
            except Exception:
                if fail_on_error:
                    raise
                return None

        for wrapped_keys in batches:
            yield wrapped_keys.map(one)

    return pandas_udf(unwrap, BinaryType())
