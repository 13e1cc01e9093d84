"""Documents for the corpus operators: a small table's rows and rows made up to be odd."""

from __future__ import annotations

import pytest

PROSE = " ".join(f"word{i % 97} and{i % 31} more{i}" for i in range(120))
#: Made up for the tests: null, empty and blank texts, copies, near copies, repeated rows and a very long text.
ODD_TEXTS = [
    (900_001, None), (900_002, ""), (900_003, " \t\r\n "), (900_004, "one"), (900_005, "one"), (900_006, "ONE"), (900_007, "one two three"),
    (900_008, PROSE), (900_009, PROSE), (900_010, PROSE.replace("more7 ", "less7 ")), (900_011, PROSE.upper()), (900_012, PROSE + " tail"),
    (900_013, "before " + PROSE[:700] + " after"), (900_014, "é ü ß 漢字 \u00a0 \u2028 \x00 \x1f 🙂 " * 3), (900_015, "x" * 200_000),
    (900_016, "long text " * 60_000), (900_017, PROSE + " " + PROSE), (900_018, "12345 67890 --"),
]


@pytest.fixture(scope="session")
def documents(spark, small):
    """The small table and the odd rows, with further columns whose names operators use themselves."""
    table = spark.read.parquet(f"{small}/documents.parquet")
    odd = spark.createDataFrame([(i, t, None, None, None) for i, t in ODD_TEXTS], table.schema)
    both = table.unionByName(odd)
    return both.selectExpr("*", "1 as size", "'x' as hash", "'y' as id", "2 as n", "'z' as component", "true as kept", "0 as bucket", "'s' as shard").cache()


@pytest.fixture(scope="session")
def texts(documents) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in documents.select("doc_id", "text").collect()}


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Rows without id or source, and repeated ones."""
    rows = [(None, "no id here", None), (None, None, None), (7, "twice the same row", "a"), (7, "twice the same row", "a"), (8, "", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "cast(null as string) as lang", "0L as n_chars")
