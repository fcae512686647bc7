"""Small synthetic corpora and helpers for the tests."""

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ra", "ti", "vo", "bé", "dü", "pa", "ge")


def make_random_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate ``num_words`` random words. The output is deterministic for a given seed."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, delete or insert words in ``text``."""
    rng, words = Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = make_random_text(
            rng.randrange(30), rng.choice([0, 1, 1, 2])
        ).split()
    return " ".join(words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t \n"),
    (9004, "x"),
    (None, make_random_text(9005, 60)),
    (None, None),
    (9006, make_random_text(9006, 60)),
    (9006, make_random_text(9006, 60)),
    (9007, make_random_text(9007, 50)),
    (9007, make_random_text(9008, 50)),
    (-9009, make_random_text(9005, 60)),
    (9010, "nul\0 𓀀😀 İstanbul ǅ ﬁn\r\né ▁ <s> 12345"),
    (9011, "\n".join(make_random_text(9100 + line, 400) for line in range(120))),
    (9012, "a" * 5000),
]
"""Null and empty text, null and duplicate ids, a duplicate row, unusual Unicode and long text."""


def table(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a DataFrame of documents, coalesced to two partitions."""
    return spark.createDataFrame(
        list(documents), "doc_id bigint, text string"
    ).coalesce(2)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""

    def to_hashable(value: object) -> object:
        if isinstance(value, (list, tuple)):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def write_tables(
    folder: Path,
    documents: Sequence[Document],
    labels: Sequence[tuple] = (),
    benchmark: Sequence[tuple] = (),
) -> str:
    """Write the three input tables as Parquet. Labels are ``(doc_id, quality, toxic)`` tuples."""
    document_rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in documents
    ]
    table_schemas = {
        "documents": "doc_id int64, text string, lang string, source string, n_chars int64",
        "labels": "doc_id int64, quality int32, toxic int32",
        "benchmark": "item_id int64, text string",
    }
    for (name, fields), rows in zip(
        table_schemas.items(), (document_rows, labels, benchmark)
    ):
        schema = pa.schema([tuple(field.split()) for field in fields.split(",")])
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    rows = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def find_connected_components(
    count: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each of ``count`` nodes with the smallest node id in its connected component."""
    components = list(range(count))
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        components = (
            [low if component == high else component for component in components]
            if low < high
            else components
        )
    return components
