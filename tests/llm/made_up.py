"""Synthetic test documents, including intentionally low-quality text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None, str | None]

VOCABULARY = [
    "".join(parts)
    for parts in product(["ba", "ke", "lo", "mu", "ri", "sé", "to"], repeat=3)
]
# Column names that the operators also use, included to catch name collisions.
CONFLICTING_COLUMNS = (
    "band block bucket document end features fingerprint hash kept key origin part partition rank score shard size "
    "slot spans target text_hash tokens weight windows words _place _position _slice"
).split()


def prose(seed: int, n_words: int = 80) -> str:
    """Generate random text with Zipf-like word frequencies."""
    return " ".join(
        Random(seed).choices(
            VOCABULARY, [1 / (rank + 8) for rank in range(len(VOCABULARY))], k=n_words
        )
    )


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting `prose` output in one of four ways."""
    words = prose(seed).split()
    corrupted = [
        "### ".join(words),
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:8] * 10)),
    ]
    return corrupted[seed % 4]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def odd_documents() -> list[Document]:
    """Return normal and edge-case rows: null, empty or long texts, special characters, duplicate texts, rows, IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "Two WORDS",
        "a b c",
        "É\x0bé\x0c\xa0x\u2028y\x1c 😀\x00 e\u0301 ~ <|endoftext|>",
    ]
    texts += [
        "same line\n \nsame line\n \nsame line\r\n#1 <b> & 100%",
        "x" * 30_000,
        prose(1, 40_000),
        "ha " * 20_000,
    ]
    texts += [prose(seed) for seed in (*range(2, 30), 2, 2, 3)]
    sources = ["hot", "hot", "b", "Z", None, "é"]
    rows = [
        (i * 3 - 9, text, sources[i % len(sources)]) for i, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[20],
        rows[20],
        (rows[21][0], prose(90), "b"),
        (None, prose(91), "b"),
        (None, prose(4), None),
    ]


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a three-partition DataFrame from `rows` and add all the `CONFLICTING_COLUMNS`."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "only") for doc_id, text in enumerate(texts)]
    )
