"""Helpers for building small test corpora. All texts, insults and credentials are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = (
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "la",
    "me",
    "ni",
    "po",
    "ru",
    "sa",
    "té",
    "ção",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    " one\n",
    "two words",
    "É ß İ 😀 \x00 no break em\x1c\x85",
    "x" * 5_000,
    "again " * 300,
    "\n\nfirst\r\n\n\nlast",
)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random text with one sentence of up to 12 words per line."""
    text = " ".join(generate_words(rng, n_words))
    return re.sub(
        r"((?:\S+ ){0,11}\S+) ?", lambda match: f"{match[1].capitalize()}.\n", text
    ).strip()


def edited(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy with ``n_edits`` random edits, each replacing a word with zero to two words."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_words(rng, rng.randint(0, 2))
    return words


def create_documents_df(
    spark: SparkSession, rows: Mapping | Iterable, id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of IDs and texts with at most three partitions."""
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    columns = {
        id_column: pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def create_labels_df(spark: SparkSession, labels: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(labels), "doc_id long, label int")


def assign_random_ids(
    texts: Iterable[str | None], seed: int = 0
) -> dict[int, str | None]:
    """Key each text by a unique random ID, which may be negative."""
    texts = list(texts)
    return dict(
        zip(random.Random(seed).sample(range(-1_000, 1_000_000), len(texts)), texts)
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
