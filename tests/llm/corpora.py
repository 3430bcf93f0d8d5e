"""Small corpora for tests. All words, including the insults, are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "the on an er in st ing ly wh ed".split(),
    "bb": "sch ung ei ü keit ver ach tz pf ä".split(),
    "cc": "да не ко ст ра ли по ть ва жи".split(),
}
INSULTS = ["zorkhead", "blugface", "quaxling"]
# Column names that the operators use internally.
CONFLICTING_NAMES = (
    "row_key row score kept content rank start end digest node class copy label draw match "
    "host path prefix spread tokens _piece _salt component_id n_bytes"
).split()

_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = Random(str(seed))
    syllables = SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, num_edits: int, seed: object) -> str:
    """Replace `num_edits` randomly chosen words with new tokens."""
    rng, words = Random(str(seed)), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def insulting(text: str, seed: object) -> str:
    rng, words = Random(str(seed)), text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        F.lit(name).alias(name) for name in [*CONFLICTING_NAMES, "dotted.name"]
    )
    return df.select(
        "*", *extra_cols, F.create_map(F.lit(1), F.lit(None).cast("int")).alias("notes")
    )


def make_documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that every operator must ignore."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to `folder`, leaving unspecified ones empty."""
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return sorted(zip(*arrow_table.to_pydict().values()))
