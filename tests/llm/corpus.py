"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row document count key hash bytes slot bucket lines kept ranges start end first size digest"
    " locator copies keeper score label epoch runs item_ids n_words passages serial trip sums"
).split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words so that texts with different seeds share no shingles."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfghjklmpqé", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with new words suffixed with ``mark``."""
    return " ".join(
        f"new{i}x{mark}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


def documents_to_arrow(rows: Iterable[Document]) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name that could collide."""
    df = spark.createDataFrame(documents_to_arrow(rows))
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result_df: DataFrame) -> None:
    assert result_df.columns[: len(CONFLICTING_COLUMNS) + 2] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert list(result_df.select(*CONFLICTING_COLUMNS).first()) == CONFLICTING_COLUMNS


def write_documents(path: Path, rows: Iterable[Document]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    table = documents_to_arrow(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    pq.write_table(table, path)


def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
