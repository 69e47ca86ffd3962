"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE two\x1cthree\xa0four",
    "É é İ ß 🔥 漢字 a\x00b   end\n",
    "same same same same same same same\nsame\nsame\n\n \nsame ",
    "x" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate synthetic text with a Zipf-like word distribution, where low word IDs are most frequent."""
    rng = random.Random(seed)
    return " ".join(word(int(vocab_size ** rng.random())) for _ in range(num_words))


def word(word_id: int) -> str:
    return "".join("aeiourstln"[int(digit)] for digit in str(word_id * 7919 % 100_003))


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Create a three-partition DataFrame with one row per text. IDs start at 0 unless ``doc_id`` is given."""
    texts = list(texts)
    doc_ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    columns = {
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        **columns,
    }
    arrow_table = pa.table(
        {
            "doc_id": doc_ids,
            **{name: pa.array(values, pa.string()) for name, values in columns.items()},
        }
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return table(spark, {"doc_id": pa.int64(), "label": pa.int32()}, rows)


def table(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))


def run_statement(data_dir: str, statement: str, **tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in {"documents", "pages"}.intersection(statement.split()):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return connection.sql(statement).fetchall()
