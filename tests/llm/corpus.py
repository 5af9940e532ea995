"""Small corpora. All their texts are made up for the tests, of meaningless syllables."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows, frame
from tillflow import sql
from tillflow.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ven", "dal"),
    "bb": ("schü", "ber", "keit", "ung", "öl", "zwa", "pfe", "grün", "ach", "st"),
    "cc": ("жи", "во", "ра", "ну", "ле", "ско", "да", "мы", "то", "при"),
}


def generate_words(seed: object, count: int, language: str = "aa") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int = 80, language: str = "aa") -> str:
    """Generate `count` words of text, with ten words per sentence and three sentences per line."""
    words = generate_words(seed, count, language)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?! 123 …",
    "one",
    "ONE",
    "a\x00b c d İ ß 😀 漢字",
    "same line\nsame line\n \n \nsame line\r\n# * $ % & | < >",
    "again " * 60,
    "x" * 5_000,
    generate_text("long", 200_000),
    generate_text("tie"),
    generate_text("tie"),
    None,
)

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "size",
        "shard",
        "slot",
        "kept",
        "key",
        "draw",
        "rate",
        "copies",
        "target",
        "label",
        "turn",
        "word",
    ),
    *(
        "digest",
        "tile",
        "class_id",
        "n_words",
        "row",
        "document",
        "original",
        "count",
        "_salt",
        "_bucket",
        "a.b",
    ),
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, enumerate(texts), "doc_id bigint, text string")


def write_corpus(
    spark: SparkSession, data_dir: Path, **rows_by_table: list[tuple]
) -> str:
    """Write the corpus tables as Parquet and return their directory. Tables not provided are written empty."""
    for table in (DOCUMENTS, LABELS, BENCHMARK, PAGES):
        frame(spark, rows_by_table.get(table.name, []), table.schema).write.parquet(
            table.path(str(data_dir))
        )
    return str(data_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def assert_matches_sql(result_df: DataFrame, definition: str, data_dir: str) -> None:
    """Assert that the result matches the SQL definition run in DuckDB, comparing only the columns the SQL returns."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        expected = connection.sql(sql.load_definition(definition))
        assert_rows(result_df.select(*expected.columns), expected.fetchall())
