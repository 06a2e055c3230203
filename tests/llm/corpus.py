"""Builders for small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirepulse.frames import create_literal_df
from shirepulse.llm.tables import SCHEMAS
from shirepulse.sources.tables import table_path
from tests.compare import to_tuples, assert_same_rows

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "row_key size digest score copies node group kept sketch place ids payload _0 a.b".split()


def prose(
    seed: object, num_words: int, syllables: str = "ta ne ri so lu ma ki do pe va"
) -> str:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def _table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    num_columns = SCHEMAS[name].count(",") + 1
    df = create_literal_df(
        spark,
        ([*row, *[None] * (num_columns - len(row))] for row in rows),
        SCHEMAS[name],
    )
    return df.select(
        "*",
        *(
            F.create_map(F.lit(1), F.lit(name)).alias(name)
            for name in COLLIDING_COLUMN_NAMES
        ),
    )


def documents(spark: SparkSession, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Build a DataFrame from rows of ID, text and optional language and source, adding columns with colliding names."""
    return _table(spark, "documents", rows)


def pages(spark: SparkSession, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Build a DataFrame from rows of ID, URL and HTML, adding columns with colliding names."""
    return _table(spark, "pages", rows)


def write_corpus(
    spark: SparkSession, output_dir: Path, **tables: Iterable[Sequence]
) -> str:
    """Write all corpus tables as Parquet. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        _table(spark, name, tables.get(name, ())).write.parquet(
            table_path(str(output_dir), name)
        )
    return str(output_dir)


def assert_matches_corpus_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        expected = pa.table(connection.sql(sql))
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))
