"""Row keys and helpers for joining results computed on a few columns back to the full documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shirepulse.frames import quote_name, repartition_for_parallelism


def row_key(content_cols: Sequence[str] = ("text",)) -> Column:
    """Build a non-null key that rows share only if they match on both ``doc_id`` and ``content_cols``."""
    null_flags = [F.isnull(name) for name in content_cols]
    return F.concat_ws(
        ":",
        F.col("doc_id").cast("string"),
        F.hex(F.xxhash64(*content_cols, *null_flags)),
    ).alias("row_key")


def lowest_id_sort_key(*leading_cols: Column) -> Column:
    """Build a sort key whose minimum picks one row: by ``leading_cols``, ``doc_id`` (nulls last), then ``row_key``."""
    return F.struct(
        *leading_cols, F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key"
    )


def repeat_rows(df: DataFrame, run_rows: int = 4096) -> DataFrame:
    """Replicate each row ``copies`` times, numbering the copies from 1 in ``repeat``. Requires a ``row_key`` column.

    Copies are generated in chunks of ``run_rows``. The first chunk stays in the row's partition, and only additional
    chunks are repartitioned. This avoids a shuffle for typical rows and task skew for heavily replicated ones.
    """
    copies = F.col("copies")
    chunk_start = F.col("first")
    second_start = F.lit(run_rows + 1)
    # When copies is constant, Spark evaluates this before the filter, so the bounds must be valid for any count.
    extra_starts = F.sequence(
        second_start, F.greatest(copies, second_start), F.lit(run_rows)
    )
    extra_chunks = df.filter(copies > run_rows).withColumn(
        "first", F.explode(extra_starts)
    )
    chunks = (
        df.filter(copies > 0)
        .withColumn("first", F.lit(1))
        .union(repartition_for_parallelism(extra_chunks, ["row_key", "first"]))
    )
    copy_numbers = F.sequence(chunk_start, F.least(chunk_start + run_rows - 1, copies))
    return chunks.withColumn("repeat", F.explode(copy_numbers)).drop("copies", "first")


def select_documents(docs: DataFrame, key: Column, selection: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` matches a ``row_key`` in ``selection``, each repeated ``copies`` times.

    Rows are first deduplicated by key. Deduplication also runs map-side before the shuffle, which the join reuses.
    """
    positional_cols = [f"_{position}" for position in range(len(docs.columns))]
    keyed = docs.select(key, *map(quote_name, docs.columns)).toDF(
        "row_key", *positional_cols
    )
    tiebreakers = [
        F.col(alias).cast("string")
        for alias, name in zip(positional_cols, docs.columns, strict=True)
        if name != "text"
    ]
    row_number = F.row_number().over(
        Window.partitionBy("row_key").orderBy(*tiebreakers)
    )
    selected_docs = (
        keyed.withColumn("place", row_number)
        .filter("place = 1")
        .join(selection.select("row_key", "copies"), "row_key")
    )
    return repeat_rows(selected_docs).select(positional_cols).toDF(*docs.columns)
