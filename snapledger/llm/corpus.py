"""Helpers for selecting the corpus columns that operators read and joining their results back to full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns from every row."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def select_hashed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Apply ``select_texts`` to rows with a non-null id, adding ``text_hash`` as a tiebreaker for duplicate ids."""
    return select_texts(
        docs.filter(F.col("doc_id").isNotNull()),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        *extra_cols,
    )


def deduplicate_by_id(
    df: DataFrame, *order_by: Column | str, key: str = "doc_id"
) -> DataFrame:
    """Keep the first row for each ``key`` in the given sort order."""
    packed = df.select(
        F.struct("*").alias("row"),
        F.col(key).alias("id"),
        F.struct(*order_by).alias("order"),
    )
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("order"))
    # Select the id from outside the struct so that Spark still knows the output is partitioned by it.
    columns = [
        (F.col("id") if name == key else F.col("row")[name]).alias(name)
        for name in df.columns
    ]
    return packed.withColumn("place", row_number).filter("place = 1").select(columns)


def join_documents(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each result to its document, nested in a ``document`` struct to avoid column name collisions."""
    tiebreakers = [F.col("source").cast("string")] if "source" in docs.columns else []
    deduplicated = deduplicate_by_id(docs, F.xxhash64(text_or_empty()), *tiebreakers)
    return results.join(
        deduplicated.select("doc_id", F.struct("*").alias("document")), "doc_id"
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, deduplicated by id and with all their columns."""
    return join_documents(decisions.filter("kept").select("doc_id"), docs).select(
        "document.*"
    )
