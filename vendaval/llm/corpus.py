"""Document keys and helpers for joining results back to the input documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The hash is only used to distinguish different texts that share an id.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def valid_text_or_empty(column: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`."""
    return docs.filter(F.col("doc_id").isNotNull())


def texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, `text_hash`, `text` and `extra_columns`, dropping null ids."""
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(valid_text_or_empty()).alias("text_hash"),
        valid_text_or_empty().alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def join_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join the input rows to `results`, which are keyed by `DOCUMENT_KEY`.

    Both sides keep their columns, under the aliases `docs` and `results`.
    """
    same_id = F.col("docs.doc_id") == F.col("results.doc_id")
    same_text = F.xxhash64(valid_text_or_empty("docs.text")) == F.col(
        "results.text_hash"
    )
    return (
        drop_null_ids(docs)
        .alias("docs")
        .join(results.alias("results"), same_id & same_text, how)
    )


def collect_per_document(
    docs: DataFrame, results: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col` to `docs`: a sorted array of distinct `value`s per document in `results`."""
    collected = results.groupBy(DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(value)).alias(output_col)
    )
    return docs.join(collected, DOCUMENT_KEY, "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )
