"""Parse batches of delivered CSV files into string records with their record numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval import schemas
from vendaval.functions.columns import constant_array
from vendaval.functions.csv_dialect import split_records, split_values
from vendaval.functions.text import strip
from vendaval.operators.joins import skew_safe_join, union_all
from vendaval.runtime import files
from vendaval.runtime.scratch import materialize
from vendaval.sources.csv_files import read_records

# Files over WHOLE_FILE_BYTES are split into chunks of up to PIECE_RECORDS records
# instead of being read as a single row.
WHOLE_FILE_BYTES = 2**24
PIECE_RECORDS = 10_000

_FEED_NAME_EXPR = "substring_index(file_name, '.', 1) AS feed"


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse `(drop_id, file_name, content)` into `(drop_id, feed, record_no, <record fields>)`.

    Columns are matched against each file's header, ignoring order, case and surrounding
    whitespace. Missing columns and null markers become null; other values remain untrimmed
    strings. There is no shuffle, so this also works on streaming DataFrames. Extra columns in
    `files_df` are passed through to each record. For a file chunk, `records_before` is the
    number of records in the preceding chunks.
    """
    field_names = constant_array(schemas.RECORD_FIELDS, "string")
    header = F.transform(
        split_values(F.get("lines", 0)), lambda name: F.lower(strip(name))
    )
    indices = F.transform(
        field_names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    columns = [
        f"get(fields, places[{i}]) AS {n}" for i, n in enumerate(schemas.RECORD_FIELDS)
    ]
    offset = (
        F.col("records_before") if "records_before" in files_df.columns else F.lit(0)
    )
    passthrough_cols = files_df.drop("file_name", "content", "records_before").columns
    lines = split_records("content").alias("lines")
    return (
        files_df.select(
            *passthrough_cols, F.expr(_FEED_NAME_EXPR), offset.alias("before"), lines
        )
        .withColumn("header", header)
        .withColumn("places", indices)
        .selectExpr("*", "posexplode_outer(lines) AS (record_no, line)")
        .filter("record_no > 0")
        .withColumn("fields", split_values("line"))
        .selectExpr(
            *passthrough_cols,
            "feed",
            "bigint(before) + record_no AS record_no",
            *columns,
        )
    )


def count_records(files_df: DataFrame) -> DataFrame:
    """Count records per file or chunk as `(drop_id, feed, registros)`; zero if header-only."""
    record_count = F.greatest(F.size(split_records("content")) - 1, F.lit(0)).cast(
        "long"
    )
    return files_df.select(
        "drop_id", F.expr(_FEED_NAME_EXPR), record_count.alias("registros")
    )


def read_drop_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the feed files in `<root>/<drop number>/`.

    Returns `(drop_id, file_name, content, records_before)`. A small file produces one row.
    A large file is read in parallel and produces one row per chunk, each with the file's header
    and the chunk's record offset in `records_before`.
    """
    feed_glob = "{" + ",".join(schemas.FEED_FIELDS) + "}.csv"

    def scan(**options) -> DataFrame:
        reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=feed_glob)
        return reader.text(files.escape_glob(root), **options)

    is_large = F.col("_metadata.file_size") > WHOLE_FILE_BYTES
    large_df = scan(lineSep="\n").filter(is_large)
    small_df = scan(wholetext=True).filter(~is_large)
    dfs = [
        small_df.selectExpr(
            "_metadata.file_path file", "value content", "0L records_before"
        )
    ]
    if not large_df.isEmpty():
        dfs.append(_build_file_chunks(read_records(large_df)))

    drop_id = F.regexp_extract("file", r"/(\d+)/[^/]+\z", 1)
    error_msg = F.concat(F.lit("Not in a numbered drop folder: "), "file")
    return union_all(dfs).select(
        F.when(drop_id != "", drop_id.cast("long"))
        .otherwise(F.raise_error(error_msg))
        .alias("drop_id"),
        F.substring_index("file", "/", -1).alias("file_name"),
        "content",
        "records_before",
    )


def _build_file_chunks(records: DataFrame) -> DataFrame:
    headers = materialize(
        records.filter("in_file = 0").selectExpr("file", "record AS header")
    )
    offset = F.expr(
        f"(in_file - 1) div {PIECE_RECORDS} * {PIECE_RECORDS} AS records_before"
    )
    sorted_records = "sort_array(collect_list(if(in_file > 0, struct(in_file, record), NULL))).record"
    chunks = records.groupBy("file", offset).agg(
        F.expr(sorted_records).alias("records")
    )
    joined_df = skew_safe_join(
        chunks, headers, "file", spread_by="records_before", skew_of=records
    )
    content = F.concat_ws("\r\n", "header", "records").alias("content")
    return joined_df.select("file", content, "records_before")
