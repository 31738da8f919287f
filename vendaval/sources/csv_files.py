"""Parallel reader for CSV files with headers, supporting any file size and multiline fields.

A task cannot know whether its file split starts inside a quoted field, so it tracks the quote state
for both cases as it scans. One summary row per split is then used to resolve the actual state. Only
multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendaval.functions.csv_dialect import NULL_MARKERS, ends_in_quotes, split_values
from vendaval.operators.joins import skew_safe_join
from vendaval.operators.ordering import add_running_total
from vendaval.runtime import files
from vendaval.runtime.scratch import materialize

_SPLIT_KEYS = ["file", "split"]

# Per-line state for one assumed initial state: the number of records started so far in the split,
# and whether the line starts (`continues`) and ends (`open`) inside quotes.
_QUOTE_STATE_SCHEMA = "struct<begun: long, continues: boolean, open: boolean>"


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    order_column: str | None = "seq",
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read a UTF-8 CSV file, or a folder of part files with the same header, as string columns.

    `order_column` numbers the records from 1 across all part files, in file name order. Null
    markers become null. Blank or duplicate column names get a `_<position>` suffix.
    """
    if not files.HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"There is no file at {path}")
    records = read_records(spark.read.text(files.escape_glob(path), lineSep="\n"))
    headers = (
        records.filter("in_file = 0")
        .select(split_values("record", [""]))
        .distinct()
        .head(2)
    )
    if len(headers) != 1:
        raise ValueError(
            f"{path} needs a header, and the same one in each of its parts"
        )
    column_exprs = {order_column: "number"} if order_column else {}
    for index, name in enumerate(name or "" for name in headers[0][0]):
        while name.strip().lower() in {
            "",
            *(existing.strip().lower() for existing in column_exprs),
        }:
            name = f"{name.strip()}_{index + 1}"
        column_exprs[name] = f"get(fields, {index})"
    parsed = records.filter("in_file > 0").withColumn(
        "fields", split_values("record", null_markers)
    )
    return parsed.selectExpr(*column_exprs.values()).toDF(*column_exprs)


def read_records(text_df: DataFrame) -> DataFrame:
    """Assemble `(file, in_file, number, record)` from a text file scan split on line feeds.

    `in_file` is 0 for a file's header. `number` numbers the data records across all files.
    """
    lines = materialize(_add_quote_states(text_df), "csv-lines", compact=True)
    numbered_lines = (
        skew_safe_join(
            lines, _compute_split_offsets(lines), _SPLIT_KEYS, spread_by="line"
        )
        .withColumn("trace", F.expr("if(starts_inside, inside, outside)"))
        .filter("trace.continues OR value NOT IN ('', '\\r')")
        .selectExpr(
            "file",
            "earlier_in_file + trace.begun - 1 AS in_file",
            "earlier_files + in_file AS number",
            "trace.continues OR trace.open AS is_fragment",
            "split",
            "line",
            "value",
        )
    )
    record_keys = ["file", "in_file", "number"]
    concat_lines_sql = (
        "array_join(sort_array(collect_list(struct(split, line, value))).value, '\\n')"
    )
    return (
        numbered_lines.filter("is_fragment")
        .groupBy(record_keys)
        .agg(F.expr(concat_lines_sql).alias("value"))
        .unionByName(
            numbered_lines.filter("NOT is_fragment").select(*record_keys, "value")
        )
        .select(*record_keys, F.regexp_replace("value", r"\r\z", "").alias("record"))
    )


def _add_quote_states(text_df: DataFrame) -> DataFrame:
    """Add each physical line's quote state for a split starting `outside` and `inside` quotes."""

    def compute_line_states(lines: pa.RecordBatch, state: dict) -> pa.StructArray:
        opens = np.asarray(lines["opens"])
        stays_open = np.asarray(lines["stays_open"])
        # A line preserves the quote state, toggles it, or resets it to a fixed value. Only toggles
        # since the last reset count, and the incoming state matters only until the first reset.
        toggles = np.cumsum(opens)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(lines)), -1)
        )
        baseline = np.where(
            last_reset < 0, state["open"], (toggles - opens)[last_reset]
        )
        is_open = (toggles - baseline) % 2 == 1
        is_continuation = np.concatenate([[state["open"]], is_open[:-1]])
        records_started = state["begun"] + np.cumsum(
            np.asarray(lines["filled"]) & ~is_continuation
        )
        return pc.make_struct(
            records_started,
            is_continuation,
            is_open,
            field_names=["begun", "continues", "open"],
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split, states = None, []
        for batch in batches:
            boundaries = np.union1d(
                *(pc.run_end_encode(batch[name]).run_ends for name in _SPLIT_KEYS)
            )
            for lines in (
                batch[start:end] for start, end in zip([0, *boundaries], boundaries)
            ):
                previous_split = split
                split = [lines[name][0] for name in _SPLIT_KEYS]
                if split != previous_split:
                    states = [
                        {"begun": 0, "open": is_open} for is_open in (False, True)
                    ]
                state_arrays = [compute_line_states(lines, state) for state in states]
                states = [state_array[-1].as_py() for state_array in state_arrays]
                passthrough_columns = {
                    name: lines[name] for name in (*_SPLIT_KEYS, "line", "value")
                }
                yield pa.record_batch(
                    {
                        **passthrough_columns,
                        "outside": state_arrays[0],
                        "inside": state_arrays[1],
                    }
                )

    lines = text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        F.expr("value NOT IN ('', '\\r') AS filled"),
        ends_in_quotes("value", starts_in_quotes=False).alias("opens"),
        ends_in_quotes("value", starts_in_quotes=True).alias("stays_open"),
    )
    schema = f"file string, split long, line long, value string, outside {_QUOTE_STATE_SCHEMA}, inside {_QUOTE_STATE_SCHEMA}"
    return lines.mapInArrow(process_partition, schema)


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state and the record counts of earlier splits and files.

    Like a single line, a whole split preserves, toggles or resets the quote state.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    baseline = F.max(F.expr("if(opens = stays_open, flips - opens, 0)")).over(
        file_window
    )
    splits = (
        lines.groupBy(_SPLIT_KEYS)
        .agg(
            F.expr("max(outside.begun) AS if_outside"),
            F.expr("max(inside.begun) AS if_inside"),
            F.expr("int(max_by(outside.open, line)) AS opens"),
            F.expr("int(max_by(inside.open, line)) AS stays_open"),
        )
        .withColumn("flips", F.sum("opens").over(file_window))
        .withColumn("ends_inside", (F.col("flips") - baseline) % 2 == 1)
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .withColumn("is_last", F.isnull(F.lead("split").over(file_window)))
        .withColumn("begun", F.expr("if(starts_inside, if_inside, if_outside)"))
        .withColumn(
            "earlier_in_file", F.sum("begun").over(file_window) - F.col("begun")
        )
        .withColumn("records", F.expr("begun - int(earlier_in_file = 0 AND begun > 0)"))
    )
    running_totals = add_running_total(splits, _SPLIT_KEYS, "records", "through")
    if unterminated := running_totals.filter("is_last AND ends_inside").first():
        raise ValueError(f"{unterminated.file} ends inside a quoted field")
    file_offset_sql = (
        "through - records - greatest(earlier_in_file - 1, 0) AS earlier_files"
    )
    return running_totals.selectExpr(
        *_SPLIT_KEYS, "starts_inside", "earlier_in_file", file_offset_sql
    )
