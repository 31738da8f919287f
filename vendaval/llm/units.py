"""Exact deduplication of paragraphs, lines or sentences within lines across a corpus.

Units are normalised and hashed, and a single aggregation finds the first occurrence of each digest.
The offsets of those occurrences are joined back to their documents, and all other units are
dropped. The digest is never a join key, so a line in every document costs only one row per task.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.functions.columns import ColumnOrName, as_column, quoted
from vendaval.llm.batches import to_string_list, text_udf
from vendaval.llm.corpus import DOCUMENT_KEY, texts
from vendaval.operators.joins import union_all

_SEPARATORS = {
    "line": re.compile(r"(\r\n?|\n)"),
    "paragraph": re.compile(r"(\r?\n(?:[ \t]*\r?\n)+)"),
    # A line break, or the spaces after a full stop, question mark or exclamation mark.
    "sentence": re.compile(r"([\r\n ](?:(?<=\r)\n?|(?<=\n)|(?<=[.!?] ) *))"),
}
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def normalise(unit: str) -> str:
    """Normalise a unit for comparison: apply NFKC, fold case, and trim and collapse whitespace."""
    casefolded = unicodedata.normalize("NFKC", unit).casefold()
    # Fast path: the ASCII space is the only printable whitespace, so most units need no splitting.
    if casefolded.isprintable() and "  " not in casefolded:
        return casefolded.strip()
    return " ".join(casefolded.split())


@dataclass(frozen=True)
class UnitConfig:
    """The deduplication unit: a `paragraph`, `line` or `sentence` of at least `min_chars`, trimmed.

    A run of consecutive duplicates is removed only if it totals at least `min_words`. Sentence
    units detect passages pasted into the middle of a line, and `min_words` preserves sentences
    that match by chance. `dedup_units` still removes sentences that form a whole duplicate line.
    """

    kind: str = "line"
    min_chars: int = 1
    min_words: int = 1

    def __post_init__(self) -> None:
        if self.kind not in _SEPARATORS:
            raise ValueError(
                f"A unit is one of {sorted(_SEPARATORS)}, not {self.kind!r}"
            )

    def split(self, text: str) -> Iterator[tuple[int, str, str, bool]]:
        """Yield each unit's offset, text, trailing separator and eligibility for deduplication."""
        if self.kind == "line" and "\r" not in text:
            units = text.split("\n")
            separators = ["\n"] * (len(units) - 1)
        else:
            parts = _SEPARATORS[self.kind].split(text)
            units, separators = parts[::2], parts[1::2]
        start = 0
        for unit, separator in zip(units, [*separators, ""]):
            yield start, unit, separator, len(unit.strip()) >= self.min_chars
            start += len(unit) + len(separator)

    @property
    def lines(self) -> UnitConfig:
        return UnitConfig("line", self.min_chars)

    def cut(
        self,
        text: str,
        kept_offsets: set[int],
        kept_line_offsets: set[int] | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Remove duplicates (units not at `kept_offsets`) and return the text and removed spans.

        If `kept_line_offsets` is given, eligible lines at any other offset are removed whole,
        regardless of `min_words`.
        """
        units, removed_spans = [], {}
        if kept_line_offsets is None:
            units += self.split(text)
        else:
            for start, line, line_break, is_line_eligible in self.lines.split(text):
                if is_line_eligible and start not in kept_line_offsets:
                    units.append((start, line, line_break, True))
                    removed_spans[start] = start + len(line)
                else:
                    for offset, unit, separator, is_eligible in self.split(line):
                        units.append(
                            (start + offset, unit, separator or line_break, is_eligible)
                        )

        eligible_units = (
            (start, unit) for start, unit, _, is_eligible in units if is_eligible
        )
        for is_kept, group in groupby(
            eligible_units, lambda item: item[0] in kept_offsets
        ):
            duplicates = [] if is_kept else list(group)
            word_counts = (
                len(unit.split(maxsplit=self.min_words)) for _, unit in duplicates
            )
            if duplicates and sum(word_counts) >= self.min_words:
                removed_spans.update(
                    (start, start + len(unit)) for start, unit in duplicates
                )
        if not removed_spans:
            return text, []

        parts = []
        for start, unit, separator, _ in units:
            if start not in removed_spans:
                parts += unit, separator
            elif parts and parts[-1].startswith(" "):
                # Preserve the line break when removing the last sentence of a line.
                parts[-1] = separator
        return "".join(parts[:-1]), sorted(removed_spans.items())


def dedup_units(
    docs: DataFrame,
    units: UnitConfig = UnitConfig(),
    rank: ColumnOrName | None = None,
    report: str | None = "removed",
) -> DataFrame:
    """Return `docs` with duplicate `units` removed from `text`.

    Keeps the first occurrence, ordered by `rank` (nulls last), `doc_id` and offset, so duplicates
    within a document are removed too. Blank units are kept. A document with null text, or with
    all its units removed, is returned with empty text. Duplicate rows are not deduplicated against
    each other. Rows with a null id are dropped.

    The column named by `report` lists the removed units as `start` and `end` code point offsets in
    the original text, and replaces any existing column of that name. All other columns pass through.
    """

    def find_first_positions(config: UnitConfig) -> DataFrame:
        return find_first_occurrences(
            docs, config, xxhash.xxh3_128_digest, rank
        ).select("first.*")

    kept_lines = find_first_positions(units.lines) if units.kind == "sentence" else None
    return keep_units(docs, units, find_first_positions(units), report, kept_lines)


def find_first_occurrences(
    docs: DataFrame,
    units: UnitConfig,
    key_fn: Callable[[bytes], bytes],
    rank: ColumnOrName | None,
) -> DataFrame:
    """Group normalised units by `key_fn` and return `key, first, copies`.

    `first` is a sortable struct locating the first occurrence, and `copies` counts all occurrences.
    """
    arrow_type = pa.list_(pa.struct([("start", pa.int64()), ("key", pa.binary())]))

    def compute_unit_keys(text: str) -> list[tuple[int, bytes]]:
        text_units = units.split(text)
        return [
            (offset, key_fn(normalise(unit).encode()))
            for offset, unit, _, is_eligible in text_units
            if is_eligible
        ]

    unit_keys_udf = text_udf(
        lambda column: pa.array(
            map(compute_unit_keys, to_string_list(column)), arrow_type
        ),
        "array<struct<start: long, key: binary>>",
    )
    ranked = texts(docs, rank=F.lit(0) if rank is None else as_column(rank))
    sort_key = F.struct(
        F.isnull("rank").alias("unranked"), "rank", *DOCUMENT_KEY, "start"
    )
    return (
        ranked.select(*DOCUMENT_KEY, "rank", F.inline(unit_keys_udf("text")))
        .groupBy("key")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
    )


def keep_units(
    docs: DataFrame,
    units: UnitConfig,
    kept_units: DataFrame,
    report: str | None,
    kept_lines: DataFrame | None = None,
) -> DataFrame:
    """Rewrite `docs`, removing as duplicates the units that are not listed in `kept_units`.

    Units are identified by `DOCUMENT_KEY` and `start`. `kept_lines` uses the same columns to list
    the only lines whose sentences may be kept.
    """
    arrow_type = pa.struct([("text", pa.string()), ("removed", _SPANS)])

    def dedup_batch(column: pa.Array, *offsets: pa.Array) -> pa.Array:
        return pa.array(
            map(units.cut, to_string_list(column), *map(_to_sets, offsets)), arrow_type
        )

    dedup_udf = text_udf(
        dedup_batch,
        "struct<text: string, removed: array<struct<start: long, end: long>>>",
    )
    offset_cols = ["start"]
    if kept_lines is not None:
        offset_cols.append("line_start")
        kept_units = union_all(
            [kept_units, kept_lines.withColumnRenamed("start", "line_start")]
        )
    doc_offsets = kept_units.groupBy(DOCUMENT_KEY).agg(
        *(F.collect_list(name).alias(name) for name in offset_cols)
    )
    # Keep the text outside the row struct so that it is validated and hashed only once.
    rows = texts(docs, row=F.struct("*").withField("text", F.lit("")))
    deduplicated = rows.join(doc_offsets, DOCUMENT_KEY, "left").select(
        "row", dedup_udf("text", *offset_cols).alias("cut")
    )
    row = F.col("row").withField("text", F.col("cut.text"))
    if report:
        row = row.withField(quoted(report), F.col("cut.removed"))
    return deduplicated.select(row.alias("row")).select("row.*")


def _to_sets(lists: pa.Array) -> Iterator[set[int]]:
    """Convert each list of integers to a set. Null lists become empty sets."""
    values = iter(lists.flatten().to_numpy().tolist())
    return (
        set(islice(values, size))
        for size in lists.value_lengths().fill_null(0).to_numpy()
    )
