"""Secret scanning that uses ownership counts to distinguish leaked credentials from examples.

An example key from documentation appears under many owners, while a leaked key appears under a
single owner, however often it is repeated. Candidates are therefore hashed and counted by distinct
repository and owner across the corpus. Secret values leave the scanning task only as hashes.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.functions.columns import ColumnOrName, as_column
from vendaval.llm.batches import text_udf
from vendaval.llm.corpus import DOCUMENT_KEY, collect_per_document, texts
from vendaval.operators.joins import skew_safe_join
from vendaval.runtime.scratch import materialize


class Detector(NamedTuple):
    """A regex rule whose capture `group` (the secret) needs at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


# Matches are always reported, regardless of verdict.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", 18),
    Detector("hex", r"[0-9a-f]{16,}", 16),
)

# Broader patterns, reported only when the value looks live and has few owners.
WIDE_DETECTORS = (
    Detector(
        "vendor", r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]+", 24
    ),
    Detector("bearer", r"(?i)\bbearer +([\w.+/=-]+)", 20, group=1),
    Detector("url", r"://[^\s/:@]+:([^\s/@]+)@", 8, group=1),
    Detector("pem", r"PRIVATE KEY-----\s([A-Za-z0-9+/=\s]+)", 64, group=1),
    Detector("opaque", r"[A-Za-z0-9+/_-]{32,}", 32),
)

# Substrings that indicate a placeholder rather than a real secret.
_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|x{6}|123456"
)
_MIN_ENTROPY_BITS = 3.0

_CANDIDATES = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "digest": pa.binary(),
            "looks_live": pa.bool_(),
        }
    )
)
_CANDIDATES_DDL = "array<struct<start: long, end: long, kind: string, digest: binary, looks_live: boolean>>"


def scan_secrets(
    docs: DataFrame,
    owner: ColumnOrName = "source",
    repository: ColumnOrName = "doc_id",
    min_example_owners: int = 3,
    min_example_repos: int = 5,
) -> DataFrame:
    """Scan documents for secrets and return `doc_id, text_hash, findings` for every row.

    Each finding has `start` and `end` (code point offsets), `kind`, the value's SHA-256 `digest`,
    the number of `owners` and `repositories` the value appears in, and a `verdict`:

    - `example`: found in at least `min_example_owners` owners and `min_example_repos` repositories;
    - `live`: not an example, and looks generated (a high-entropy mix of letters and digits);
    - `weak`: not an example, but looks like a word, a number or a placeholder.

    Null owners count as one owner, and an owner's null repositories as one repository. Null and
    empty texts have no findings. Duplicate rows are counted once but all returned; rows with a null
    id are dropped.
    """
    text_df = texts(docs, owner=as_column(owner), repository=as_column(repository))
    candidates_col = text_udf(_find_candidates, _CANDIDATES_DDL)("text").alias("found")
    scanned = materialize(
        text_df.select(*DOCUMENT_KEY, "owner", "repository", candidates_col),
        "candidates",
    )
    candidates = scanned.select(*DOCUMENT_KEY, "owner", "repository", F.inline("found"))

    secret_locations = candidates.select("digest", "owner", "repository").distinct()
    ownership_counts = (
        secret_locations.groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    is_example = (F.col("owners") >= min_example_owners) & (
        F.col("repositories") >= min_example_repos
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("weak")
    )
    is_base = F.col("kind").isin([detector.kind for detector in BASE_DETECTORS])
    reported = (
        skew_safe_join(candidates, ownership_counts, "digest", spread_by="doc_id")
        .withColumn("verdict", verdict)
        .filter(is_base | (F.col("verdict") == "live"))
    )
    digest = F.lower(F.hex("digest")).alias("digest")
    finding = F.struct(
        "start", "end", "kind", digest, "owners", "repositories", "verdict"
    )
    return collect_per_document(
        scanned.select(DOCUMENT_KEY), reported, finding, "findings"
    )


def _find_candidates(column: pa.Array) -> pa.Array:
    """Prefilter texts with Arrow's linear-time regex engine, then locate the matches in Python."""
    candidates: list[list[tuple]] = [[] for _ in range(len(column))]
    for detector in BASE_DETECTORS + WIDE_DETECTORS:
        matching_rows = pc.indices_nonzero(
            pc.match_substring_regex(column, detector.pattern)
        )
        for row in matching_rows.to_pylist():
            seen_ends = (
                {end for _, end, *_ in candidates[row]}
                if detector in WIDE_DETECTORS
                else ()
            )
            candidates[row] += (
                m
                for m in _find_matches(detector, column[row].as_py())
                if m[1] not in seen_ends
            )
    return pa.array(candidates, _CANDIDATES)


def _find_matches(
    detector: Detector, text: str
) -> Iterator[tuple[int, int, str, bytes, bool]]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        value = match.group(detector.group)
        if len(value) >= detector.min_length:
            digest = hashlib.sha256(value.encode()).digest()
            yield *match.span(), detector.kind, digest, _looks_live(value)


def _looks_live(value: str) -> bool:
    counts = Counter(value)
    entropy = -sum(n * math.log2(n / len(value)) for n in counts.values()) / len(value)
    has_digit_and_letter = any(map(str.isdigit, counts)) and any(
        map(str.isalpha, counts)
    )
    return (
        has_digit_and_letter
        and entropy >= _MIN_ENTROPY_BITS
        and not _PLACEHOLDER.search(value)
    )
