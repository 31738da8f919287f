"""Detect and redact personal data and the terms that disclose it, using only DataFrame operations.

Regex patterns detect the protected entities. Masking those is not enough if another term
identifies the same person, so this follows Sánchez and Batet, "C-sanitized: a privacy model for
document redaction and sanitization" (2016). Over all N distinct texts, an entity c has information
content IC(c) = log(N / n(c)), and a term t reveals PMI(c, t) = log(N n(c, t) / (n(c) n(t))) of it.
The ratio PMI / IC is the term's disclosure score: 1 if it only ever co-occurs with the entity.
Every occurrence of a term that scores above the threshold is generalised, or removed if the
generalisation also exceeds the threshold.

Most people appear in only one or two texts, where counts alone cannot distinguish their surname
from any other rare word. For these low-support pairs, the term must also occur near the entity.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vendaval.llm.corpus import (
    DOCUMENT_KEY,
    join_results,
    collect_per_document,
    texts,
    valid_text_or_empty,
)
from vendaval.llm.screening import bloom_prefilter
from vendaval.operators.joins import skew_safe_join
from vendaval.runtime.scratch import materialize_and_cleanup, materialize

# Possessive and anchored to the start of a run, to match in linear time without stack overflows.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NAME = "name"
GENERALISED = "generalised"
REMOVED = "removed"
KINDS = (*PATTERNS, NAME, GENERALISED, REMOVED)

_LETTERS = r"\p{L}\p{M}\p{N}"
_WORD = f"[{_LETTERS}]+"
_TERM_KEY = ["term", "general"]


def stem(term: Column) -> Column:
    """Truncate a term to its first three characters plus `*` (the default generalisation)."""
    return F.concat(F.substring(term, 1, 3), F.lit("*"))


@dataclass(frozen=True)
class PrivacyPolicy:
    """Settings for detecting and sanitising personal data.

    A term is sanitised if its disclosure score for any entity, however rare, exceeds
    `max_disclosure`. If the two co-occur in fewer than `min_support` distinct texts, the term must
    also be within `near_words` words of the entity in one of them. `names` lists single words to
    protect in addition to the pattern matches. `generalise` maps a lower-case term to a broader
    one, or to null if there is none.
    """

    max_disclosure: float = 0.95
    min_support: int = 3
    names: Sequence[str] = ()
    generalise: Callable[[Column], Column] = stem
    near_words: int = 5


def find_personal_data(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return the spans to redact in each row, as `doc_id, text_hash, spans`.

    A span has `start` and `end` offsets (in code points), a `kind` from `KINDS` and a
    `replacement`. Matches of different patterns may overlap; a term inside a match is not reported
    separately. Null and empty texts have no spans. Duplicate texts, including duplicate rows, count
    once in the statistics but are all returned. Rows with a null id are dropped.
    """
    documents = texts(docs)

    def build_spans() -> DataFrame:
        entities = materialize(find_entities(documents, policy), "entities")
        risky_terms = materialize(
            find_revealing_terms(documents, entities, policy), "risky"
        )
        masked = entities.withColumn("replacement", F.expr("'[' || upper(kind) || ']'"))
        return masked.drop("entity", "context").unionByName(
            _find_term_spans(documents, risky_terms)
        )

    spans = materialize_and_cleanup(docs.sparkSession, build_spans, "spans")
    span = F.struct("start", "end", "kind", "replacement")
    return collect_per_document(
        documents.select(DOCUMENT_KEY), _drop_masked_terms(spans), span, "spans"
    )


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Return `docs` with every span from `find_personal_data` replaced in `text`.

    Overlapping spans are merged and use the first span's replacement. Null texts become empty.
    """
    flagged_docs = (
        find_personal_data(docs, policy)
        .filter(F.size("spans") > 0)
        .dropDuplicates(DOCUMENT_KEY)
    )
    prev_max_end = F.max("end").over(
        _preceding_spans_window("start", F.desc("end"), "kind")
    )
    edits = (
        flagged_docs.select(*DOCUMENT_KEY, F.inline("spans"))
        .withColumn("reached", F.coalesce(prev_max_end, F.lit(0)))
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, reached, replacement))) AS edits"
            ),
            F.max("end").alias("tail"),
        )
    )
    docs_with_edits = join_results(docs, edits, "left").select(
        F.struct("docs.*").alias("row"),
        valid_text_or_empty("docs.text").alias("text"),
        "results.edits",
        F.coalesce("results.tail", F.lit(0)).alias("tail"),
    )

    def render_segment(edit: Column) -> Column:
        gap = edit["start"] - edit["reached"]
        unchanged_text = F.substr("text", edit["reached"] + 1, gap)
        return F.when(gap >= 0, F.concat(unchanged_text, edit["replacement"]))

    text = F.concat_ws(
        "", F.transform("edits", render_segment), F.substr("text", F.col("tail") + 1)
    )
    return docs_with_edits.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def find_entities(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Find all valid entity matches in `documents`, the output of `corpus.texts`.

    Returns the `DOCUMENT_KEY` columns and `kind, start, end, entity, context`. `entity` is a hash
    of the kind and normalised value, so it is the same for all spellings of that value. `context`
    holds the words in and around the match.
    """
    patterns = dict(PATTERNS)
    if policy.names:
        names = "|".join(rf"\Q{name}\E" for name in policy.names)
        patterns[NAME] = rf"(?iu)(?<![{_LETTERS}])(?:{names})(?![{_LETTERS}])"
    else:
        documents = documents.filter(F.col("text").rlike("[0-9@]"))

    kind, value = F.col("kind"), F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    octet_pattern = r"^0*+(1?[0-9]?[0-9]?|2[0-4][0-9]|25[0-5])$"
    is_valid = (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda part: part.rlike(octet_pattern)),
        )
        .when(kind == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )
    entity = F.xxhash64(
        kind, F.when(kind.isin("card", "phone"), digits).otherwise(F.lower(value))
    )
    matches = _locate(documents, patterns, is_valid, policy.near_words)
    return matches.select(
        *DOCUMENT_KEY, "kind", "start", "end", entity.alias("entity"), "context"
    )


def find_revealing_terms(
    documents: DataFrame, entities: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Return `term, disclosure, replacement` for each word above the disclosure threshold.

    The replacement is null unless the word's generalisation is safe.
    """
    scores = materialize(
        compute_disclosure_scores(documents, entities, policy), "disclosures"
    )
    risky_terms = scores.filter(F.col("disclosure") > policy.max_disclosure)
    unsafe_replacements = risky_terms.filter("general").select(
        F.col("term").alias("replacement"), "general"
    )
    words = risky_terms.filter("NOT general").select(
        "term", "disclosure", policy.generalise(F.col("term")).alias("replacement")
    )
    joined = skew_safe_join(
        words, unsafe_replacements, "replacement", "left", spread_by="term"
    )
    safe_replacement = F.when(F.isnull("general"), F.col("replacement"))
    return joined.select("term", "disclosure", safe_replacement.alias("replacement"))


def compute_disclosure_scores(
    documents: DataFrame, entities: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Score the words and generalisations that often co-occur with an entity or appear near one.

    Returns `term, general, disclosure`, where `disclosure` is the maximum over all entities. All
    counts are of distinct texts.
    """
    grouped = skew_safe_join(
        entities, materialize(_group_entities(entities)), "entity", spread_by="doc_id"
    )
    mentions = materialize(
        grouped.select("text_hash", "group", "n_entity", "context"), "mentions"
    )

    contents = documents.select("text_hash", "text")
    groups_per_text = mentions.groupBy("text_hash").agg(
        F.collect_set(F.struct("group", "n_entity")).alias("groups")
    )
    candidate_texts = bloom_prefilter(
        contents, "text_hash", mentions.select("text_hash")
    ).distinct()
    document_terms = _terms(candidate_texts.join(groups_per_text, "text_hash"), policy)
    context_terms = _terms(mentions.withColumnRenamed("context", "text"), policy)
    cooccurrences = materialize(
        document_terms.select(
            *_TERM_KEY, F.inline("groups"), F.lit(False).alias("near")
        )
        .unionByName(
            context_terms.select(
                *_TERM_KEY, "group", "n_entity", F.lit(True).alias("near")
            )
        )
        .groupBy(*_TERM_KEY, "group", "n_entity")
        .agg(F.count_if(~F.col("near")).alias("n_both"), F.max("near").alias("is_near"))
        .filter(F.col("is_near") | (F.col("n_both") >= policy.min_support)),
        "together",
    )
    candidate_terms = bloom_prefilter(
        _terms(contents.distinct(), policy), "term", cooccurrences.select("term")
    )
    doc_frequencies = materialize(
        candidate_terms.groupBy(_TERM_KEY).agg(F.count("*").alias("n_term")), "terms"
    )

    information_content = F.log(
        contents.select("text_hash").distinct().count() / F.col("n_entity")
    )
    pmi = information_content + F.log(F.col("n_both") / F.col("n_term"))
    pairs = skew_safe_join(cooccurrences, doc_frequencies, _TERM_KEY, spread_by="group")
    return pairs.groupBy(_TERM_KEY).agg(
        F.max(F.try_divide(pmi, information_content)).alias("disclosure")
    )


def _group_entities(entities: DataFrame) -> DataFrame:
    """Return `entity, n_entity, group`, grouping entities that occur in exactly the same texts.

    A term has the same disclosure score for every entity in a group, so a list of thousands of
    addresses costs no more to score than a single address.
    """
    return (
        entities.select("text_hash", "entity")
        .distinct()
        .groupBy("entity")
        .agg(F.count("*").alias("n_entity"), F.bit_xor("text_hash").alias("group"))
    )


def _terms(df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Explode each text into its distinct words and their generalisations (flagged `general`)."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0))
    generalisations = F.array_distinct(
        F.transform("words", lambda word: policy.generalise(word))
    )
    levels = F.posexplode(F.array("words", generalisations)).alias("level", "terms")
    return (
        df.withColumn("words", words)
        .select("*", levels)
        .select(
            "*",
            F.explode("terms").alias("term"),
            (F.col("level") == 1).alias("general"),
        )
    )


def _find_term_spans(documents: DataFrame, risky_terms: DataFrame) -> DataFrame:
    """Return a span for each occurrence of `risky_terms`.

    The first scan uses a Bloom filter to find the indices of candidate words. Only texts with a
    candidate are processed again, to compute the character distance between consecutive candidates.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    indexed_words = documents.select(
        *DOCUMENT_KEY, F.posexplode(words).alias("number", "term")
    )
    hits = bloom_prefilter(indexed_words, "term", risky_terms.select("term")).groupBy(
        DOCUMENT_KEY
    )
    hits = materialize(
        hits.agg(F.sort_array(F.collect_set("number")).alias("numbers")), "hits"
    )

    # Each segment is a word plus the separators that precede it.
    segments = F.regexp_extract_all("text", F.lit(rf"\G[^{_LETTERS}]*+{_WORD}"), 0)
    start_index = "coalesce(get(numbers, nth - 1) + 1, 0)"
    segments_since_prev_hit = F.expr(
        f"slice(strides, {start_index} + 1, number + 1 - {start_index})"
    )
    offset_deltas = (
        bloom_prefilter(documents, "text_hash", hits.select("text_hash"))
        .join(hits, DOCUMENT_KEY)
        .withColumn("strides", segments)
        .select("*", F.posexplode("numbers").alias("nth", "number"))
        .select(
            *DOCUMENT_KEY,
            "number",
            F.regexp_extract(F.expr("strides[number]"), _WORD, 0).alias("value"),
            F.length(F.array_join(segments_since_prev_hit, "")).alias("step"),
        )
    )
    candidates = materialize(
        _with_offsets(offset_deltas).withColumn("term", F.lower("value")), "words"
    )
    return skew_safe_join(candidates, risky_terms, "term", spread_by="doc_id").select(
        *DOCUMENT_KEY,
        F.when(F.isnull("replacement"), REMOVED).otherwise(GENERALISED).alias("kind"),
        "start",
        "end",
        F.coalesce("replacement", F.lit("")).alias("replacement"),
    )


def _locate(
    documents: DataFrame, patterns: dict[str, str], is_valid: Column, context_size: int
) -> DataFrame:
    """Return each pattern's leftmost matches that satisfy `is_valid`.

    The result includes the `DOCUMENT_KEY` columns and `kind, start, end, value, context`. Spark
    returns the matches and the gaps between them, so offsets are a running sum of their lengths.
    """
    pattern_results = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("values"),
            F.split("text", pattern).alias("gaps"),
        )
        for kind, pattern in patterns.items()
    )
    offset_delta = F.length(F.col("gaps")[F.col("number")]) + F.length("value")
    # Inline in a separate step to avoid copying the `gaps` and `values` arrays into each match row.
    match_fields = F.struct(
        offset_delta.alias("step"), *_surrounding_text_columns(context_size)
    )
    matches = (
        documents.select(*DOCUMENT_KEY, F.inline(F.array(*pattern_results)))
        .select("*", F.posexplode("values").alias("number", "value"))
        .select(
            *DOCUMENT_KEY, "kind", "number", "value", F.inline(F.array(match_fields))
        )
        .withColumn("context", F.when(is_valid, _context_words(context_size)))
        .drop("before", "after")
    )
    return _with_offsets(matches, "kind").filter(F.isnotnull("context"))


def _surrounding_text_columns(context_size: int) -> list[Column]:
    """Build the text `before` and `after` a match, covering `context_size` words on each side.

    Every match contains at least one word, so spanning that many adjacent matches is enough.
    """

    def concat_segments(offsets: range) -> Column:
        parts = (
            F.get(name, F.col("number") + n)
            for n in offsets
            for name in ("gaps", "values")
        )
        return F.concat_ws("", F.lit(""), *parts)

    before = F.concat(concat_segments(range(-context_size, 0)), F.get("gaps", "number"))
    return [
        before.alias("before"),
        concat_segments(range(1, context_size + 2)).alias("after"),
    ]


def _context_words(context_size: int) -> Column:
    """Return the words in `value` plus up to `context_size` each from `before` and `after`."""
    words = F.regexp_extract_all(
        F.lower(F.concat("before", "value", "after")), F.lit(_WORD), 0
    )
    start = F.greatest(F.regexp_count("before", F.lit(_WORD)) - context_size, F.lit(0))
    end = F.regexp_count(F.concat("before", "value"), F.lit(_WORD)) + context_size
    return F.array_join(F.slice(words, start + 1, end - start), " ")


def _with_offsets(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add `start` and `end` offsets, given each value ends `step` characters after the previous."""
    running_window = Window.partitionBy(*DOCUMENT_KEY, *partition_cols).orderBy(
        "number"
    )
    with_end = (
        df.repartition(*DOCUMENT_KEY)
        .distinct()
        .withColumn("end", F.sum("step").over(running_window))
    )
    return with_end.withColumn("start", F.col("end") - F.length("value"))


def _drop_masked_terms(spans: DataFrame) -> DataFrame:
    is_term = F.col("kind").isin(GENERALISED, REMOVED)
    max_masked_end = F.max(F.when(~is_term, F.col("end"))).over(
        _preceding_spans_window("start", is_term)
    )
    with_masked_end = spans.withColumn(
        "masked_to", F.coalesce(max_masked_end, F.lit(0))
    )
    return with_masked_end.filter(~is_term | (F.col("end") > F.col("masked_to")))


def _preceding_spans_window(*order_cols: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(DOCUMENT_KEY)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum, which doubles every second digit from the right."""

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled_digit_sum = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled_digit_sum).otherwise(digit).cast("int")

    values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0
