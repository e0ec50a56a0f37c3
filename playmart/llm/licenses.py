"""Detect license texts and notices in documents using the Dice coefficient over word bigrams.

The scan uses only Spark SQL expressions and never shuffles text. Two exact bounds reduce its cost.
First, sets of sizes a and b have a coefficient of at most 2 min(a, b) / (a + b), which prunes
candidate templates and limits passage length. Second, a passage with none of a template's anchor
words cannot share enough bigrams to match, so most documents need only one pass over their words.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.license_templates import common_templates
from playmart.llm.tasks import sanitize_text, temp_column_name

# Words that license notices often omit or use interchangeably.
_STOP_WORDS = ("", "a", "an", "the", "v", "version", "0")
_SYNONYMS = {
    "license": ("licence",),
    "licensed": ("licenced", "released", "distributed"),
    "work": (
        "project",
        "software",
        "program",
        "library",
        "package",
        "file",
        "code",
        "document",
    ),
    "http": ("https",),
    "2": ("v2",),
    "3": ("v3",),
}
_WORD_SEPARATOR = r"[^\p{L}\p{N}]++"
_CLAUSE_BREAK = r"[,;:|(–—]|[.!?]\s|\h-\h"
_COPYRIGHT_MARK = r"copyright\h*+(?:\(c\)|©|\d{4})"
# Matches the copyright mark, years and holder.
_COPYRIGHT_STATEMENT = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n]*+{_COPYRIGHT_MARK}[\d\h,©–-]*+.*?(?={_CLAUSE_BREAK}|$)"
)
_AFTER_LINE_OR_SENTENCE = r"(?<=\n|[.!?]\s)"
_TEMPLATES_TYPE = "array<struct<license: string, bigrams: array<string>>>"
_RUNS_TYPE = (
    "array<struct<first: int, last: int, bigrams: array<string>, has_gained: boolean>>"
)
_MATCHES_SCHEMA = (
    "array<struct<weight: double, brevity: int, first: int, last: int,"
    " license: string, dice: double>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    *,
    text: str = "text",
    min_dice: float = 0.85,
) -> DataFrame:
    """Match each document's passages against the (license, wording) ``templates``.

    A passage is any span of consecutive lines or sentences, from a single one to the whole text,
    that starts and ends with wording from a template. Normalization lowercases the text, removes
    punctuation, stop words and copyright statements (mark, years and holder), and maps synonyms to
    a canonical form. In a sentence containing a copyright mark, a passage may also start at any
    clause or at a template's first word.

    A passage matches the template with the most similar set of word bigrams, provided the Dice
    coefficient is at least ``min_dice``. Ties go to the larger template, then to the last license
    in alphabetical order. A span that lies mostly within a higher-ranked match with an equal or
    higher coefficient is dropped as a partial match.

    All rows and other columns are preserved. The following columns are added or replaced:
        licenses: sorted licenses matched by any passage; empty for null or empty text.
        license, dice, passage: the best match, ranked by coefficient times template size so that a
            full license outranks one of its lines, then by shortest passage. Null if none match.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    templates = common_templates() if templates is None else templates
    normalized = _normalize_templates(documents.sparkSession, templates)
    anchors = sorted(
        {
            word
            for row in normalized
            for word in _select_anchor_words(row["bigrams"], min_dice)
        }
    )
    first_words = sorted({row["bigrams"][0].split(" ")[0] for row in normalized})
    normalized = F.from_json(F.lit(json.dumps(normalized)), _TEMPLATES_TYPE)

    def has_anchor_word(passage: Column) -> Column:
        return F.exists(
            F.split(F.lower(passage), _WORD_SEPARATOR), lambda word: word.isin(anchors)
        )

    def scan_text(text_col: Column) -> Column:
        text_matches = _let(
            _pieces(text_col, first_words),
            lambda segments: _find_matches(segments, normalized, min_dice),
        )
        return F.when(has_anchor_word(text_col), text_matches).otherwise(F.array())

    matches = F.col(temp_name := temp_column_name(documents))
    best_match = F.array_max(matches)
    output_cols = {field: best_match[field] for field in ("license", "dice", "passage")}
    output_cols["licenses"] = F.array_sort(F.array_distinct(matches["license"]))
    # Explode a single-element array to block predicate pushdown, which would repeat the scan.
    scan_expr = F.explode(F.transform(F.array(sanitize_text(text)), scan_text))
    return (
        documents.withColumn(temp_name, scan_expr)
        .withColumns(output_cols)
        .drop(temp_name)
    )


def word_bigrams(passage: Column) -> Column:
    """Normalize the text and return its distinct word bigrams."""
    return _let(_words(passage), _distinct_bigrams)


def _words(passage: Column) -> Column:
    cleaned = F.regexp_replace(F.lower(passage), _COPYRIGHT_STATEMENT, "")
    words = F.filter(
        F.split(cleaned, _WORD_SEPARATOR), lambda word: ~word.isin(*_STOP_WORDS)
    )

    def canonicalize(word: Column) -> Column:
        replacements = (
            F.when(word.isin(*variants), form) for form, variants in _SYNONYMS.items()
        )
        return F.coalesce(*replacements, word)

    return F.transform(words, canonicalize)


def _distinct_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.transform(
        next_words, lambda word, index: F.concat_ws(" ", words[index], word)
    )
    return F.array_distinct(bigrams)


def _pieces(text_col: Column, first_words: list[str]) -> Column:
    """Split text into segments at every possible passage boundary, preserving all characters."""
    start_pattern = "|".join(
        form for word in first_words for form in (word, *_SYNONYMS.get(word, ()))
    )
    # A notice may follow the holder's name without any punctuation.
    clause_boundary = rf"(?iu)(?<={_CLAUSE_BREAK})(?!c\))|(?<![\p{{L}}\p{{N}}])(?=(?:{start_pattern})\b)"

    def split_clauses(segment: Column) -> Column:
        has_copyright = segment.rlike(f"(?i){_COPYRIGHT_MARK}|©")
        return F.when(has_copyright, F.split(segment, clause_boundary)).otherwise(
            F.array(segment)
        )

    return F.flatten(
        F.transform(F.split(text_col, _AFTER_LINE_OR_SENTENCE), split_clauses)
    )


def _find_matches(segments: Column, templates: Column, min_dice: float) -> Column:
    """Return the matches across all spans of segments, as structs that sort by match weight."""

    def match_steps(steps: Column) -> Column:
        candidates = _filter_candidate_templates(
            F.flatten(steps["added"]), templates, min_dice
        )
        return _let(
            candidates,
            lambda candidates: _find_matching_spans(steps, candidates, min_dice),
        )

    def build_result(match: Column) -> Column:
        span = F.slice(segments, match["first"] + 1, match["last"] - match["first"] + 1)
        passage = F.btrim(F.array_join(span, ""), F.lit(" \t\n\v\f\r"))
        return F.struct(
            match["weight"].alias("weight"),
            (-F.length(passage)).alias("brevity"),
            match["license"].alias("license"),
            match["dice"].alias("dice"),
            passage.alias("passage"),
        )

    return F.transform(
        _drop_partial_matches(_let(_steps(segments), match_steps)), build_result
    )


def _steps(segments: Column) -> Column:
    """Return the position and bigrams of each segment that contains words.

    ``own`` holds the segment's bigrams. ``added`` and ``opening`` also include the bigram that
    crosses the boundary with the previous and next segment, respectively.
    """

    def tokenize_segment(segment: Column, position: Column) -> Column:
        return F.struct(position.alias("place"), _words(segment).alias("words"))

    def build_steps(tokenized: Column) -> Column:
        def get_boundary_bigram(index: Column) -> Column:
            before, after = (
                F.get(tokenized, position)["words"] for position in (index - 1, index)
            )
            return F.concat_ws(" ", F.element_at(before, -1), after[0])

        def build_step(segment: Column, index: Column) -> Column:
            return _let(
                _distinct_bigrams(segment["words"]),
                lambda bigrams: F.struct(
                    segment["place"].alias("place"),
                    bigrams.alias("own"),
                    F.concat(bigrams, F.array(get_boundary_bigram(index))).alias(
                        "added"
                    ),
                    F.concat(bigrams, F.array(get_boundary_bigram(index + 1))).alias(
                        "opening"
                    ),
                ),
            )

        return F.transform(tokenized, build_step)

    tokenized = F.filter(
        F.transform(segments, tokenize_segment),
        lambda segment: F.size(segment["words"]) > 0,
    )
    return _let(tokenized, build_steps)


def _filter_candidate_templates(
    bigrams: Column, templates: Column, min_dice: float
) -> Column:
    """Return the templates that overlap enough with ``bigrams`` for a match to be possible."""

    def filter_by_overlap(overlap: Column) -> Column:
        def could_match(template: Column) -> Column:
            num_shared = F.size(F.array_intersect(template["bigrams"], overlap))
            return (
                2 * num_shared / (num_shared + F.size(template["bigrams"])) >= min_dice
            )

        return F.filter(
            templates, lambda template: (F.size(overlap) > 0) & could_match(template)
        )

    return _let(
        F.array_intersect(bigrams, _all_template_bigrams(templates)), filter_by_overlap
    )


def _all_template_bigrams(templates: Column) -> Column:
    return F.array_distinct(F.flatten(templates["bigrams"]))


def _find_matching_spans(steps: Column, templates: Column, min_dice: float) -> Column:
    """Scan the segments once, extending each span until it is too large to match any template."""
    max_size = F.array_max(
        F.transform(templates, lambda template: F.size(template["bigrams"]))
    )

    def should_keep(spans: Column, span: Column, index: Column) -> Column:
        # Each span contains the next, so equal sizes mean equal bigram sets. Keep the shorter span.
        size = F.size(span["bigrams"])
        is_duplicate = size.eqNullSafe(F.size(F.get(spans, index + 1)["bigrams"]))
        return ~is_duplicate & (2 * max_size / (max_size + size) >= min_dice)

    def update_spans(spans: Column, step: Column, template_bigrams: Column) -> Column:
        def build_span(first: Column, bigrams: Column, new_bigrams: Column) -> Column:
            return F.struct(
                first.alias("first"),
                step["place"].alias("last"),
                bigrams.alias("bigrams"),
                F.arrays_overlap(new_bigrams, template_bigrams).alias("has_gained"),
            )

        def extend_span(span: Column) -> Column:
            new_bigrams = F.array_except(step["added"], span["bigrams"])
            return build_span(
                span["first"], F.concat(span["bigrams"], new_bigrams), new_bigrams
            )

        singleton = F.array(build_span(step["place"], step["own"], step["own"]))
        new_spans = F.when(
            F.arrays_overlap(step["opening"], template_bigrams), singleton
        ).otherwise(F.array())
        return _let(
            F.concat(F.transform(spans, extend_span), new_spans),
            lambda spans: F.filter(
                spans, lambda span, index: should_keep(spans, span, index)
            ),
        )

    def accumulate_matches(state: Column) -> Column:
        candidates = F.filter(state["runs"], lambda span: span["has_gained"])
        matches = F.transform(
            candidates, lambda span: _best_template_match(span, templates, min_dice)
        )
        return F.concat(
            state["found"], F.filter(matches, lambda match: match["dice"] >= min_dice)
        )

    def scan(template_bigrams: Column) -> Column:
        def update_state(state: Column, step: Column) -> Column:
            spans = update_spans(state["runs"], step, template_bigrams)
            return F.struct(
                spans.alias("runs"), accumulate_matches(state).alias("found")
            )

        empty = F.array()
        initial_state = F.struct(
            empty.cast(_RUNS_TYPE).alias("runs"),
            empty.cast(_MATCHES_SCHEMA).alias("found"),
        )
        return F.aggregate(steps, initial_state, update_state, accumulate_matches)

    matches = _let(_all_template_bigrams(templates), scan)
    return F.when(F.size(templates) > 0, matches).otherwise(F.array())


def _best_template_match(span: Column, templates: Column, min_dice: float) -> Column:
    """Return the span and its most similar template, as a struct that sorts by match weight."""
    span_bigrams = span["bigrams"]

    def compute_dice(num_shared: Column, template: Column) -> Column:
        return 2 * num_shared / (F.size(span_bigrams) + F.size(template["bigrams"]))

    def could_match(template: Column) -> Column:
        max_shared = F.least(F.size(span_bigrams), F.size(template["bigrams"]))
        return compute_dice(max_shared, template) >= min_dice

    def score_template(template: Column) -> Column:
        num_shared = F.size(F.array_intersect(span_bigrams, template["bigrams"]))
        dice = compute_dice(num_shared, template)
        size = F.size(template["bigrams"])
        return F.struct(
            dice.alias("dice"), size.alias("size"), template["license"].alias("id")
        )

    def build_match(best: Column) -> Column:
        return F.struct(
            (best["dice"] * best["size"]).alias("weight"),
            (span["first"] - span["last"]).alias("brevity"),
            span["first"].alias("first"),
            span["last"].alias("last"),
            best["id"].alias("license"),
            best["dice"].alias("dice"),
        )

    return _let(
        F.array_max(F.transform(F.filter(templates, could_match), score_template)),
        build_match,
    )


def _drop_partial_matches(matches: Column) -> Column:
    """Drop matches that are fragments of a higher-ranked match.

    Part of a license's text may match another license, such as its next version, equally well.
    """

    def append_unless_fragment(acc: Column, match: Column) -> Column:
        midpoint = (match["first"] + match["last"]) / 2

        def covers_match(other: Column) -> Column:
            return midpoint.between(other["first"], other["last"]) & (
                other["dice"] >= match["dice"]
            )

        is_fragment = (match["first"] < match["last"]) & F.exists(acc, covers_match)
        return F.when(is_fragment, acc).otherwise(F.concat(acc, F.array(match)))

    return F.aggregate(
        F.sort_array(matches, asc=False),
        F.array().cast(_MATCHES_SCHEMA),
        append_unless_fragment,
    )


def _normalize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's bigrams with the same Spark expression used for passages."""
    schema = pa.schema({"license": pa.string(), "wording": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in templates], schema
    )
    bigrams = word_bigrams(F.col("wording")).alias("bigrams")
    templates_df = spark.createDataFrame(table).select("license", bigrams)
    return [row.asDict() for row in templates_df.collect() if row.bigrams]


def _select_anchor_words(bigrams: list[str], min_dice: float) -> list[str]:
    """Select long template words and their synonyms so that every match contains at least one."""
    remaining, anchors = [bigram.split(" ") for bigram in bigrams], []
    while 2 * len(remaining) / (len(remaining) + len(bigrams)) >= min_dice:
        anchor = max(
            (word for pair in remaining for word in pair),
            key=lambda word: (len(word), word),
        )
        anchors += [anchor, *_SYNONYMS.get(anchor, ())]
        remaining = [pair for pair in remaining if anchor not in pair]
    return anchors


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
