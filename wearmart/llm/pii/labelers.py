"""Extract candidate PII spans and compute labeler votes using per-row expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    concat,
    flatten,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wearmart.llm.corpus import null_to_empty
from wearmart.llm.expressions import let, prefix_scan
from wearmart.llm.pii.gazetteers import NON_PII_CUES
from wearmart.llm.pii.kinds import KINDS, PREFILTER_PATTERN, PiiKind, regex_alternation

# Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain). The first two use patterns and
# checksums, the third uses gazetteers, and the last two use the span's context.
LABELERS = ("form", "check", "gazetteer", "cue", "boundary")

# Number of buckets for each of the span length and digit ratio features.
SHAPE_CLASSES = 5

_CONTEXT_CHARACTERS = 32
_LENGTH_STEP = 10


def find_candidate_spans(text: Column | str) -> Column:
    """Return base spans and spans with at least one positive vote, as an array of structs.

    Each struct has ``start`` and ``end`` offsets in code points, ``base``, and ``evidence``: the
    ``kind`` index, the ``votes``, and the bucketed ``length`` and ``digits`` features.
    """

    def scan_lines(lines: Column) -> Column:
        def with_line_ends(line_ends: Column) -> Column:
            candidate_lines = F.filter(
                zip_with(
                    lines, line_ends, lambda line, end: _struct(text=line, end=end)
                ),
                lambda line: line.text.rlike(PREFILTER_PATTERN),
            )
            return transform(
                candidate_lines, lambda line: _find_line_candidates(line.text, line.end)
            )

        return let(
            _running_sum(transform(lines, lambda line: F.length(line) + 1)),
            with_line_ends,
        )

    candidates = flatten(let(split(null_to_empty(text), "\n"), scan_lines))
    return F.filter(
        candidates, lambda span: span.base | array_contains(span.evidence.votes, 1)
    )


def _find_line_candidates(line: Column, line_end: Column) -> Column:
    def match_all_kinds(offset: Column) -> Column:
        matches_per_pattern = [
            _find_matches(
                line,
                offset,
                pattern,
                _make_candidate_builder(kind, pattern == kind.base),
            )
            for kind in KINDS
            for pattern in filter(None, (kind.base, kind.further))
        ]
        return concat(*matches_per_pattern)

    return let(line_end - F.length(line) - 1, match_all_kinds)


def _find_matches(
    line: Column, offset: Column, pattern: str, build_candidate: Callable[..., Column]
) -> Column:
    """Build a candidate per match. Spark omits match offsets, so derive them from cumulative lengths."""

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def build_candidate_at(end: Column, i: Column) -> Column:
            return build_candidate(matches[i], offset + end, gaps[i], gaps[i + 1])

        segment_lengths = transform(
            matches, lambda span, i: F.length(gaps[i]) + F.length(span)
        )
        return transform(_running_sum(segment_lengths), build_candidate_at)

    def with_matches(matches: Column) -> Column:
        gaps_expr = when(size(matches) > 0, split(line, pattern))
        return let(gaps_expr, lambda gaps: build_candidates(matches, gaps))

    return let(regexp_extract_all(line, lit(pattern), 0), with_matches)


def _make_candidate_builder(
    kind: PiiKind, is_base_pattern: bool
) -> Callable[..., Column]:
    def build_candidate(
        span: Column, end: Column, text_before: Column, text_after: Column
    ) -> Column:
        is_valid = kind.check(span) if kind.check else None
        length = F.length(span)
        digit_ratio = regexp_count(span, lit("[0-9]")) / length
        evidence = _struct(
            kind=lit(KINDS.index(kind)),
            votes=_labeler_votes(
                kind,
                span,
                is_valid,
                right(text_before, lit(_CONTEXT_CHARACTERS)),
                text_after,
            ),
            length=least((length / _LENGTH_STEP).cast("int"), lit(SHAPE_CLASSES - 1)),
            digits=(digit_ratio * (SHAPE_CLASSES - 1)).cast("int"),
        )
        is_base = is_valid if is_base_pattern and kind.check else lit(is_base_pattern)
        candidate = _struct(
            start=end - length, end=end, base=is_base, evidence=evidence
        )
        return (
            when(span.rlike(kind.plausible), candidate) if kind.plausible else candidate
        )

    return build_candidate


def _labeler_votes(
    kind: PiiKind,
    span: Column,
    is_valid: Column | None,
    text_before: Column,
    text_after: Column,
) -> Column:
    def matches(pattern: str | None) -> Column | None:
        return span.rlike(pattern) if pattern else None

    def is_preceded_by(words: list[str]) -> Column:
        return text_before.rlike(
            rf"(?iu)(?<!\p{{L}}){regex_alternation(words)}(?:\W++\p{{L}}++){{0,2}}\W*$"
        )

    is_embedded = text_before.rlike(r"[\p{L}\p{N}]$|[0-9][.,]$") | text_after.rlike(
        r"^(?:[\p{L}\p{N}]|[.,][0-9])"
    )
    return array(
        _binary_vote(matches(kind.form)),
        _binary_vote(is_valid),
        _vote(matches(kind.listed), against=matches(kind.harmless)),
        _vote(is_preceded_by(kind.cues.split()), against=is_preceded_by(NON_PII_CUES)),
        _vote(None, against=is_embedded),
    )


def _binary_vote(condition: Column | None) -> Column:
    return lit(0) if condition is None else when(condition, 1).otherwise(-1)


def _vote(in_favour: Column | None, against: Column | None) -> Column:
    default_vote = lit(0) if in_favour is None else in_favour.cast("int")
    return (
        default_vote if against is None else when(against, -1).otherwise(default_vote)
    )


def _running_sum(values: Column) -> Column:
    return prefix_scan(values, lambda acc, x: acc + x)


def _struct(**fields: Column) -> Column:
    return struct(*(column.alias(name) for name, column in fields.items()))
