"""Find and redact personal data by weak supervision, with built-in functions only.

Pattern, gazetteer and context labelers vote on candidate spans. Expectation-maximisation over the
votes of the whole corpus estimates how reliable each is, and the resulting soft labels train the
classifier that has the last word. Well-formed emails, IP addresses, card and phone numbers are
*base* spans, which always count. Texts are read twice and never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from wearmart.llm.corpus import refresh_char_count
from wearmart.llm.expressions import let, prefix_scan
from wearmart.llm.pii.kinds import KINDS
from wearmart.llm.pii.labelers import find_candidate_spans
from wearmart.llm.pii.model import SpanModel, fit_span_model

BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")
_CHARACTER_BYTES = 4


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add each document's ``spans``, by a model that is fitted to these documents unless given.

    Every row is kept, whatever its id. A null or empty text has no spans.
    """
    return docs.withColumn(
        "spans", find_pii_spans("text", model or fit_span_model(docs))
    )


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """The same rows, with each span of the text replaced by its kind, such as ``[EMAIL]``.

    A null text stays null. A column ``n_chars`` is brought up to date.
    """
    spans = find_pii_spans("text", model or fit_span_model(docs))
    redacted = docs.withColumn("text", redact(col("text"), spans))
    return refresh_char_count(redacted)


def find_pii_spans(
    text: Column | str, model: SpanModel, threshold: float = 0.5
) -> Column:
    """Structs of ``kind``, ``start``, ``end`` and ``base``, ordered by kind and then by start.

    Positions count code points, and the end is exclusive. Base spans of different kinds may
    overlap. A span that the model adds is left out if it lies inside another.
    """

    def outermost(spans: Column, reach: Column) -> Column:
        return F.filter(spans, lambda span, at: span.base | (span.end > reach[at]))

    def named(span: Column) -> Column:
        name = lit([kind.name for kind in KINDS])[span.evidence.kind]
        return struct(
            name.alias("kind"), *(span[n].alias(n) for n in ("start", "end", "base"))
        )

    accepted = F.filter(
        find_candidate_spans(text),
        lambda span: span.base | (model.probability(span.evidence) >= threshold),
    )
    by_start = _sort_spans(accepted, lambda span: (span.start, -span.end, ~span.base))
    kept = _with_running_max_end(by_start, outermost)
    return transform(
        _sort_spans(kept, lambda span: (span.evidence.kind, span.start)), named
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with its spans replaced. Spans that overlap share the placeholder of the first."""

    def rebuilt(ordered: Column, reach: Column) -> Column:
        def from_fixed_width(encoded: Column) -> Column:
            def up_to(span: Column, at: Column) -> Column:
                placeholder = concat(lit("["), upper(span.kind), lit("]"))
                piece = concat(
                    _slice_utf32(encoded, reach[at], span.start), placeholder
                )
                return when(span.start >= reach[at], piece)

            rest = _slice_utf32(encoded, element_at(reach, -1), length(text))
            return concat(array_join(transform(ordered, up_to), ""), rest)

        # In UTF-8, each of many cuts would have to count the characters from the start again.
        changed = let(encode(text, "UTF-32"), from_fixed_width)
        return when(size(ordered) > 0, changed).otherwise(text)

    return _with_running_max_end(
        _sort_spans(spans, lambda span: (span.start, -span.end)), rebuilt
    )


def _slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
    piece = substring(
        encoded, start * _CHARACTER_BYTES + 1, (end - start) * _CHARACTER_BYTES
    )
    # Decoding drops one leading mark, which must not be one that belongs to the text.
    return decode(concat(lit(_BYTE_ORDER_MARK), piece), "UTF-32")


def _sort_spans(spans: Column, key: Callable[[Column], tuple[Column, ...]]) -> Column:
    keyed = transform(
        spans, lambda span: struct(struct(*key(span)), span.alias("span"))
    )
    return sort_array(keyed).span


def _with_running_max_end(
    by_start: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Give the body the spans and, for each and for the end, how far the earlier ones reach."""

    def with_spans(spans: Column) -> Column:
        reach = prefix_scan(array_prepend(spans.end, 0), greatest)
        return let(reach, lambda known: body(spans, known))

    return let(by_start, with_spans)
