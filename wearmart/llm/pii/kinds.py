"""PII kind definitions: candidate patterns and the evidence the labelers check.

Patterns use Java regex syntax. Possessive quantifiers and leading guards do not change the matches.
They keep matching time linear and stack depth constant on very long runs of digits or letters.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    when,
)

from wearmart.llm.pii import gazetteers as known

Test = Callable[[Column], Column]


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Matches of ``base`` that pass ``check`` are always PII, regardless of the model. Other ``base``
    matches and matches of ``further`` are candidates if they match ``plausible``. The remaining
    fields supply evidence: the expected format (``form``), positive and negative gazetteer patterns
    (``listed`` and ``harmless``), and preceding context words (``cues``).
    """

    name: str
    cues: str
    base: str | None = None
    further: str | None = None
    plausible: str | None = None
    check: Test | None = None
    form: str | None = None
    listed: str | None = None
    harmless: str | None = None


def regex_alternation(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words literally."""
    return f"(?:{'|'.join(map(re.escape, words))})"


def _extract_digits(span: Column) -> Column:
    return regexp_extract_all(span, lit("[0-9]"), 0).cast("array<int>")


def _has_valid_octets(span: Column) -> Column:
    octets_in_range = forall(
        split(span, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return span.contains(":") | coalesce(octets_in_range, lit(False))


def _is_card_number(span: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return when((i % 2 == 0) | (digit == 9), digit).otherwise(digit * 2 % 9)

    terms = transform(reverse(_extract_digits(span)), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return size(_extract_digits(span)).between(16, 19) & (checksum % 10 == 0)


def _has_phone_length(span: Column) -> Column:
    return size(_extract_digits(span)).between(8, 15)


def _is_iban(span: Column) -> Column:
    def mod97_step(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(span, "^(....)(.*)", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), mod97_step) == 1
    )


_MAILBOX_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_NAME_PATTERN = r"[A-Z]\p{Ll}++"

KINDS = (
    PiiKind(
        "email",
        cues="email mail contact write courriel correo",
        base=rf"(?:\G|(?<!{_MAILBOX_CHAR_PATTERN})){_MAILBOX_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        further=rf"(?<!{_MAILBOX_CHAR_PATTERN}){_MAILBOX_CHAR_PATTERN}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        form=r"^.{1,64}(?:@|at).*[^A-Za-z][A-Za-z]{2,24}$",
        listed=rf"(?i)\b{regex_alternation(known.TOP_LEVEL_DOMAINS)}$",
        harmless=rf"(?i)^{regex_alternation(known.ROLE_MAILBOXES)}\b|\.{regex_alternation(known.FILE_EXTENSIONS)}$",
    ),
    PiiKind(
        "ip",
        cues="ip address host client login",
        base=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        further=r"(?<![\w:])(?=\w{0,3}[0-9])(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}(?![\w:])",
        check=_has_valid_octets,
        form=r"^(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$|^\w{4}:",
        harmless=rf"^{regex_alternation(known.LOCAL_ADDRESSES)}",
    ),
    PiiKind(
        "card",
        cues="card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
        base=r"[0-9](?:[\x20-]?[0-9])++",
        plausible=r"^[0-9](?:[\x20-]?[0-9]){12,18}$",
        check=_is_card_number,
        form=r"^\d{4}([ -])\d{4}\1\d{4}\1\d{4}$|^3[47]\d{2}([ -])\d{6}\2\d{5}$",
        listed=rf"^{regex_alternation(known.CARD_PREFIXES)}",
        harmless=r"^([0-9])(?:[ -]?\1)++$",
    ),
    PiiKind(
        "phone",
        cues="phone tel telephone call mobile cell fax telefon téléphone teléfono",
        base=r"\+[0-9][\x20().0-9-]+[0-9]",
        further=r"(?<![0-9-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?!-?[0-9])",
        check=_has_phone_length,
        form=r"^\+?(?:[ .-]?(?:\([0-9]{1,4}\)|[0-9]++)){1,6}$",
        listed=rf"^\+{regex_alternation(known.CALLING_CODES)}[ (.-]",
        harmless=r"^(?:\+1[ .-]?)?\(?8(?:00|33|44|55|66|77|88)\b|^.{0,8}$",
    ),
    PiiKind(
        "ssn",
        cues="ssn security",
        further=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        form=r"^(?!000|666|9)...-(?!00)..-(?!0000)",
    ),
    PiiKind(
        "iban",
        cues="iban account konto compte cuenta",
        further=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        check=_is_iban,
        listed=rf"^{regex_alternation(known.IBAN_COUNTRIES)}",
    ),
    PiiKind(
        "secret",
        cues="token secret password passwd key apikey bearer credential credentials",
        further=r"(?<![\w-])[\w-]{20,}+",
        plausible=rf"^(?=.*[0-9])(?=.*[A-Za-z])|^{regex_alternation(known.KEY_PREFIXES)}",
        listed=rf"^{regex_alternation(known.KEY_PREFIXES)}",
        harmless=r"(?i)example|xxxx|^\w{8}(?:-\w{4}){3}-\w{12}$",
    ),
    PiiKind(
        "person",
        cues=" ".join([*known.TITLES, "name", "dear", "signed", "patient"]),
        further=(
            rf"\b(?=[A-Z])(?:{regex_alternation(known.GIVEN_NAMES)} {_NAME_PATTERN}"
            rf"|(?<=\b{regex_alternation(known.TITLES)}\.? ){_NAME_PATTERN}(?: {_NAME_PATTERN})?)"
        ),
        listed=rf"^{regex_alternation(known.GIVEN_NAMES)} ",
        harmless=rf" {regex_alternation(known.NON_PERSON_WORDS + known.STREET_TYPES)}$|^(\S++) \1$",
    ),
    PiiKind(
        "address",
        cues="address live lives living home resides",
        further=rf"\b[0-9]{{1,5}} (?:{_NAME_PATTERN} ){{1,3}}{regex_alternation(known.STREET_TYPES)}\b",
        listed=rf" {regex_alternation(known.STREET_TYPES)}$",
    ),
)

# Candidates never cross lines, and any line containing one matches this pattern: a digit, an email
# marker, a key prefix, or a capitalised word or title followed by a capital letter.
PREFILTER_PATTERN = (
    rf"[0-9@(\[_A-Z-](?:(?<![A-Z-])|(?<=-)[\w-]{{14}}|(?<=A)(?:KIA|SIA|Iza)|\p{{Ll}}++"
    rf"(?: [A-Z]|\. [A-Z](?<={regex_alternation(known.TITLES)}...)))"
)
