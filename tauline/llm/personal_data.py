"""Finding personal data with built-in functions only.

A regular expression proposes spans, a validator (Luhn, mod-97, ranges, digit counts) confirms
them, and the words around a span raise or lower its score. All of it is one projection: there is
no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tauline.llm.corpus import text_or_empty
from tauline.llm.expressions import let, prefix_sums

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
# Words that mark a number as something other than personal data.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
)


def _extract_digits(candidate: Column) -> Column:
    return regexp_replace(candidate, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def term(place: Column) -> Column:
        weighted = digits.substr(-place, lit(1)).cast("int") * (2 - place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    places = sequence(lit(1), length(digits))
    return aggregate(places, lit(0), lambda total, place: total + term(place)) % 10 == 0


def is_card_number(candidate: Column) -> Column:
    """Whether it has 14 to 19 digits that pass the Luhn check."""
    return let(
        _extract_digits(candidate),
        lambda digits: length(digits).between(14, 19) & _passes_luhn(digits),
    )


def is_iban(candidate: Column) -> Column:
    """Whether it has 15 to 34 characters that, with the first four moved to the end, leave 1 modulo 97."""

    def fold(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(candidate, lit(5)), left(candidate, lit(4)))
    characters = regexp_extract_all(rotated, lit("[A-Z0-9]"), 0)
    return let(
        characters,
        lambda each: size(each).between(15, 34) & (aggregate(each, lit(0), fold) == 1),
    )


def is_ip_address(candidate: Column) -> Column:
    """Whether every dotted part is at most 255."""
    return forall(
        split(candidate, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(candidate: Column) -> Column:
    """Whether it has 10 to 15 digits."""
    return length(_extract_digits(candidate)).between(10, 15)


def is_social_security_number(candidate: Column) -> Column:
    """Whether its area, group and serial are ones that can be issued."""
    return ~candidate.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """One way to spot one kind of personal data.

    ``pattern`` proposes leftmost non-overlapping matches, and those that ``confirms`` rejects are
    dropped without a retry. The rest start at ``score``, which any of ``cues`` nearby raises.
    Spans of a ``base`` recognizer are reported whatever their score. ``trigger`` is a cheap pattern
    that every match contains; texts without it are not searched.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    cues: tuple[str, ...]
    base: bool = False
    trigger: str = "[0-9]"


# Possessive quantifiers and look-behinds do not change what these match. They keep the time linear,
# and the stack flat, on very long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_DIGIT_RUN_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_INTERNATIONAL_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
_EMBEDDED_CARD_PATTERN = r"\b(?:[0-9]{15,16}|[0-9]{4}(?:[\x20-][0-9]{4}){3})\b"
_NATIONAL_PHONE_PATTERN = r"(?<![0-9+])(?<![0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b"
_IBAN_PATTERN = r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)\b"
_SSN_PATTERN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

_EMAIL_CONTEXT_WORDS = ("email", "mail", "contact", "courriel", "correo")
_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "cvv",
    "expires",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        _EMAIL_PATTERN,
        isnotnull,
        0.7,
        _EMAIL_CONTEXT_WORDS,
        base=True,
        trigger="@",
    ),
    Recognizer(
        "ip",
        _IP_PATTERN,
        is_ip_address,
        0.5,
        ("ip", "host", "server", "client", "login"),
        base=True,
    ),
    Recognizer(
        "card", _DIGIT_RUN_PATTERN, is_card_number, 0.7, _CARD_CONTEXT_WORDS, base=True
    ),
    Recognizer(
        "phone",
        _INTERNATIONAL_PHONE_PATTERN,
        is_phone_number,
        0.6,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "card", _EMBEDDED_CARD_PATTERN, is_card_number, 0.6, _CARD_CONTEXT_WORDS
    ),
    Recognizer(
        "phone", _NATIONAL_PHONE_PATTERN, is_phone_number, 0.4, _PHONE_CONTEXT_WORDS
    ),
    Recognizer(
        "iban",
        _IBAN_PATTERN,
        is_iban,
        0.9,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        _SSN_PATTERN,
        is_social_security_number,
        0.4,
        ("ssn", "social security", "taxpayer"),
    ),
)


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(CONTEXT_CHARS)), left(after, lit(CONTEXT_CHARS))
    )

    def mentions(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")

    score = recognizer.score + CONTEXT_WEIGHT * (
        mentions(recognizer.cues) - mentions(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(least(greatest(score, lit(0.0)), lit(1.0)), 6)


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """A recognizer's spans, or null. Offsets are running totals over the matches and the gaps between them."""

    def spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def span(match: Column, place: Column) -> Column:
            fields = {
                "start": ends[place] - length(match),
                "rank": lit(rank),
                "end": ends[place],
                "added": lit(not recognizer.base),
                "kind": lit(recognizer.kind),
                "score": _score_match(recognizer, gaps[place], gaps[place + 1]),
            }
            return when(
                recognizer.confirms(match),
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        return transform(matches, span)

    def locate(matches: Column, gaps: Column) -> Column:
        steps = transform(
            matches, lambda match, place: length(gaps[place]) + length(match)
        )
        return let(prefix_sums(steps), lambda ends: spans(matches, gaps, ends))

    def if_any(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(split(text, recognizer.pattern), lambda gaps: locate(matches, gaps)),
        )

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), if_any)


def _deduplicate_spans(ordered: Column) -> Column:
    def extent(span: Column) -> Column:
        return array(span["start"], span["rank"], span["end"])

    return F.filter(
        ordered,
        lambda span, place: (place == 0)
        | (extent(span) != extent(get(ordered, place - 1))),
    )


def detect_pii_spans(
    text: Column,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """An array of ``(kind, start, end, score, base)``, by start and then by kind in the order of ``recognizers``.

    Offsets count code points from 0, and ``end`` is exclusive. Spans of different recognizers may
    overlap; one that two of them find is listed once, as a base span if either says so.
    """
    kinds = [recognizer.kind for recognizer in recognizers]
    triggers = sorted({recognizer.trigger for recognizer in recognizers})

    def search(triggered: Column, each: Recognizer) -> Column:
        return when(
            triggered[triggers.index(each.trigger)],
            _find_validated_spans(text, each, kinds.index(each.kind)),
        )

    proposed = let(
        array(*map(text.rlike, triggers)),
        lambda hit: array(*(search(hit, r) for r in recognizers)),
    )
    found = F.filter(
        flatten(array_compact(proposed)),
        lambda span: ~span["added"] | (span["score"] >= min_score),
    )

    def described(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("kind", "start", "end", "score"))
        return struct(*fields, (~span["added"]).alias("base"))

    return transform(let(sort_array(found), _deduplicate_spans), described)


def detect_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """``doc_id`` and the ``spans`` of :func:`personal_data_spans`, for every row.

    Null and empty texts have no spans, and long ones take linear time. Repeated rows and null ids
    are answered like any other, other columns are ignored, and no rows give no rows.
    """
    return docs.select(
        "doc_id",
        detect_pii_spans(text_or_empty(), min_score, recognizers).alias("spans"),
    )
