"""PII detection and masking, using only row-level Spark expressions and no shuffle.

For each entity kind, a regex finds the leftmost non-overlapping matches and a validator, such as a
checksum, accepts or rejects each one. Context words then raise or lower its score. The patterns never
retry within a run of characters, so runtime stays roughly linear in the text length.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from shiftledger.llm.arrays import let, prefix_scan

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
# Words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
    "version",
    "commit",
    "checksum",
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_BLOCK_CHARS = 1024


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    Attributes:
        pattern: A Java regular expression that never matches an empty string.
        score: Base confidence of a valid match, before context adjustment.
        context: Lowercase context words that raise the score.
        confirms: Optional match validator. If omitted, all matches are valid.
        certain: Whether a valid match is reported regardless of its score.
        trigger: A cheap prefilter pattern present in every detection. Texts that match no recognizer's
            trigger are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirms: Callable[[Column], Column] | None = None
    certain: bool = False
    trigger: str = "[0-9@]"


def passes_luhn(number: Column) -> Column:
    """Check whether the digits of a string have a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = transform(
        regexp_extract_all(reverse(number), lit("[0-9]"), 0), weight_digit
    )
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN equals 1 modulo 97 after moving its first four characters to the end."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _has_digit_count(match: Column, min_digits: int, max_digits: int) -> Column:
    return length(regexp_replace(match, "[^0-9]+", "")).between(min_digits, max_digits)


def _is_card(match: Column) -> Column:
    return _has_digit_count(match, 16, 19) & passes_luhn(match)


def _is_phone(match: Column) -> Column:
    return _has_digit_count(match, 8, 15)


def _is_ipv4_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
        certain=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        ("ip", "host", "client"),
        _is_ipv4_address,
        True,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", 0.8, _CARD_CONTEXT_WORDS, _is_card, True
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, _PHONE_CONTEXT_WORDS, _is_phone, True
    ),
)
SCORED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        0.9,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        passes_mod_97,
    ),
    # Card numbers that the base recognizer misses: those next to other digits, and those of 13 to 15 digits.
    Recognizer(
        "pan",
        r"[0-9](?<!\w.)[0-9]{3}([ -]?)[0-9]{4}(?:\1[0-9]{4}){2}(?!\w)",
        0.6,
        _CARD_CONTEXT_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "pan",
        r"[3-6](?<!\w.)(?:[ -]?[0-9]){12,14}(?![ -]?[0-9]|\w)",
        0.3,
        _CARD_CONTEXT_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        ("ssn", "social"),
        _is_valid_ssn,
    ),
    Recognizer(
        "tel",
        r"[(0-9](?<![\w+].)[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?!\w)",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    # International numbers that the base recognizer misses because other digits follow them.
    Recognizer(
        "tel",
        r"\+(?<![\w+].)[0-9](?:[ ().-]{0,3}+[0-9]){7,14}(?!\.?[0-9])",
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])[\w-]{24,}+",
        0.3,
        ("token", "secret", "key", "password", "bearer"),
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + SCORED_RECOGNIZERS


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `spans`: the `(kind, start, end, score)` of each detection in `text`, ordered by start.

    Offsets are zero-based code point indices with exclusive ends. Spans from `certain` recognizers are
    always kept, even if they overlap. Other spans must reach `min_score` and not be nested in another span.
    Null or empty texts have no spans, long texts are not truncated, and rows are processed independently
    of their ids. An existing `spans` column is replaced, and empty input returns an empty DataFrame.
    """
    text = coalesce("text", lit(""))
    candidates = concat(
        *(_find_spans(text, recognizer, min_score) for recognizer in recognizers)
    )
    spans = _drop_nested_spans(
        candidates,
        [recognizer.kind for recognizer in recognizers if recognizer.certain],
    )
    has_trigger = text.rlike(
        "|".join(dict.fromkeys(recognizer.trigger for recognizer in recognizers))
    )
    return docs.withColumn(
        "spans", when(has_trigger, spans).otherwise(array().cast(_SPANS_TYPE))
    )


def mask_text(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as `[EMAIL]`. Overlapping spans share the first one's placeholder.

    Nulls and texts without spans are returned unchanged.
    """

    def build_masked_text(inputs: Column) -> Column:
        blocks = inputs["blocks"]
        max_ends = inputs["covered"]

        def mask_span(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[i],
                concat(
                    _substring_from_blocks(blocks, max_ends[i], span["start"]),
                    placeholder,
                ),
            )

        tail = _substring_from_blocks(blocks, element_at(max_ends, -1), length(text))
        return concat_ws("", transform(spans, mask_span), tail)

    inputs = struct(
        _split_into_blocks(text).alias("blocks"),
        _preceding_max_ends(spans).alias("covered"),
    )
    return when(size(spans) > 0, let(inputs, build_masked_text)).otherwise(text)


def _split_into_blocks(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from text blocks. Plain `substring` would rescan the text up to `start` on every call."""
    first_block = (start / _BLOCK_CHARS).cast("int")
    last_block = (end / _BLOCK_CHARS).cast("int")
    return concat_ws(
        "", F.slice(blocks, first_block + 1, last_block - first_block + 1)
    ).substr(start % _BLOCK_CHARS + 1, end - start)


def _preceding_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(concat(array(lit(0)), spans["end"]), greatest)


def _find_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Find one recognizer's spans. Spark does not expose all match offsets, so match and gap lengths are summed."""

    def score_matches(matches: Column, text_index: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            blocks = text_index["blocks"]
            end = text_index["ends"][i]
            start = end - length(match)
            left_context = _substring_from_blocks(
                blocks, greatest(start - CONTEXT_CHARS, lit(0)), start
            )
            score = _score_match(
                recognizer,
                concat_ws(
                    " ",
                    left_context,
                    _substring_from_blocks(blocks, end, end + CONTEXT_CHARS),
                ),
            )
            record = struct(lit(recognizer.kind), start, end, score)
            return (
                when(recognizer.confirms(match), record)
                if recognizer.confirms
                else record
            )

        threshold = 0.0 if recognizer.certain else min_score
        return F.filter(
            transform(matches, build_span).cast(_SPANS_TYPE),
            lambda span: span["score"] >= threshold,
        )

    def matches_to_spans(matches: Column) -> Column:
        strides = zip_with(
            split(text, recognizer.pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        text_index = struct(
            prefix_scan(strides, operator.add).alias("ends"),
            _split_into_blocks(text).alias("blocks"),
        )
        scored_spans = let(text_index, lambda index: score_matches(matches, index))
        return when(size(matches) > 0, scored_spans).otherwise(
            array().cast(_SPANS_TYPE)
        )

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})").cast(
                "int"
            )
            if words
            else lit(0)
        )

    score = recognizer.score + CONTEXT_WEIGHT * (
        contains_any(recognizer.context) - contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6)


def _drop_nested_spans(spans: Column, certain_kinds: Sequence[str]) -> Column:
    """Sort spans by start, longest first, and drop those nested in an earlier span, except for `certain_kinds`."""

    def sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["kind"].isin(certain_kinds),
            span.alias("span"),
        )

    def drop_nested(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, i: span["kind"].isin(certain_kinds)
            | (span["end"] > max_ends[i]),
        )

    sorted_spans = sort_array(transform(spans, sort_key))["span"]
    return let(
        sorted_spans,
        lambda ordered: let(
            _preceding_max_ends(ordered),
            lambda max_ends: drop_nested(ordered, max_ends),
        ),
    )
