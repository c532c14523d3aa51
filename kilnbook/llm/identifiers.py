"""Detect direct identifiers (PII) in text with regexes and validation rules, using built-in Spark expressions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilnbook.llm.frames import bind_once
from kilnbook.llm.spans import find_match_spans

IPV4_OCTET_PATTERN = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"


@dataclass(frozen=True)
class IdentifierType:
    """A PII detection rule. Matches that fail ``valid`` are dropped, and texts not containing ``hint`` are skipped."""

    name: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    hint: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"\A{IPV4_OCTET_PATTERN}(?:\.{IPV4_OCTET_PATTERN}){{3}}\z")


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    def is_valid_number(digits: Column) -> Column:
        terms = F.transform(
            F.split(F.reverse(digits), "").cast("array<int>"), luhn_term
        )
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind_once(_extract_digits(value), is_valid_number)


# The possessive quantifiers and lookbehinds don't affect matches. They avoid quadratic time and stack overflows.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    IdentifierType("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    IdentifierType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    IdentifierType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, hint="+"),
)


def find_mentions(
    text: Column, id_types: Sequence[IdentifierType] = IDENTIFIER_TYPES
) -> Column:
    """Return the identifier spans in ``text`` as (``start``, ``rank``, ``end``, ``kind``, ``value``) structs.

    Spans are sorted by start position, then by the order of ``id_types``. Each type is matched independently, so spans
    of different types may overlap.
    """

    def find_spans(rank: int, id_type: IdentifierType) -> Column:
        def to_mention(span: Column) -> Column:
            start, end, value = (
                span[name].alias(name) for name in ("start", "end", "value")
            )
            return F.struct(
                start,
                F.lit(rank).alias("rank"),
                end,
                F.lit(id_type.name).alias("kind"),
                value,
            )

        spans = find_match_spans(text, id_type.pattern)
        valid_spans = (
            F.filter(spans, lambda span: id_type.valid(span["value"]))
            if id_type.valid
            else spans
        )
        return F.when(
            text.contains(id_type.hint), F.transform(valid_spans, to_mention)
        ).otherwise(F.array())

    return F.sort_array(
        F.concat(*(find_spans(rank, id_type) for rank, id_type in enumerate(id_types)))
    )
