"""Finding e-mail addresses, IP addresses, card numbers and phone numbers, with built-in functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.readings import any_of


@dataclass(frozen=True)
class IdentifierType:
    """A kind of identifier: the leftmost non-overlapping matches of ``pattern`` that are ``valid``.

    Only texts in which the cheaper ``hint`` occurs can hold one.
    """

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (1 + place % 2)
        return product - F.when(product > 9, 9).otherwise(0)

    from_last = F.split(F.reverse(_extract_digits(value)), "")
    luhn_sum = F.aggregate(
        F.transform(from_last, weighted), F.lit(0), lambda total, term: total + term
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_valid_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


# Possessive repeats and the guards on where a match may start leave the matches as they are. Without
# them, Java takes quadratic time on a long run of letters and overflows its stack on one of digits.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    IdentifierType(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ipv4
    ),
    IdentifierType(
        "card",
        r"[0-9][\x20-]?[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_valid_card_number,
    ),
    IdentifierType(
        "phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_valid_phone_number
    ),
)
PREFILTER_PATTERN = "[@0-9]"


def extract_matches(text: Column, pattern: str) -> Column:
    """Each match of a pattern as its ``value`` and the gap ``before`` it.

    The lengths of the values and of the gaps before them add up to the matches' positions. The list
    ends with an entry without a value.
    """
    zipped = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern)
    )
    return zipped.cast("array<struct<value: string, before: string>>")


def extract_candidates(text: Column) -> Column:
    """For each kind, its ``kind`` number and its ``matches`` in a text, valid or not."""
    return F.array(
        *(
            F.struct(
                F.lit(number).alias("kind"),
                F.when(
                    text.rlike(kind.hint), extract_matches(text, kind.pattern)
                ).alias("matches"),
            )
            for number, kind in enumerate(IDENTIFIER_TYPES)
        )
    )


def contains_identifier(text: Column) -> Column:
    """Whether a text holds a valid identifier of any kind."""
    return any_of(
        text.rlike(kind.hint)
        & F.exists(F.regexp_extract_all(text, F.lit(kind.pattern), 0), kind.valid)
        for kind in IDENTIFIER_TYPES
    )


def is_valid(kind: Column, value: Column) -> Column:
    """Whether a match passes the checks of its kind."""
    return F.coalesce(
        *(
            F.when(kind == number, own.valid(value))
            for number, own in enumerate(IDENTIFIER_TYPES)
        )
    )


def normalise_identifier(kind: Column, value: Column) -> Column:
    """An identifier in one spelling, so that its mentions can be counted together."""
    is_number = kind.isin(
        [
            number
            for number, own in enumerate(IDENTIFIER_TYPES)
            if own.name in ("card", "phone")
        ]
    )
    return F.concat_ws(
        ":", kind, F.when(is_number, _extract_digits(value)).otherwise(F.lower(value))
    )
