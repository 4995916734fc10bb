"""Column expressions that detect PII in text: email and IP addresses, card and phone numbers."""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from curbrate.llm.arrays import let, prefix_scan


class _IdentifierKind(NamedTuple):
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$")
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(value)).between(14, 19), passes_luhn).otherwise(
        False
    )


# A kind is only searched for in texts matching its `hint`. Lookbehinds and possessive quantifiers
# don't change the matches; they avoid quadratic time and stack overflows on long alphanumeric runs.
_KINDS = {
    "email": _IdentifierKind(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": _IdentifierKind(
        r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address
    ),
    "card": _IdentifierKind(
        r"[0-9][0-9\x20-]{13}", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number
    ),
    "phone": _IdentifierKind(
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
}
KINDS = tuple(_KINDS)
# Every identifier contains at least one of these characters.
_PREFILTER_PATTERN = "[@0-9]"


def find_matches(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the leftmost non-overlapping matches whose value satisfies `predicate`, in order.

    Each match has a `value`, and `start` and exclusive `end` offsets in code points. For rejected
    matches only the length is computed, which is much cheaper than computing offsets.
    """

    def filter_matches(segments: Column) -> Column:
        indices = transform(segments.found, lambda value, i: when(predicate(value), i))
        return let(
            F.filter(indices, isnotnull),
            lambda valid_indices: build_spans(segments, valid_indices),
        )

    def build_spans(segments: Column, indices: Column) -> Column:
        def add_lengths(acc: Column, i: Column) -> Column:
            return acc + length(segments.gaps[i]) + length(segments.found[i])

        def offset_delta(match_index: Column, i: Column) -> Column:
            index_range = sequence(
                coalesce(get(indices, i - 1) + 1, lit(0)), match_index
            )
            return aggregate(index_range, lit(0), add_lengths)

        return zip_with(
            prefix_scan(transform(indices, offset_delta), add),
            indices,
            lambda end, i: struct(
                segments.found[i].alias("value"),
                (end - length(segments.found[i])).alias("start"),
                end.alias("end"),
            ),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        struct(matches.alias("found"), split(text, pattern).alias("gaps")),
        filter_matches,
    )


def find_identifiers(text: Column) -> Column:
    """Return the valid `find_matches` results for all `KINDS`, each tagged with its `kind`.

    Null text returns an empty array. Matches of different kinds may overlap. A match that fails
    validation is not retried with a shorter span.
    """

    def find_by_kind(name: str, kind: _IdentifierKind) -> Column:
        valid_matches = find_matches(text, kind.pattern, kind.is_valid)
        tagged_matches = transform(
            valid_matches, lambda match: match.withField("kind", lit(name))
        )
        return when(text.rlike(kind.hint), tagged_matches).otherwise(array())

    identifiers = concat(*(find_by_kind(name, kind) for name, kind in _KINDS.items()))
    return when(text.rlike(_PREFILTER_PATTERN), identifiers).otherwise(array())
