"""Column expressions that detect e-mail addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    exists,
    forall,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from liftledger.llm.expressions import let, exclusive_prefix_sums


@dataclass(frozen=True)
class Identifier:
    """A type of PII, defined by a Java regex ``pattern`` and a ``valid`` check on its matches."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = isnotnull
    # Substring that every match contains, so texts without it can skip the regex search.
    needs: str = ""
    # Prefilter regex that matches within every valid match. Several identifiers may share one.
    trace: str = ""

    def occurs(self, text: Column) -> Column:
        """Check whether a text contains a valid match."""
        return text.contains(self.needs) & exists(
            self._matches(text), lambda m: self.valid(m)
        )

    def spans(self, text: Column) -> Column:
        """Return the ``start``, ``end`` and ``value`` of each valid match.

        Invalid matches are dropped without being searched again.
        """

        def build_spans(matches: Column) -> Column:
            # The text alternates between gaps and matches, and starts and ends with a gap.
            lengths = zip_with(
                split(text, self.pattern),
                matches,
                lambda gap, match: length(gap) + coalesce(length(match), lit(0)),
            )
            ends = F.slice(exclusive_prefix_sums(lengths), 2, size(matches))
            spans = zip_with(
                matches,
                ends,
                lambda match, end: struct(
                    (end - length(match)).alias("start"),
                    end.alias("end"),
                    match.alias("value"),
                ),
            )
            return when(
                size(matches) > 0, F.filter(spans, lambda span: self.valid(span.value))
            )

        valid_spans = when(
            text.contains(self.needs), let(self._matches(text), build_spans)
        )
        return coalesce(valid_spans, array())

    def _matches(self, text: Column) -> Column:
        return regexp_extract_all(text, lit(self.pattern), 0)


def contains_identifier(identifiers: Sequence[Identifier], text: Column) -> Column:
    """Check a text for a valid match of any identifier, running each ``trace`` prefilter once."""

    def matches_group(prefilter: str) -> Column:
        has_match = reduce(
            or_,
            (ident.occurs(text) for ident in identifiers if ident.trace == prefilter),
        )
        return text.rlike(prefilter) & has_match if prefilter else has_match

    return reduce(
        or_, map(matches_group, dict.fromkeys(ident.trace for ident in identifiers))
    )


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    octet = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return forall(split(match, r"\."), lambda part: part.rlike(octet))


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (index_from_right % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    values = transform(split(reverse(_digits(match)), ""), luhn_value)
    checksum = aggregate(values, lit(0), lambda acc, x: acc + x)
    return length(_digits(match)).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return length(_digits(match)).between(10, 15)


# A digit followed by six digits or separators, the length of the shortest IP address.
_NUMBER_PREFILTER = r"[0-9][\x20().0-9-]{6}"

# Possessive quantifiers prevent Java stack overflows on long matches. The lookbehinds anchor a
# match to the start of a run of its leading characters, avoiding quadratic time on long words.
IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    Identifier(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip_address,
        ".",
        _NUMBER_PREFILTER,
    ),
    Identifier(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, trace=_NUMBER_PREFILTER
    ),
    Identifier(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone_number,
        needs="+",
        trace=_NUMBER_PREFILTER,
    ),
)
