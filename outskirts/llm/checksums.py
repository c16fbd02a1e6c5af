"""Spark expressions that validate pattern-matched identifiers using checksums and format rules."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    left,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    substr,
    transform,
    when,
)

from outskirts.llm.expressions import find_all_matches, let

# Country codes by IBAN length (ISO 13616).
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
}
_IBAN_COUNTRY_PATTERNS = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)
IBAN_PATTERN = (
    f"(?=[A-Z]{{2}}[0-9])(?<![0-9A-Za-z])(?:{_IBAN_COUNTRY_PATTERNS})(?![0-9A-Za-z])"
)

_OCTET_PATTERN = "(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?)"


def _digit_count(candidate: Column) -> Column:
    return F.length(regexp_replace(candidate, "[^0-9]+", ""))


def _weighted_digit_sum(
    candidate: Column, weight_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum `weight_fn(digit, index)` over all digits, where index 0 is the rightmost digit."""
    digits = reverse(find_all_matches(candidate, "[0-9]")).cast("array<int>")
    return aggregate(transform(digits, weight_fn), lit(0), lambda acc, x: acc + x)


def is_card_number(candidate: Column) -> Column:
    """Check that the candidate has 14 to 19 digits and passes the Luhn check."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return when(
        _digit_count(candidate).between(14, 19),
        _weighted_digit_sum(candidate, luhn_value) % 10 == 0,
    ).otherwise(False)


def is_iban(candidate: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    After moving the first four characters to the end and mapping A-Z to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(candidate, lit(5)), left(candidate, lit(4)))
    return (
        aggregate(find_all_matches(rotated, "[0-9A-Z]"), lit(0), update_remainder) == 1
    )


def is_routing_number(candidate: Column) -> Column:
    """Validate a US bank routing number: the digit sum with repeating weights 3, 7, 1 is a positive multiple of 10."""
    total = _weighted_digit_sum(
        candidate, lambda digit, index: digit * lit([1, 7, 3])[index % 3]
    )
    return let(total, lambda value: (value > 0) & (value % 10 == 0))


def is_nhs_number(candidate: Column) -> Column:
    """Validate a UK NHS number: the digit sum with weights 10 down to 1 is a positive multiple of 11."""
    total = _weighted_digit_sum(candidate, lambda digit, index: digit * (index + 1))
    return let(total, lambda value: (value > 0) & (value % 11 == 0))


def is_social_security_number(candidate: Column) -> Column:
    """Check that no part of an `AAA-GG-SSSS` number is in a range that is never issued."""
    return ~candidate.rlike("^(?:000|666|9)|-00-|-0000$")


def is_phone_number(candidate: Column) -> Column:
    """Check that the candidate has 10 to 15 digits."""
    return _digit_count(candidate).between(10, 15)


def is_ipv4(candidate: Column) -> Column:
    """Check for four dot-separated octets of at most 255, allowing leading zeros."""
    return candidate.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")


def is_ipv6(candidate: Column) -> Column:
    """Check for eight groups of hex digits, or three to seven groups compressed with a single `::`."""
    groups_pattern = "[0-9A-Fa-f]+(?::[0-9A-Fa-f]+)*"
    group_count = regexp_count(candidate, lit("[0-9A-Fa-f]+"))
    return (group_count == 8) | (
        group_count.between(3, 7)
        & candidate.rlike(f"^(?:{groups_pattern})?::{groups_pattern}$")
    )
