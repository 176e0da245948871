"""Checksum and format validators for regex matches. Each maps a string column to a boolean column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlens.llm.expressions import let

_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    def is_valid(digits: Column) -> Column:
        return F.length(digits).between(12, 19) & (
            _weighted_digit_sum(digits, luhn_term) % 10 == 0
        )

    return let(F.reverse(_extract_digits(match)), is_valid)


def is_iban(match: Column) -> Column:
    """Check for 15 to 34 characters that equal 1 mod 97, with the first four moved to the end and A-Z read as 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    def is_valid(iban: Column) -> Column:
        rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
        return F.length(iban).between(15, 34) & (
            F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
        )

    return let(F.translate(match, " ", ""), is_valid)


def is_routing_number(match: Column) -> Column:
    """Check that the nine digits of a US routing number, weighted 3, 7, 1 in turn, sum to a multiple of 10."""
    return (
        _weighted_digit_sum(
            match, lambda digit, index: digit * F.get(F.lit([3, 7, 1]), index % 3)
        )
        % 10
        == 0
    )


def is_social_security_number(match: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~_extract_digits(match).rlike("^(000|666|9|...00|.....0000)")


def is_ip_address(match: Column) -> Column:
    """Check that the match is an IPv4 address with four octets from 0 to 255."""
    return match.rlike(rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}$")


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return F.length(_extract_digits(match)).between(9, 15)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _weighted_digit_sum(
    digits: Column, weight_fn: Callable[[Column, Column], Column]
) -> Column:
    weighted_digits = F.transform(
        F.split(digits, ""),
        lambda digit, index: weight_fn(F.ascii(digit) - ord("0"), index),
    )
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
