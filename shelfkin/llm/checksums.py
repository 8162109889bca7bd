"""Column expressions that validate candidate PII matches using checksums and format rules."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.try_cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = _extract_digits(value)
    checksum = aggregate(
        transform(split(reverse(digits), ""), compute_luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return length(digits).between(13, 19) & (checksum % 10 == 0)


def is_iban(value: Column) -> Column:
    """Check that the value has a valid IBAN length and mod-97 checksum.

    With the first four characters moved to the end and A to Z mapped to 10 to 35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).try_cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def is_ip_address(value: Column) -> Column:
    """Check that every dot-separated octet is an integer no greater than 255."""
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(value: Column) -> Column:
    """Check that the value has 9 to 15 digits, as expected of an international phone number."""
    return length(_extract_digits(value)).between(9, 15)


def is_social_security_number(value: Column) -> Column:
    """Reject US Social Security numbers with an area, group or serial number that is never issued."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")
