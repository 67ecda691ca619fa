"""Validators that filter out false positives among account number and IP address matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_digit_count(text: Column, min_digits: int, max_digits: int) -> Column:
    """Return whether the number of digits in ``text`` is within the inclusive bounds."""
    return F.length(_extract_digits(text)).between(min_digits, max_digits)


def passes_luhn(text: Column) -> Column:
    """Return whether the digits of ``text`` pass the Luhn checksum used for card numbers."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(text)), ""), weight_digit
    )
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: (acc + x) % 10) == 0


def passes_mod97(text: Column) -> Column:
    """Validate an IBAN (uppercase letters, digits and spaces) using ISO 7064 MOD 97-10."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    compact = F.replace(text, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(compact).between(15, 34) & (remainder == 1)


def has_valid_octets(text: Column) -> Column:
    """Return whether every dot-separated octet in ``text`` is at most 255."""
    return F.forall(F.split(text, r"\."), lambda octet: octet.cast("double") <= 255)


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")
