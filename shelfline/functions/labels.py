"""Formatting of product and order codes and names. Numbers are zero-padded but never truncated."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    char,
    concat,
    concat_ws,
    floor,
    format_string,
    lit,
    substring,
    translate,
    upper,
    when,
)

from shelfline.functions.measures import column

_ALPHABET_SIZE = 26
_MAX_LETTERS = 9


def order_code(number: Column | str) -> Column:
    """Format a purchase order code, e.g. PO-00007 or PO-123456."""
    return format_string("PO-%05d", number)


def product_code(category: Column | str, number: Column | str) -> Column:
    """Format a product code, e.g. LAP-007. Categories can share a prefix, so it does not identify the category."""
    return format_string("%s-%03d", upper(substring(category, 1, 3)), number)


def product_title(
    category: Column | str, tier: Column | str, model_number: Column | str
) -> Column:
    """Format a product title, e.g. "Laptop Bags Premium Model-C". Returns null if the tier is null."""
    return concat(
        translate(category, "-", " "),
        lit(" "),
        tier,
        lit(" Model-"),
        model_letters(model_number),
    )


def model_letters(number: Column | str) -> Column:
    """Encode a 1-based number in bijective base 26 (A ... Z, AA, AB ...). Nine letters cover over five trillion."""
    number = column(number)
    letters = []
    min_number = 0
    for place in range(_MAX_LETTERS):
        place_value = _ALPHABET_SIZE**place
        min_number += place_value
        digit = floor((number - min_number) / place_value) % _ALPHABET_SIZE
        letters.append(when(number >= min_number, char(digit + ord("A"))))
    return concat_ws("", *reversed(letters))
