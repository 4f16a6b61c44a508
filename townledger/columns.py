"""Shared column expressions for parsing amounts, safe division and normalizing place names into join keys.

Records store integer cents and aggregates store ``decimal(18,2)``. Both are exact, so totals do not depend on how
the data is partitioned. Unparseable text yields null.
"""

import unicodedata
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_replace,
    replace,
    rint,
    rtrim,
    substring,
    trim,
    upper,
    when,
)
from pyspark.sql.types import StringType

MONEY_TYPE = "decimal(18,2)"
CENT = Decimal("0.01")

# A period is a month in YYYYMM format. The first four characters are the year.
PERIOD_PATTERN = "[0-9]{4}(?:0[1-9]|1[0-2])"
ANCHORED_PERIOD_PATTERN = rf"\A{PERIOD_PATTERN}\z"

# The pension agency truncates place names to this many characters.
SHORT_KEY_LENGTH = 11


def point_cents(text: Column) -> Column:
    """Parse an amount with a decimal point and no thousands separator, like ``2417.35``, into cents.

    A double has 15 digits of precision and a valid amount has at most 14, so this is exact at half the cost of a
    decimal cast.
    """
    is_valid = text.rlike(r"\A *-?[0-9]{1,12}(?:\.[0-9]{1,2})? *\z")
    return when(is_valid, rint(text.cast("double") * 100).cast("bigint"))


def locale_cents(text: Column) -> Column:
    """Parse an amount with dots as thousands separators and a decimal comma, like ``1.518,00``, into cents."""
    ungrouped = replace(trim(text), lit("."))
    is_valid = ungrouped.rlike(r"\A-?[0-9]{1,12}(?:,[0-9]{1,2})?\z")
    return when(
        is_valid,
        rint(replace(ungrouped, lit(","), lit(".")).cast("double") * 100).cast(
            "bigint"
        ),
    )


def parse_unsigned_int(text: Column, max_digits: int = 12) -> Column:
    """Parse a string of up to ``max_digits`` digits, with no sign or separators, into a bigint."""
    return when(text.rlike(rf"\A *[0-9]{{1,{max_digits}}} *\z"), text.cast("bigint"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning null unless the denominator is positive. Refunds can make a total negative."""
    return when(denominator > 0, numerator.cast("double") / denominator)


def share(amount: Column, total: Column) -> Column:
    """Return ``amount`` as a fraction of ``total``. Dividing in whole cents makes equal fractions compare as equal."""
    return safe_divide(amount * 100, total * 100)


def _strip_diacritics(names: pa.Array) -> pa.Array:
    unique_names = pc.unique(names)
    unaccented = [
        "".join(
            char
            for char in unicodedata.normalize("NFKD", name or "")
            if not unicodedata.combining(char)
        )
        for name in unique_names.to_pylist()
    ]
    return pa.array(unaccented, names.type).take(pc.index_in(names, unique_names))


def full_name_key(name: Column) -> Column:
    """Normalize a name to uppercase ASCII letters, digits and single spaces. Null becomes an empty string.

    Spark has no built-in Unicode normalization, so that step runs in a Python UDF. Apply this to name lists only,
    never to record-level tables.
    """
    unaccented = arrow_udf(_strip_diacritics, StringType())(name)
    return upper(
        trim(regexp_replace(coalesce(unaccented, lit("")), "[^A-Za-z0-9]+", " "))
    )


def truncated_name_key(name: Column) -> Column:
    """Return the full name key truncated to the pension agency's name length."""
    return rtrim(substring(full_name_key(name), 1, SHORT_KEY_LENGTH))


def base_name_key(name: Column) -> Column:
    """Return the full name key after removing parenthesized text, such as a former name."""
    return full_name_key(regexp_replace(name, r"(?s)\(.*\)", ""))
