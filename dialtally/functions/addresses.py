"""Helpers for Dutch addresses of the form "street, number, 1234 AB", optionally followed by a town."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, trim

# The postcode pattern used by the mailing list, and the address prefix required by the format check.
POSTCODE_PATTERN = r"\d{4}\s[A-Z]{2}"
STANDARD_ADDRESS_PATTERN = rf"^[A-Za-z0-9 ]+,\s*\d+,\s*{POSTCODE_PATTERN}"

# Lenient pattern for parseable addresses. Groups: street, house number, postcode digits, postcode letters, town.
COMMON_ADDRESS_PATTERN = r"^(?:([^,]*[^, ])[, ]+(\d+[A-Za-z]?), ?)?(\d{4}) ?([A-Za-z]{2})(?:,[, ]*([^,]*[^, ])?|\z)"


def extract_first_postcode(address: Column) -> Column:
    """Return the first postcode anywhere in an address, or '' if there is none."""
    return regexp_extract(address, POSTCODE_PATTERN, 0)


def remove_postcodes(address: Column) -> Column:
    """Remove all postcodes and the resulting dangling commas from an address.

    A trailing comma followed by a space is preserved, so "Molenweg, 8, 2011 KL" becomes
    "Molenweg, 8,". Mailing list consumers rely on this format.
    """
    replacements = {POSTCODE_PATTERN: "", r",\s*,": ",", r"\A,\s*|\s*,\z": ""}
    for pattern, replacement in replacements.items():
        address = regexp_replace(address, pattern, replacement)
    return trim(address)


def is_standard(address: Column) -> Column:
    """Return whether an address starts with street, house number and postcode; null for a null address."""
    return address.rlike(STANDARD_ADDRESS_PATTERN)


def normalize_whitespace(address: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(address, r"[\s\xA0]+", " "))
