"""Normalize usernames and contact details into join keys."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, rlike, trim, when


def strip_digits(text: Column | str) -> Column:
    """Remove all ASCII digits (0-9), keeping digits from other scripts.

    The profile service adds digits to the username that visits and transactions are recorded under, so the result is
    the profile's join key.
    """
    return regexp_replace(text, "[0-9]+", "")


def normalize_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return lower(trim(text))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def clean_key(username: Column | str) -> Column:
    """Strip digits from the username, then trim and lowercase it. Returns null if the result is empty."""
    return null_if_empty(normalize_text(strip_digits(username)))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase the email address. Returns null if the result is empty."""
    return null_if_empty(normalize_text(email))


def normalize_phone(phone: Column | str) -> Column:
    """Keep only the digits of a phone number. Returns null if it has no non-zero digit, as in all-zero placeholders."""
    return when(rlike(phone, lit("[1-9]")), regexp_replace(phone, "[^0-9]+", ""))
