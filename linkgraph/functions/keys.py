"""Normalised contact keys for matching records on shared values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shared placeholder address that many systems store for "no email".
PLACEHOLDER_EMAIL = "unknown@mail.invalid"
# The placeholder phone number, as its ten digits.
PLACEHOLDER_PHONE = "0000000000"


def email_key(email: Column) -> Column:
    """Email trimmed of surrounding white space and lower-cased; NULL if unusable."""
    key = F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))
    return F.when((F.length(key) > 0) & (key != F.lit(PLACEHOLDER_EMAIL)), key)


def phone_key(phone: Column) -> Column:
    """Last ten decimal digits of a phone number; NULL if fewer or a placeholder."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    last_ten = F.substring(digits, -10, 10)
    return F.when((F.length(digits) >= 10) & (last_ten != F.lit(PLACEHOLDER_PHONE)), last_ten)
