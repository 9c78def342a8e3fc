"""Helpers for phone numbers, the customer join key between the CRM and the call log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values stored by order entry when the customer provides no phone number.
PLACEHOLDER_PHONES = ("", "0000000000")


def normalize_phone(number: Column | str) -> Column:
    """Return the last ten digits of a phone number in any format, or null if it has fewer."""
    digits = F.regexp_replace(number, "[^0-9]+", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def is_customer(phone_key: str = "phone_key") -> Column:
    """Check whether an order's phone number identifies a customer. Never returns null."""
    return ~F.coalesce(phone_key, F.lit("")).isin(*PLACEHOLDER_PHONES)


def counterparty_phone() -> Column:
    """Return the normalized number of the caller (incoming calls) or callee (outgoing calls)."""
    number = F.expr(
        "CASE call_type WHEN 'in' THEN from_number WHEN 'out' THEN to_number END"
    )
    return normalize_phone(number)
