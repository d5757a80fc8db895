"""Column expressions: cleaning, timestamps and field lists."""

from recordweave.functions.fields import entry_text, field_text, last_field, value_kind
from recordweave.functions.text import (
    clean_address,
    clean_city,
    clean_general,
    clean_state,
    clean_string,
    clean_zip4,
    clean_zip5,
    date_prefix,
    register_clean_string,
    strip_symbols,
)

__all__ = [
    "clean_address",
    "clean_city",
    "clean_general",
    "clean_state",
    "clean_string",
    "clean_zip4",
    "clean_zip5",
    "date_prefix",
    "entry_text",
    "field_text",
    "last_field",
    "register_clean_string",
    "strip_symbols",
    "value_kind",
]
