"""Text and postal cleaning as native column expressions.

Every cleaner is a plain ``Column`` expression, so it runs inside whole-stage
code generation and never leaves the JVM. ``clean_string`` picks a cleaner by
name and also exists as a SQL function (see ``register_clean_string``).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from recordweave.functions._util import as_col

#: The 32 ASCII punctuation characters, in code-point order.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

#: Punctuation kept by ``strip_symbols``: double quote, apostrophe, hyphen,
#: equals sign and backslash.
KEPT_BY_STRIP_SYMBOLS = "\"'-=\\"

#: The 27 marks ``strip_symbols`` deletes: all ASCII punctuation but the kept five.
STRIP_SYMBOLS_MARKS = "".join(c for c in ASCII_PUNCTUATION if c not in KEPT_BY_STRIP_SYMBOLS)

#: Street-word replacements of ``clean_address``, applied in this order.
ADDRESS_REPLACEMENTS = (
    ("st", "street"),
    ("rd", "road"),
    ("ave", "avenue"),
    ("blvd", "boulevard"),
    ("dr", "drive"),
    ("ln", "lane"),
)

#: Cleaner kinds understood by ``clean_string`` (compared in upper case).
KINDS = ("ADDRESS", "CITY", "STATE", "ZIP5", "ZIP4", "GENERAL")


def clean_general(col) -> Column:
    """NULL to '', lower case, ASCII punctuation deleted, outer spaces trimmed.

    Only U+0020 is trimmed; tabs, inner spaces, digits and accents stay.
    Never NULL, and cleaning twice equals cleaning once.
    """
    c = as_col(col)
    return F.trim(F.translate(F.lower(F.coalesce(c, F.lit(""))), ASCII_PUNCTUATION, ""))


def clean_address(col, whole_words: bool = False) -> Column:
    """``clean_general``, then the street-word replacements.

    By default every occurrence is replaced as a substring, even inside words
    ('First Street' gives 'firstreet streetreet'). ``whole_words=True`` only
    replaces whole words, which is what real addresses want.
    """
    c = clean_general(col)
    for short, long in ADDRESS_REPLACEMENTS:
        if whole_words:
            c = F.regexp_replace(c, rf"\b{short}\b", long)
        else:
            c = F.replace(c, F.lit(short), F.lit(long))
    return c


def clean_city(col) -> Column:
    """City names use the general rule unchanged."""
    return clean_general(col)


def clean_state(col) -> Column:
    """``clean_general``, upper-cased when exactly two characters long."""
    c = clean_general(col)
    return F.when(F.length(c) == 2, F.upper(c)).otherwise(c)


def _digits(col) -> Column:
    return F.regexp_replace(clean_general(col), "[^0-9]", "")


def clean_zip5(col, keep: str = "last") -> Column:
    """Digits only, zero-padded, five characters.

    ``keep="last"`` keeps the last five digits, so '12345-6789' gives '56789'
    and NULL gives '00000'. ``keep="first"`` keeps the first five instead.
    """
    d = _digits(col)
    if keep == "last":
        return F.right(F.concat(F.lit("00000"), d), F.lit(5))
    if keep == "first":
        return F.when(F.length(d) >= 5, F.substring(d, 1, 5)).otherwise(
            F.right(F.concat(F.lit("00000"), d), F.lit(5))
        )
    raise ValueError(f"keep must be 'last' or 'first', not {keep!r}")


def clean_zip4(col) -> Column:
    """Exactly nine digits become 'ddddd-dddd'; anything else is NULL."""
    d = _digits(col)
    return F.when(
        F.length(d) == 9, F.concat(F.substring(d, 1, 5), F.lit("-"), F.substring(d, 6, 4))
    )


def date_prefix(col, cleaner=clean_general) -> Column:
    """The first eight characters of the cleaned text; not checked as a date."""
    return F.substring(cleaner(col), 1, 8)


def strip_symbols(col) -> Column:
    """Delete 27 punctuation marks and lower-case; NULL stays NULL, nothing is trimmed."""
    return F.lower(F.translate(as_col(col), STRIP_SYMBOLS_MARKS, ""))


def clean_string(col, kind) -> Column:
    """Clean by a named kind: ADDRESS, CITY, STATE, ZIP5, ZIP4; anything else is general.

    ``kind`` is a Python string or a column; case is ignored and NULL means general.
    """
    if isinstance(kind, str):
        return _CLEANERS.get(kind.upper(), clean_general)(col)
    k = F.upper(as_col(kind))
    return (
        F.when(k == "ADDRESS", clean_address(col))
        .when(k == "CITY", clean_city(col))
        .when(k == "STATE", clean_state(col))
        .when(k == "ZIP5", clean_zip5(col))
        .when(k == "ZIP4", clean_zip4(col))
        .otherwise(clean_general(col))
    )


_CLEANERS = {
    "ADDRESS": clean_address,
    "CITY": clean_city,
    "STATE": clean_state,
    "ZIP5": clean_zip5,
    "ZIP4": clean_zip4,
}


# --- SQL function -----------------------------------------------------------


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _general_sql(x: str) -> str:
    return f"trim(translate(lower(coalesce({x}, '')), {_sql_literal(ASCII_PUNCTUATION)}, ''))"


def _address_sql(x: str) -> str:
    body = _general_sql(x)
    for short, long in ADDRESS_REPLACEMENTS:
        body = f"replace({body}, '{short}', '{long}')"
    return body


def _state_sql(x: str) -> str:
    g = _general_sql(x)
    return f"CASE WHEN length({g}) = 2 THEN upper({g}) ELSE {g} END"


def _digits_sql(x: str) -> str:
    return f"regexp_replace({_general_sql(x)}, '[^0-9]', '')"


def _zip5_sql(x: str) -> str:
    return f"right(concat('00000', {_digits_sql(x)}), 5)"


def _zip4_sql(x: str) -> str:
    d = _digits_sql(x)
    return f"CASE WHEN length({d}) = 9 THEN concat(substr({d}, 1, 5), '-', substr({d}, 6, 4)) END"


def clean_string_sql_body(value: str = "input", kind: str = "kind") -> str:
    """The SQL expression behind the ``clean_string`` SQL function."""
    return (
        f"CASE upper({kind}) "
        f"WHEN 'ADDRESS' THEN {_address_sql(value)} "
        f"WHEN 'CITY' THEN {_general_sql(value)} "
        f"WHEN 'STATE' THEN {_state_sql(value)} "
        f"WHEN 'ZIP5' THEN {_zip5_sql(value)} "
        f"WHEN 'ZIP4' THEN {_zip4_sql(value)} "
        f"ELSE {_general_sql(value)} END"
    )


def register_clean_string(spark: SparkSession, name: str = "clean_string") -> str:
    """Register ``name(input STRING, kind STRING)`` as a temporary SQL function.

    It is a SQL-bodied function, so Catalyst inlines it into the calling plan
    and it runs as native expressions, not as a Python UDF.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(input STRING, kind STRING) "
        f"RETURNS STRING RETURN {clean_string_sql_body()}"
    )
    return name
