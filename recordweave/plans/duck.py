"""SQL fragments for the DuckDB queries that check the jobs.

The checking queries state each job's result in plain SQL over the project's
tables, registered as views under their names. They are written
independently of the Spark code (windows, NOT EXISTS and full joins where the
Spark jobs use aggregates and masks), so agreement between the two is a test.
"""

from __future__ import annotations

from recordweave.functions.text import ADDRESS_REPLACEMENTS, ASCII_PUNCTUATION, STRIP_SYMBOLS_MARKS


def literal(text: str) -> str:
    """A DuckDB string literal."""
    return "'" + text.replace("'", "''") + "'"


def field(name: str, rec: str = "field") -> str:
    """Text of the last field called ``name``: its string arm, else its integer arm."""
    entry = f"list_filter({rec}, lambda f: f.name = {literal(name)})[-1]"
    return f"coalesce({entry}.value, CAST({entry}.number AS VARCHAR))"


def field_or_empty(name: str, rec: str = "field") -> str:
    """As ``field``, but '' for a field present without a value."""
    entry = f"list_filter({rec}, lambda f: f.name = {literal(name)})[-1]"
    return f"CASE WHEN {entry} IS NOT NULL THEN coalesce({entry}.value, CAST({entry}.number AS VARCHAR), '') END"


def compact_ts(expr: str) -> str:
    """Exact yyyyMMddHHmmss text to a timestamp, NULL otherwise."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{14}}') AND substr({expr}, 1, 4) <> '0000' "
        f"THEN try_strptime({expr}, '%Y%m%d%H%M%S') END"
    )


def general(x: str) -> str:
    return f"trim(translate(lower(coalesce({x}, '')), {literal(ASCII_PUNCTUATION)}, ''), ' ')"


def address(x: str) -> str:
    body = general(x)
    for short, long in ADDRESS_REPLACEMENTS:
        body = f"replace({body}, '{short}', '{long}')"
    return body


def state(x: str) -> str:
    g = general(x)
    return f"CASE WHEN length({g}) = 2 THEN upper({g}) ELSE {g} END"


def digits(x: str) -> str:
    return f"regexp_replace({general(x)}, '[^0-9]', '', 'g')"


def zip5(x: str) -> str:
    return f"right('00000' || {digits(x)}, 5)"


def zip4(x: str) -> str:
    d = digits(x)
    return f"CASE WHEN length({d}) = 9 THEN substr({d}, 1, 5) || '-' || substr({d}, 6, 4) END"


def date_prefix(x: str) -> str:
    return f"substr({general(x)}, 1, 8)"


def strip_symbols(x: str) -> str:
    return f"lower(translate({x}, {literal(STRIP_SYMBOLS_MARKS)}, ''))"


def page_number(expr: str = "pagenumber") -> str:
    return f"TRY_CAST(trim({expr}) AS INTEGER)"


#: Pages before each run's first page whose status is not exactly 'S'.
GATED_PAGES = f"""
gated_pages AS (
  SELECT p.* FROM feed_pages p
  LEFT JOIN (SELECT batch_id, min({page_number()}) AS cut FROM feed_pages
             WHERE status IS DISTINCT FROM 'S' GROUP BY batch_id) c USING (batch_id)
  WHERE c.cut IS NULL OR {page_number('p.pagenumber')} < c.cut
)"""


def feed(appid: str, pages: str = "feed_pages") -> str:
    """Records of one feed joined to their page's landing time."""
    return (
        f"SELECT r.page_id, r.pos, p.landed_at, p.batch_id, r.field FROM feed_records r "
        f"JOIN {pages} p ON p.page_id = r.page_id WHERE p.appid = {literal(appid)}"
    )


def pivot(appid: str, names) -> str:
    """An action feed with one text column per field name."""
    cols = ", ".join(f"{field(n)} AS {n}" for n in names)
    return f"SELECT page_id, pos, {cols} FROM ({feed(appid)})"
