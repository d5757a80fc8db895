"""Jobs over the four copies of the identity list: reconciliation and reports.

``identity_copies`` tags each row with its copy: ``current1``, ``current2``,
``history1`` and ``history2``. Pairs are taken in that order, the earlier
copy on the left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.operators import reconcile
from recordweave.session import fresh_dir, read_table
from recordweave.sources import snapshots
from recordweave.sources.csv import read_csv_strings, read_current_csv, write_csv

COPIES = reconcile.IDENTITY_COPIES


def identity_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "identity_copies")


def union_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (id, ein) rows of the four copies stacked, tagged with the copy's name in upper case."""
    tagged = identity_copies(spark, tables_dir)
    branches = [(name.upper(), tagged.where(F.col("copy") == name)) for name in COPIES]
    return reconcile.union_tagged(branches, "source", ["id", "ein"])


def reconcile_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, ein) rows of current1 and current2 without an exact partner in the other."""
    tagged = identity_copies(spark, tables_dir)
    left = tagged.where(F.col("copy") == "current1").select("id", "ein")
    right = tagged.where(F.col("copy") == "current2").select("id", "ein")
    return reconcile.reconcile_pair(left, right, ("current1", "current2"))


def reconcile_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing identities for all six pairs of copies."""
    return reconcile.reconcile_all(identity_copies(spark, tables_dir), COPIES)


def reconcile_rows(spark: SparkSession, tables_dir: str, error_types=None) -> DataFrame:
    """Missing identities for all six pairs, repeated rows kept."""
    return reconcile.reconcile_rows(identity_copies(spark, tables_dir), COPIES, error_types=error_types)


def reconcile_ein_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six pairs matched on id alone: missing ids and differing eins."""
    return reconcile.reconcile_on_id(identity_copies(spark, tables_dir), COPIES)


def reconcile_collated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing identities with ein compared regardless of case and trailing spaces."""
    return reconcile.reconcile_collated(identity_copies(spark, tables_dir), COPIES)


def compare_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six pairs joined with their attributes, every row labelled missing or mismatch."""
    return reconcile.compare_attributes(identity_copies(spark, tables_dir), COPIES)


def compare_attribute_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``compare_attributes``, keeping only missing rows and pairs that really differ."""
    return reconcile.compare_attributes(identity_copies(spark, tables_dir), COPIES, only_differences=True)


def discrepancy_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Reconcile the four copies and publish the result as a headed CSV report.

    The report is written to a fresh version folder and becomes current only
    on success. Returns the report read back, typed as the reconciliation.
    """
    root = out_root or fresh_dir(spark, "discrepancy_report")
    write_csv(reconcile_all(spark, tables_dir), root)
    return _typed(read_current_csv(spark, root))


def export_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the reconciliation partitioned by analysis type, one folder per pair.

    Returns the folder read back, with analysis_type restored from folder names.
    """
    root = out_root or fresh_dir(spark, "export_report")
    version = snapshots.export_report(reconcile_all(spark, tables_dir), root, partition_by=["analysis_type"])
    back = read_csv_strings(spark, version, columns=[*reconcile.OUTPUT_COLUMNS[1:], reconcile.OUTPUT_COLUMNS[0]])
    return _typed(back).select(*reconcile.OUTPUT_COLUMNS)


def _typed(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("analysis_type").cast("string"),
        F.col("left_id").cast("bigint"),
        "left_ein",
        F.col("right_id").cast("bigint"),
        "right_ein",
        "error_type",
    )


# --- checking SQL (DuckDB), one statement per job -----------------------------------


def _pairs_sql(pairs) -> str:
    return "pairs(l, r) AS (VALUES " + ", ".join(f"('{a}', '{b}')" for a, b in pairs) + ")"


def _missing_sql(pairs, distinct: bool, match: str) -> str:
    rows = "SELECT DISTINCT copy, id, ein FROM identity_copies" if distinct else "SELECT copy, id, ein FROM identity_copies"
    once = "DISTINCT " if distinct else ""  # a row without any key looks the same from both sides
    return f"""
WITH d AS ({rows}), {_pairs_sql(pairs)},
sides AS (
  SELECT p.l || ' vs ' || p.r AS analysis_type, a.id AS left_id, a.ein AS left_ein,
         CAST(NULL AS BIGINT) AS right_id, CAST(NULL AS VARCHAR) AS right_ein, p.l AS l, p.r AS r
  FROM pairs p JOIN d a ON a.copy = p.l
  WHERE NOT EXISTS (SELECT 1 FROM d b WHERE b.copy = p.r AND {match})
  UNION ALL
  SELECT p.l || ' vs ' || p.r, NULL, NULL, a.id, a.ein, p.l, p.r
  FROM pairs p JOIN d a ON a.copy = p.r
  WHERE NOT EXISTS (SELECT 1 FROM d b WHERE b.copy = p.l AND {match})
)
SELECT {once}analysis_type, left_id, left_ein, right_id, right_ein,
       'Missing in ' || CASE WHEN left_id IS NULL THEN l ELSE r END AS error_type
FROM sides"""


_PAIRS = reconcile.ordered_pairs(COPIES)
_EXACT = "b.id = a.id AND b.ein = a.ein"

#: Missing identities per pair of copies, distinct (id, ein) per copy.
MISSING_IDENTITIES_SQL = _missing_sql(_PAIRS, True, _EXACT)

#: Missing identities between current1 and current2.
MISSING_CURRENT_PAIR_SQL = _missing_sql([("current1", "current2")], True, _EXACT)

#: Missing identities per pair, every unpartnered row kept.
MISSING_IDENTITY_ROWS_SQL = _missing_sql(_PAIRS, False, _EXACT)

#: Missing identities with ein compared without case and trailing spaces.
MISSING_IDENTITIES_COLLATED_SQL = _missing_sql(_PAIRS, True, "b.id = a.id AND lower(rtrim(b.ein)) = lower(rtrim(a.ein))")

#: Ids missing per pair, and partnered ids whose eins differ.
ID_AND_EIN_MISMATCHES_SQL = (
    _missing_sql(_PAIRS, True, "b.id = a.id")
    + f"""
UNION ALL
SELECT a.copy || ' vs ' || b.copy, a.id, a.ein, b.id, b.ein, 'EIN Mismatch'
FROM (SELECT DISTINCT copy, id, ein FROM identity_copies) a
JOIN (SELECT DISTINCT copy, id, ein FROM identity_copies) b ON a.id = b.id
JOIN ({_pairs_sql(_PAIRS)[len('pairs(l, r) AS '):]}) p(l, r) ON a.copy = p.l AND b.copy = p.r
WHERE a.ein IS DISTINCT FROM b.ein"""
)


def _compare_pair_sql(left: str, right: str, only_differences: bool) -> str:
    cols = ", ".join(f"a.col{i} AS left_col{i}, b.col{i} AS right_col{i}" for i in range(1, 5))
    same = " AND ".join(f"a.col{i} IS NOT DISTINCT FROM b.col{i}" for i in range(1, 5))
    keys = "coalesce(a.id, b.id) AS id, coalesce(a.ein, b.ein) AS ein" if only_differences else "a.id AS id, a.ein AS ein"
    where = f"WHERE NOT (a.copy IS NOT NULL AND b.copy IS NOT NULL AND {same})" if only_differences else ""
    return f"""
SELECT '{left} vs {right}' AS analysis_type, {keys}, {cols},
       CASE WHEN a.copy IS NULL OR a.id IS NULL THEN 'Missing in {left}'
            WHEN b.copy IS NULL THEN 'Missing in {right}' ELSE 'Mismatch' END AS error_type
FROM (SELECT * FROM identity_copies WHERE copy = '{left}') a
FULL JOIN (SELECT * FROM identity_copies WHERE copy = '{right}') b ON a.id = b.id AND a.ein = b.ein
{where}"""


#: Every pair of copies fully joined with their attributes.
ATTRIBUTE_COMPARISON_SQL = "\nUNION ALL".join(_compare_pair_sql(a, b, False) for a, b in _PAIRS)

#: As above, without matched pairs whose attributes are equal.
ATTRIBUTE_DIFFERENCES_SQL = "\nUNION ALL".join(_compare_pair_sql(a, b, True) for a, b in _PAIRS)

#: The four copies stacked under their upper-cased names.
TAGGED_IDENTITIES_SQL = (
    "SELECT upper(copy) AS source, id, ein FROM identity_copies "
    "WHERE copy IN ('current1', 'current2', 'history1', 'history2')"
)
