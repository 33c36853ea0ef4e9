"""Reference SQL (DuckDB dialect) stating what the codon table jobs return."""

from __future__ import annotations


def _entries(split: str) -> str:
    """CTEs ``parsed`` (non-blank rows with fields), ``valid`` (rows of tables
    without a short row) and ``entries`` (one row per listed codon)."""
    return f"""
parsed AS (
  SELECT table_name, line_no, value, regexp_split_to_array(value, {split}) AS f
  FROM codon_table_rows WHERE NOT regexp_full_match(value, '\\s*')
),
valid AS (
  SELECT * FROM parsed
  WHERE table_name NOT IN (SELECT table_name FROM parsed WHERE len(f) < 3)
),
entries AS (
  SELECT table_name, line_no, regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS amino_acid,
         unnest(list_transform(string_split(f[3], ','),
                               lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g'))) AS codon
  FROM valid
)"""


CODON_TABLE_LOAD_SQL = f"""
WITH {_entries("'\\t+'")}
SELECT table_name, codon, arg_max(amino_acid, line_no) AS amino_acid FROM entries GROUP BY table_name, codon"""

CODON_TABLE_LOAD_POSITIONAL_SQL = f"""
WITH {_entries("'\\t'")}
SELECT table_name, codon, arg_max(amino_acid, line_no) AS amino_acid FROM entries GROUP BY table_name, codon"""

CODON_TABLE_VALIDATION_SQL = """
WITH parsed AS (
  SELECT table_name, line_no, value, regexp_split_to_array(value, '\\t+') AS f
  FROM codon_table_rows WHERE NOT regexp_full_match(value, '\\s*')
)
SELECT table_name, line_no, value FROM parsed
WHERE len(f) < 3
   OR len(list_filter(string_split(f[3], ','),
                      lambda x: NOT regexp_full_match(regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '[ACGTU]{3}'))) > 0"""

CODON_TABLE_COMPARE_SQL = f"""
WITH {_entries("'\\t+'")},
lookups AS (
  SELECT table_name, codon, arg_max(amino_acid, line_no) AS amino_acid FROM entries GROUP BY table_name, codon
),
a AS (SELECT codon, amino_acid FROM lookups WHERE table_name = 'standard'),
b AS (SELECT codon, amino_acid FROM lookups WHERE table_name = 'vert_mito')
SELECT coalesce(a.codon, b.codon) AS codon, a.amino_acid AS amino_acid_a, b.amino_acid AS amino_acid_b
FROM a FULL OUTER JOIN b ON a.codon = b.codon
WHERE a.amino_acid IS DISTINCT FROM b.amino_acid"""

CODON_TABLE_COVERAGE_SQL = f"""
WITH {_entries("'\\t+'")},
bases AS (SELECT unnest(['T', 'C', 'A', 'G']) AS b),
dna AS (SELECT x.b || y.b || z.b AS codon FROM bases x, bases y, bases z),
tables AS (
  SELECT DISTINCT table_name FROM codon_table_rows
  WHERE table_name NOT IN (SELECT table_name FROM parsed WHERE len(f) < 3)
)
SELECT t.table_name, d.codon FROM tables t, dna d
WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.table_name = t.table_name AND e.codon = d.codon)"""
