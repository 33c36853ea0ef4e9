"""Reference SQL (DuckDB dialect) stating what the sequence jobs return.

Each constant is a self-contained query over the tables ``seq_lines``,
``seq_files`` and ``codon_table_rows``. The tests run them in DuckDB and
compare with the Spark jobs. Tokens are cut here with ``range`` and
``substr``, independently of the regex the Spark jobs use.
"""

from __future__ import annotations


def _lookup_cte(table_name: str, split: str = r"'\t+'") -> str:
    """CTE ``lookup(codon, amino_acid)``: one table, blank rows skipped, last
    listing winning. ``split`` is the field separator regex."""
    return f"""
lookup_rows AS (
  SELECT line_no, regexp_split_to_array(value, {split}) AS f
  FROM codon_table_rows
  WHERE table_name = '{table_name}' AND NOT regexp_full_match(value, '\\s*')
),
lookup_entries AS (
  SELECT line_no,
         regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS amino_acid,
         unnest(list_transform(string_split(f[3], ','),
                               lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g'))) AS codon
  FROM lookup_rows
),
lookup AS (
  SELECT codon, arg_max(amino_acid, line_no) AS amino_acid FROM lookup_entries GROUP BY codon
)"""


def _tokens_cte(source: str = "seq_lines", extra: str = "", name: str = "tokens") -> str:
    """CTE of frame tokens: ``{extra} frame, pos, codon`` for frames 1-3."""
    return f"""
{name} AS (
  SELECT {extra} fr.frame, CAST((p - fr.frame) // 3 + 1 AS INTEGER) AS pos, substr(l.line, p, 3) AS codon
  FROM {source} l
  CROSS JOIN (VALUES (1), (2), (3)) fr(frame)
  CROSS JOIN LATERAL unnest(range(fr.frame, length(l.line) + 1, 3)) t(p)
)"""


_DISTINCT_LINES = """
distinct_lines AS (
  SELECT file_name, line_no, any_value(line) AS line FROM seq_lines GROUP BY file_name, line_no
)"""


def _wide(source: str, keys: str = "") -> str:
    sel = f"{keys}, " if keys else ""
    grp = f"GROUP BY {keys}, amino_acid" if keys else "GROUP BY amino_acid"
    return f"""
SELECT {sel}k.amino_acid,
       CAST(count(*) FILTER (WHERE t.frame = 1) AS BIGINT) AS frame1,
       CAST(count(*) FILTER (WHERE t.frame = 2) AS BIGINT) AS frame2,
       CAST(count(*) FILTER (WHERE t.frame = 3) AS BIGINT) AS frame3
FROM {source} t JOIN lookup k ON t.codon = k.codon
{grp}"""


AMINO_ACID_REPORT_SQL = f"WITH {_lookup_cte('standard')}, {_tokens_cte()} {_wide('tokens')}"

AMINO_ACID_REPORT_MITO_SQL = f"WITH {_lookup_cte('vert_mito')}, {_tokens_cte()} {_wide('tokens')}"

AMINO_ACID_REPORT_POSITIONAL_SQL = f"""
WITH {_lookup_cte('standard_legacy', split="'\\t'")}, {_tokens_cte()},
prefixes AS (
  SELECT fr.frame, substr(line, 1, fr.frame - 1) AS codon
  FROM seq_lines CROSS JOIN (VALUES (2), (3)) fr(frame)
  WHERE length(line) >= fr.frame - 1
),
all_tokens AS (SELECT frame, codon FROM tokens UNION ALL SELECT frame, codon FROM prefixes)
{_wide('all_tokens')}"""

AMINO_ACID_REPORT_PER_FILE_SQL = f"""
WITH {_lookup_cte('standard')}, {_DISTINCT_LINES}, {_tokens_cte('distinct_lines', 'l.file_name,')}
{_wide('tokens', 't.file_name')}"""

AMINO_ACID_REPORT_PER_KIND_SQL = f"""
WITH {_lookup_cte('standard')}, {_DISTINCT_LINES},
kinded AS (SELECT d.*, f.kind FROM distinct_lines d LEFT JOIN seq_files f USING (file_name)),
{_tokens_cte('kinded', 'l.kind,')}
{_wide('tokens', 't.kind')}"""

AMINO_ACID_REPORT_PER_ASSEMBLY_SQL = f"""
WITH {_lookup_cte('standard')}, {_DISTINCT_LINES},
assembled AS (SELECT d.*, f.assembly FROM distinct_lines d LEFT JOIN seq_files f USING (file_name)),
{_tokens_cte('assembled', 'l.assembly,')}
{_wide('tokens', 't.assembly')}"""

AMINO_ACID_REPORT_CLEAN_SQL = f"""
WITH {_lookup_cte('standard')}, {_DISTINCT_LINES},
cleaned AS (
  SELECT translate(regexp_replace(line, '[\\r \\t]+$', ''),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS line
  FROM distinct_lines WHERE NOT starts_with(line, '>')
),
{_tokens_cte('cleaned')}
{_wide('tokens')}"""

AMINO_ACID_COMPOSITION_SQL = f"""
WITH {_lookup_cte('standard')}, {_tokens_cte()},
counts AS (
  SELECT t.frame, k.amino_acid, CAST(count(*) AS BIGINT) AS n
  FROM tokens t JOIN lookup k ON t.codon = k.codon GROUP BY t.frame, k.amino_acid
)
SELECT frame, amino_acid, n, n / sum(n) OVER (PARTITION BY frame) AS share FROM counts"""

AMINO_ACID_COUNTS_PER_FRAME_SQL = f"""
WITH {_lookup_cte('standard')}, {_tokens_cte()}
SELECT t.frame, k.amino_acid, CAST(count(*) AS BIGINT) AS n
FROM tokens t JOIN lookup k ON t.codon = k.codon GROUP BY t.frame, k.amino_acid"""

COUNT_BY_AMINO_ACID_SQL = f"""
WITH {_lookup_cte('standard')}, {_tokens_cte()}
SELECT t.frame, k.amino_acid, CAST(count(*) AS BIGINT) AS tokens,
       CAST(count(k.amino_acid) AS BIGINT) AS n
FROM tokens t LEFT JOIN lookup k ON t.codon = k.codon GROUP BY t.frame, k.amino_acid"""

FRAME_REPORT_LINES_SQL = f"""
WITH {_lookup_cte('standard')}, {_tokens_cte()}, wide AS ({_wide('tokens')})
SELECT CAST(row_number() OVER (ORDER BY amino_acid) AS INTEGER) AS line_no,
       concat(amino_acid, repeat(' ', CAST(greatest(0, 8 - strlen(amino_acid)) AS INTEGER)),
              chr(9), CAST(frame1 AS VARCHAR), chr(9), CAST(frame2 AS VARCHAR),
              chr(9), CAST(frame3 AS VARCHAR)) AS text
FROM wide"""

FRAME_TUPLE_LINES_SQL = f"""
WITH {_lookup_cte('standard')}, {_tokens_cte()}
SELECT t.frame, concat('(', k.amino_acid, ',', CAST(count(*) AS VARCHAR), ')') AS text
FROM tokens t JOIN lookup k ON t.codon = k.codon GROUP BY t.frame, k.amino_acid"""

SPLIT_CODONS_SQL = """
SELECT l.file_name, l.line_no, CAST((p - 2) // 3 + 1 AS INTEGER) AS pos, substr(l.line, p, 3) AS codon
FROM seq_lines l CROSS JOIN LATERAL unnest(range(2, length(l.line) + 1, 3)) t(p)"""

SPLIT_ALL_FRAMES_SQL = f"""
WITH {_tokens_cte(extra='l.file_name, l.line_no,')}
SELECT file_name, line_no, frame, pos, codon FROM tokens"""

SPLIT_ALL_FRAMES_WITH_PREFIX_SQL = f"""
WITH {_tokens_cte(extra='l.file_name, l.line_no,')}
SELECT file_name, line_no, frame, pos, codon FROM tokens
UNION ALL
SELECT file_name, line_no, fr.frame, 0 AS pos, substr(line, 1, fr.frame - 1) AS codon
FROM seq_lines CROSS JOIN (VALUES (2), (3)) fr(frame)
WHERE length(line) >= fr.frame - 1"""

TRANSLATE_CODONS_SQL = f"""
WITH {_lookup_cte('standard')}, {_tokens_cte(extra='l.file_name, l.line_no,')}
SELECT t.file_name, t.line_no, t.frame, t.pos, t.codon, k.amino_acid
FROM tokens t JOIN lookup k ON t.codon = k.codon"""

FLAG_CODONS_SQL = f"""
WITH {_lookup_cte('standard')}, {_tokens_cte(extra='l.file_name, l.line_no,')}
SELECT t.file_name, t.line_no, t.frame, t.pos, t.codon, k.amino_acid,
       CAST(k.amino_acid IS NOT NULL AS INTEGER) AS hit
FROM tokens t LEFT JOIN lookup k ON t.codon = k.codon"""

CODON_USAGE_SQL = f"""
WITH {_tokens_cte()}
SELECT frame, codon, CAST(count(*) AS BIGINT) AS n FROM tokens
WHERE regexp_full_match(codon, '[ACGT]{{3}}') GROUP BY frame, codon"""

CODON_USAGE_PER_FILE_SQL = f"""
WITH {_DISTINCT_LINES},
counts AS (
  SELECT l.file_name, substr(l.line, p, 3) AS codon, CAST(count(*) AS BIGINT) AS n
  FROM distinct_lines l CROSS JOIN LATERAL unnest(range(1, length(l.line) + 1, 3)) t(p)
  WHERE regexp_full_match(substr(l.line, p, 3), '[ACGT]{{3}}')
  GROUP BY l.file_name, substr(l.line, p, 3)
)
SELECT file_name, codon, n, n / sum(n) OVER (PARTITION BY file_name) AS share FROM counts"""

CODON_USAGE_PER_KIND_SQL = f"""
WITH {_DISTINCT_LINES},
counts AS (
  SELECT f.kind, substr(l.line, p, 3) AS codon, CAST(count(*) AS BIGINT) AS n
  FROM distinct_lines l LEFT JOIN seq_files f USING (file_name)
  CROSS JOIN LATERAL unnest(range(1, length(l.line) + 1, 3)) t(p)
  WHERE regexp_full_match(substr(l.line, p, 3), '[ACGT]{{3}}')
  GROUP BY f.kind, substr(l.line, p, 3)
)
SELECT kind, codon, n, n / sum(n) OVER (PARTITION BY kind) AS share FROM counts"""

UNTRANSLATED_TOKENS_PER_FILE_SQL = f"""
WITH {_lookup_cte('standard')}, {_DISTINCT_LINES}, {_tokens_cte('distinct_lines', 'l.file_name,')}
SELECT t.file_name, t.frame, CAST(count(*) AS BIGINT) AS tokens,
       CAST(count(k.amino_acid) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE length(t.codon) < 3) AS BIGINT) AS short,
       CAST(count(*) - count(k.amino_acid) AS BIGINT) AS unmatched
FROM tokens t LEFT JOIN lookup k ON t.codon = k.codon GROUP BY t.file_name, t.frame"""

SEQUENCE_LINE_QUALITY_SQL = f"""
WITH {_DISTINCT_LINES},
prep AS (
  SELECT file_name, line, starts_with(line, '>') AS hdr,
         CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS body
  FROM distinct_lines
)
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE hdr) AS BIGINT) AS header_lines,
       CAST(count(*) FILTER (WHERE ends_with(line, chr(13))) AS BIGINT) AS cr_lines,
       CAST(count(*) FILTER (WHERE body = '') AS BIGINT) AS blank_lines,
       CAST(max(length(line)) AS INTEGER) AS max_length,
       CAST(coalesce(sum(length(body)) FILTER (WHERE NOT hdr), 0) AS BIGINT) AS seq_chars,
       CAST(coalesce(sum(length(body) - length(regexp_replace(body, '[a-z]', '', 'g'))) FILTER (WHERE NOT hdr), 0) AS BIGINT) AS lower_chars,
       CAST(coalesce(sum(length(body) - length(regexp_replace(body, '[Nn]', '', 'g'))) FILTER (WHERE NOT hdr), 0) AS BIGINT) AS n_chars,
       CAST(coalesce(sum(length(regexp_replace(body, '[ACGTUNacgtun]', '', 'g'))) FILTER (WHERE NOT hdr), 0) AS BIGINT) AS other_chars
FROM prep GROUP BY file_name"""

LINE_LENGTH_QUANTILES_SQL = f"""
WITH {_DISTINCT_LINES},
lens AS (
  SELECT f.kind, length(d.line) AS len
  FROM distinct_lines d LEFT JOIN seq_files f USING (file_name)
  WHERE NOT starts_with(d.line, '>') AND length(d.line) > 0
),
ranked AS (
  SELECT kind, len, row_number() OVER (PARTITION BY kind ORDER BY len) AS r,
         count(*) OVER (PARTITION BY kind) AS lines
  FROM lens
)
SELECT kind, CAST(max(lines) AS BIGINT) AS lines,
       CAST(min(len) FILTER (WHERE r >= ceil(lines * 0.5)) AS INTEGER) AS p50,
       CAST(min(len) FILTER (WHERE r >= ceil(lines * 0.9)) AS INTEGER) AS p90,
       CAST(min(len) FILTER (WHERE r >= ceil(lines * 0.99)) AS INTEGER) AS p99
FROM ranked GROUP BY kind"""

SEQUENCE_LINES_INGEST_SQL = """
SELECT d.file_name, d.line_no, d.line, f.kind, starts_with(d.line, '>') AS is_header
FROM (SELECT file_name, line_no, any_value(line) AS line FROM seq_lines GROUP BY file_name, line_no) d
LEFT JOIN seq_files f USING (file_name)"""

REPORT_CONSISTENCY_CHECK_SQL = """
SELECT CAST(NULL AS INTEGER) AS frame, CAST(NULL AS VARCHAR) AS amino_acid,
       CAST(NULL AS BIGINT) AS wide_n, CAST(NULL AS BIGINT) AS per_frame_n
WHERE false"""
