"""The study's results stated as plain SQL (DuckDB dialect) over the input tables.

Each constant is one self-contained statement over the tables ``fundamentals``, ``pull_log``,
``source_columns``, ``model_specs``, ``hypotheses`` and ``variable_labels`` registered as views
under those names. They say *what* a job returns in the most direct form, with none of the
Spark job's partitioning, checkpoints or exact-quantile machinery, and the tests compare each
job's output with its statement. Results that SQL cannot state (model fits, written files, run
times) have no statement here.

The shared common table expressions follow the study's steps in order:
``standard`` -> ``loaded`` -> ``dedup`` -> ``currency`` -> ``keyed`` -> ``clean`` ->
``quality`` -> ``min_size`` -> ``sme`` -> ``ratios`` -> ``core`` -> ``winsorized`` -> ``sample``
-> ``regression``.
"""

from __future__ import annotations

# Accounts columns held as doubles; NaN in any of them counts as missing in the clean panel.
DOUBLE_COLUMNS = (
    "at", "sale", "seq", "emp", "ib", "ni", "ebit", "ebitda", "dltt", "capx", "che", "ppent",
    "act", "lct", "invt", "rect", "ap", "lt", "ceq", "cogs", "xsga", "dp", "xint", "txt",
    "oibdp", "csho", "dvc", "mib",
)
# Identifier, code and date columns that pass through the cleaning unchanged, in table order.
LEADING_COLUMNS = (
    "gvkey", "fyear", "datadate", "fyr", "datafmt", "indfmt", "popsrc", "consol", "conm", "loc",
    "fic", "curcd", "cusip", "isin", "sedol", "tic", "naics", "sic", "exchg", "costat", "stalt",
)
RATIO_COLUMNS = ("roa", "leverage", "ln_at", "lev_x_size", "capx_intensity", "cash_ratio")
WINSORIZED = ("roa", "leverage", "capx_intensity", "cash_ratio")
DESCRIBED = ("roa", "leverage", "ln_at", "capx_intensity", "cash_ratio")

# A trimmed plain signed decimal with an optional exponent, and a signed infinity.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = r"^[+-]?(inf|infinity)$"


def _trimmed(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _parsed_number(col: str) -> str:
    t = _trimmed(col)
    return (f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({t}), '{_INFINITY}') THEN "
            f"CASE WHEN starts_with({t}, '-') THEN '-infinity'::DOUBLE ELSE 'infinity'::DOUBLE END "
            f"END")


def _nan_null(col: str) -> str:
    return f'CASE WHEN isnan("{col}") THEN NULL ELSE "{col}" END AS "{col}"'


_CLEAN_SELECT = ", ".join(
    ["gvkey", "CAST(fyear AS INTEGER) AS fyear"]
    + [c for c in LEADING_COLUMNS if c not in ("gvkey", "fyear")]
    + [_nan_null(c) for c in DOUBLE_COLUMNS]
    + [f"{_parsed_number('xrd')} AS xrd"])

STANDARD_CTE = """
standard AS (
  SELECT * FROM fundamentals
  WHERE fyear BETWEEN 2015 AND 2024
    AND datafmt = 'HIST_STD' AND indfmt = 'INDL' AND popsrc = 'I' AND consol = 'C'
)"""

LOADED_CTE = STANDARD_CTE + """,
newest AS (SELECT max(pull_id) AS p FROM fundamentals),
loaded AS (
  SELECT s.* FROM standard s, newest
  WHERE s.pull_id = newest.p
    AND CAST(s.fyear AS INTEGER) IN (
      SELECT l.fyear FROM pull_log l, newest n2 WHERE l.pull_id = n2.p AND l.status = 'ok')
)"""

CLEAN_CTE = LOADED_CTE + f""",
dedup AS (SELECT DISTINCT * FROM loaded),
currency AS (SELECT * FROM dedup WHERE curcd = 'EUR'),
keyed AS (SELECT * FROM currency WHERE gvkey IS NOT NULL AND fyear IS NOT NULL),
clean AS (SELECT {_CLEAN_SELECT} FROM keyed)"""

_CLIPPED = ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL ELSE least(greatest({c}, b.{c}_lo), b.{c}_hi) END AS {c}"
    for c in WINSORIZED)
_BOUNDS = ", ".join(f"quantile_cont({c}, 0.01) AS {c}_lo, quantile_cont({c}, 0.99) AS {c}_hi"
                    for c in WINSORIZED)

SAMPLE_CTE = CLEAN_CTE + f""",
quality AS (SELECT * FROM clean WHERE "at" > 0.1 AND sale > 0 AND seq > 0),
min_size AS (SELECT * FROM quality WHERE "at" >= 1),
sme AS (SELECT * FROM min_size WHERE emp < 0.25 OR "at" <= 43),
ratios AS (
  SELECT *, ib / "at" AS roa, coalesce(dltt, 0) / "at" AS leverage,
         CASE WHEN "at" > 0 THEN ln("at") END AS ln_at,
         (coalesce(dltt, 0) / "at") * (CASE WHEN "at" > 0 THEN ln("at") END) AS lev_x_size,
         coalesce(capx, 0) / "at" AS capx_intensity, coalesce(che, 0) / "at" AS cash_ratio
  FROM sme
),
core AS (SELECT * FROM ratios WHERE roa IS NOT NULL AND leverage IS NOT NULL AND ln_at IS NOT NULL),
bounds AS (SELECT {_BOUNDS} FROM core),
clipped AS (SELECT r.* REPLACE ({_CLIPPED}) FROM core r, bounds b),
winsorized AS (SELECT * REPLACE (leverage * ln_at AS lev_x_size) FROM clipped),
sample AS (
  SELECT * FROM winsorized
  WHERE gvkey IN (SELECT gvkey FROM winsorized GROUP BY gvkey HAVING count(*) >= 3)
),
regression AS (
  SELECT * FROM sample
  WHERE roa IS NOT NULL AND leverage IS NOT NULL AND lev_x_size IS NOT NULL
    AND ln_at IS NOT NULL AND capx_intensity IS NOT NULL AND cash_ratio IS NOT NULL
)"""

# ------------------------------------------------------------------------ extraction, snapshots

EXTRACT_STANDARD_RECORDS_SQL = f"""WITH {STANDARD_CTE},
newest AS (SELECT max(pull_id) AS p FROM fundamentals)
SELECT s.* FROM standard s, newest WHERE s.pull_id = newest.p"""

LATEST_SNAPSHOT_LOAD_SQL = f"WITH {LOADED_CTE}\nSELECT * FROM loaded"

UNION_PULLS_BY_NAME_SQL = f"WITH {STANDARD_CTE}\nSELECT * FROM standard"

SNAPSHOT_WRITE_SQL = f"""WITH {STANDARD_CTE}
SELECT pull_id, CAST(fyear AS INTEGER) AS fyear, count(*) AS rows, count(DISTINCT gvkey) AS firms
FROM standard GROUP BY pull_id, CAST(fyear AS INTEGER)"""

SNAPSHOT_MANIFEST_SQL = f"""WITH {STANDARD_CTE}
SELECT pull_id,
       list_sort(list(DISTINCT CAST(fyear AS INTEGER))) AS years_loaded,
       min(CAST(fyear AS INTEGER)) AS first_year, max(CAST(fyear AS INTEGER)) AS last_year,
       count(*) AS total_rows, count(DISTINCT gvkey) AS firms,
       'datafmt=HIST_STD, indfmt=INDL, popsrc=I, consol=C' AS filters
FROM standard GROUP BY pull_id"""

CHUNK_ROW_COUNTS_SQL = f"""WITH {STANDARD_CTE},
counts AS (
  SELECT pull_id, CAST(fyear AS INTEGER) AS fyear, count(*) AS n
  FROM standard GROUP BY pull_id, CAST(fyear AS INTEGER)
)
SELECT l.pull_id, l.fyear, l.status, l.file_name, coalesce(c.n, 0) AS rows,
       CASE WHEN l.status = 'ok' THEN coalesce(c.n, 0) > 0 ELSE coalesce(c.n, 0) = 0 END
         AS rows_per_file_ok
FROM pull_log l LEFT JOIN counts c ON c.pull_id = l.pull_id AND c.fyear = l.fyear"""

SOURCE_SCHEMA_SIDECAR_SQL = rf"""SELECT pull_id, position,
       replace(lower(regexp_replace(column_name, '^\s+|\s+$', '', 'g')), ' ', '_') AS name,
       data_type, nullable
FROM source_columns"""

NORMALIZE_COLUMN_NAMES_SQL = rf"""WITH names AS (
  SELECT DISTINCT pull_id, column_name,
         replace(lower(regexp_replace(column_name, '^\s+|\s+$', '', 'g')), ' ', '_') AS normalized
  FROM source_columns
),
clash AS (
  SELECT pull_id, normalized, count(DISTINCT column_name) AS variants
  FROM names GROUP BY pull_id, normalized
)
SELECT n.column_name, n.normalized, bool_or(c.variants >= 2) AS collides
FROM names n JOIN clash c USING (pull_id, normalized)
GROUP BY n.column_name, n.normalized"""

# ---------------------------------------------------------------------------------- cleaning

DROP_EXACT_DUPLICATES_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM dedup"

KEY_DUPLICATE_COUNT_SQL = f"""WITH {CLEAN_CTE},
per_key AS (SELECT gvkey, fyear, count(*) AS n FROM dedup GROUP BY gvkey, fyear)
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows,
       count(*) FILTER (WHERE n >= 2) AS affected_keys
FROM per_key"""

FILTER_CURRENCY_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM currency"

DISTINCT_CURRENCIES_SQL = f"WITH {CLEAN_CTE}\nSELECT curcd, count(*) AS rows FROM dedup GROUP BY curcd"

COERCE_NUMERIC_SQL = f"""WITH {LOADED_CTE}
SELECT DISTINCT xrd AS xrd_text, {_parsed_number('xrd')} AS xrd
FROM loaded WHERE xrd IS NOT NULL"""

TOP_COUNTRIES_SQL = f"""WITH {CLEAN_CTE},
counted AS (SELECT loc, count(*) AS rows FROM currency WHERE loc IS NOT NULL GROUP BY loc)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, loc) AS INTEGER) AS rank, loc, rows
FROM counted ORDER BY rows DESC, loc LIMIT 15"""

CLEAN_PANEL_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM clean ORDER BY gvkey, fyear"

CLEAN_PANEL_INCREMENTAL_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM clean"

PANEL_OVERVIEW_SQL = f"""WITH {CLEAN_CTE}
SELECT count(*) AS rows, 50 AS columns, count(DISTINCT gvkey) AS firms,
       min(fyear) AS first_year, max(fyear) AS last_year, count(DISTINCT loc) AS countries,
       list_sort(list(DISTINCT curcd) FILTER (WHERE curcd IS NOT NULL)) AS currencies
FROM clean"""

PERIOD_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT fyear, count(*) AS rows, count(DISTINCT gvkey) AS firms FROM clean GROUP BY fyear
ORDER BY fyear"""

_COMPLETENESS = ("at", "sale", "ib", "ni", "xrd", "dltt", "seq", "emp", "capx", "ebit",
                 "ebitda", "ppent")

COMPLETENESS_SQL = f"""WITH {CLEAN_CTE},
pct AS (
  {' UNION ALL '.join(
      f"SELECT {i + 1} AS position, '{c}' AS variable, 100.0 * count(\"{c}\") / count(*) AS pct FROM clean"
      for i, c in enumerate(_COMPLETENESS))}
)
SELECT position, variable, pct, repeat('█', CAST(floor(pct / 5) AS INTEGER)) AS bar FROM pct"""

PANEL_PREVIEW_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(row_number() OVER (
         ORDER BY gvkey, fyear, conm NULLS LAST, loc NULLS LAST, curcd NULLS LAST, "at" NULLS LAST,
                  sale NULLS LAST, ib NULLS LAST, xrd NULLS LAST, dltt NULLS LAST, emp NULLS LAST)
       AS INTEGER) AS row_number,
       gvkey, conm, fyear, loc, curcd, "at", sale, ib, xrd, dltt, emp
FROM clean
ORDER BY gvkey, fyear, conm NULLS LAST, loc NULLS LAST, curcd NULLS LAST, "at" NULLS LAST,
         sale NULLS LAST, ib NULLS LAST, xrd NULLS LAST, dltt NULLS LAST, emp NULLS LAST
LIMIT 10"""

# --------------------------------------------------------------------------- analysis sample

QUALITY_FILTER_SQL = f"WITH {SAMPLE_CTE}\nSELECT * FROM quality"
MIN_SIZE_FILTER_SQL = f"WITH {SAMPLE_CTE}\nSELECT * FROM min_size"
SME_FILTER_SQL = f"WITH {SAMPLE_CTE}\nSELECT * FROM sme"
SAMPLE_RATIOS_SQL = f"WITH {SAMPLE_CTE}\nSELECT * FROM ratios"
SME_FILTER_BOTH_LIMITS_SQL = f"""WITH {SAMPLE_CTE}
SELECT * FROM min_size WHERE emp < 0.25 AND "at" <= 43"""
ANALYSIS_SAMPLE_SQL = f"WITH {SAMPLE_CTE}\nSELECT * FROM sample"

WINSOR_BOUNDS_SQL = f"""WITH {SAMPLE_CTE}
{' UNION ALL '.join(f"SELECT '{c}' AS variable, {c}_lo AS lower, {c}_hi AS upper FROM bounds"
                    for c in WINSORIZED)}"""

FIRM_OBS_COUNTS_SQL = f"""WITH {SAMPLE_CTE}
SELECT gvkey, count(*) AS rows, count(*) >= 3 AS kept FROM winsorized
WHERE gvkey IS NOT NULL GROUP BY gvkey"""

_STEPS = ("loaded", "dedup", "currency", "keyed", "quality", "min_size", "sme", "core", "sample")
_STEP_NAMES = ("snapshot", "exact_duplicates", "currency", "missing_keys", "quality", "min_size",
               "sme", "core_variables", "min_obs")

SAMPLE_ATTRITION_SQL = f"""WITH {SAMPLE_CTE},
kept AS (
  {' UNION ALL '.join(
      f"SELECT {i + 1} AS step_order, '{name}' AS step, count(*) AS rows_kept FROM {cte}"
      for i, (cte, name) in enumerate(zip(_STEPS, _STEP_NAMES)))}
)
SELECT CAST(step_order AS INTEGER) AS step_order, step, rows_kept,
       coalesce(lag(rows_kept) OVER (ORDER BY step_order) - rows_kept, 0) AS rows_removed
FROM kept"""

COLUMN_RANGES_SQL = f"""WITH {SAMPLE_CTE}
{' UNION ALL '.join(f"SELECT '{c}' AS variable, min({c}) AS min, max({c}) AS max FROM winsorized"
                    for c in WINSORIZED)}"""

# ------------------------------------------------------------------------------ descriptives

MEDIAN_ROA_BY_YEAR_SQL = f"""WITH {SAMPLE_CTE}
SELECT fyear, count(*) AS rows, quantile_cont(roa, 0.5) AS median_roa FROM sample GROUP BY fyear"""

ROA_MEAN_MEDIAN_SQL = f"""WITH {SAMPLE_CTE}
SELECT count(roa) AS rows, avg(roa) AS mean_roa, quantile_cont(roa, 0.5) AS median_roa FROM sample"""

_SUMMARY_STATS = f"""summary AS (
  {' UNION ALL '.join(
      f"SELECT '{c}' AS variable, count({c}) AS count, avg({c}) AS mean, "
      f"stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS p25, "
      f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max "
      f"FROM sample" for c in DESCRIBED)}
)"""

SUMMARY_STATISTICS_SQL = f"""WITH {SAMPLE_CTE},
{_SUMMARY_STATS}
SELECT CAST(l.position AS INTEGER) AS position, s.variable, l.label, s.count, s.mean, s.std,
       s.min, s.p25, s.p50, s.p75, s.max
FROM summary s LEFT JOIN variable_labels l ON l.variable = s.variable"""

DESCRIPTIVES_STAGE_SQL = SUMMARY_STATISTICS_SQL

SUMMARY_TABLE_ROUNDED_SQL = f"""WITH {SAMPLE_CTE},
{_SUMMARY_STATS}
SELECT l.label, s.count,
       {', '.join(f"round_even(s.{c} * 10000, 0) / 10000 AS {c}"
                  for c in ("mean", "std", "min", "p25", "p50", "p75", "max"))}
FROM summary s LEFT JOIN variable_labels l ON l.variable = s.variable"""

_CORR_PAIRS = f"""pairs AS (
  {' UNION ALL '.join(
      f"SELECT '{a}' AS var_a, '{b}' AS var_b, {i + 1} AS i, {j + 1} AS j, "
      f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN "
      f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS corr "
      f"FROM sample"
      for i, a in enumerate(DESCRIBED) for j, b in enumerate(DESCRIBED))}
)"""

CORRELATION_MATRIX_SQL = f"""WITH {SAMPLE_CTE},
{_CORR_PAIRS}
SELECT var_a, var_b, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, corr, i > j AS lower
FROM pairs"""

CORRELATION_TABLE_ROUNDED_SQL = f"""WITH {SAMPLE_CTE},
{_CORR_PAIRS}
SELECT l.label,
       {', '.join(f"max(CASE WHEN p.var_b = '{b}' THEN round_even(p.corr * 100, 0) / 100 END) AS {b}"
                  for b in DESCRIBED)}
FROM pairs p LEFT JOIN variable_labels l ON l.variable = p.var_a
GROUP BY p.var_a, l.label"""

ROA_HISTOGRAM_SQL = f"""WITH {SAMPLE_CTE},
rng AS (
  SELECT CASE WHEN min(roa) = max(roa) THEN min(roa) - 0.5 ELSE min(roa) END AS lo,
         CASE WHEN min(roa) = max(roa) THEN max(roa) + 0.5 ELSE max(roa) END AS hi
  FROM sample WHERE roa IS NOT NULL
),
edges AS (
  SELECT e.i, CASE WHEN e.i = 60 THEN hi ELSE lo + e.i * ((hi - lo) / 60) END AS edge
  FROM rng, range(0, 61) e(i)
),
bins AS (
  SELECT a.i AS bin, a.edge AS lower, b.edge AS upper FROM edges a JOIN edges b ON b.i = a.i + 1
  WHERE a.i < 60
),
placed AS (
  SELECT (SELECT count(*) FROM edges e WHERE e.i BETWEEN 1 AND 59 AND e.edge <= s.roa) AS bin
  FROM sample s WHERE s.roa IS NOT NULL
)
SELECT CAST(b.bin AS INTEGER) AS bin, b.lower, b.upper,
       (SELECT count(*) FROM placed p WHERE p.bin = b.bin) AS rows
FROM bins b"""


def _cut_cte(col: str, n: int, source: str = "sample") -> str:
    """Right-closed equal-width cut of ``col`` into ``n`` bins over the sample range."""
    return f"""rng_{col} AS (
  SELECT CASE WHEN min({col}) = max({col}) THEN
              min({col}) - CASE WHEN min({col}) = 0 THEN 0.001 ELSE 0.001 * abs(min({col})) END
              ELSE min({col}) END AS lo,
         CASE WHEN min({col}) = max({col}) THEN
              max({col}) + CASE WHEN max({col}) = 0 THEN 0.001 ELSE 0.001 * abs(max({col})) END
              ELSE max({col}) END AS hi,
         min({col}) = max({col}) AS flat
  FROM {source} WHERE {col} IS NOT NULL
),
edges_{col} AS (
  SELECT e.i,
         CASE WHEN e.i = {n} THEN hi
              WHEN e.i = 0 AND NOT flat THEN lo - (hi - lo) * 0.001
              ELSE lo + e.i * ((hi - lo) / {n}) END AS edge
  FROM rng_{col}, range(0, {n + 1}) e(i)
),
bounds_{col} AS (
  SELECT a.i AS bin, a.edge AS lower, b.edge AS upper
  FROM edges_{col} a JOIN edges_{col} b ON b.i = a.i + 1
)"""


def _cut_bin(col: str, n: int, alias: str = "s") -> str:
    return (f"CASE WHEN {alias}.{col} IS NOT NULL THEN CAST((SELECT count(*) FROM edges_{col} e "
            f"WHERE e.i BETWEEN 1 AND {n - 1} AND e.edge < {alias}.{col}) AS INTEGER) END")


LEVERAGE_BINS_SQL = f"""WITH {SAMPLE_CTE},
{_cut_cte('leverage', 15)}
SELECT s.gvkey, s.fyear, s.leverage, {_cut_bin('leverage', 15)} AS bin FROM sample s"""

LEVERAGE_BINNED_MEANS_SQL = f"""WITH {SAMPLE_CTE},
{_cut_cte('leverage', 15)},
binned AS (SELECT {_cut_bin('leverage', 15)} AS bin, s.leverage, s.roa FROM sample s
           WHERE s.leverage IS NOT NULL)
SELECT CAST(b.bin AS INTEGER) AS bin, k.lower, k.upper, count(*) AS rows,
       avg(b.leverage) AS mean_leverage, avg(b.roa) AS mean_roa
FROM binned b JOIN bounds_leverage k ON k.bin = b.bin
GROUP BY b.bin, k.lower, k.upper"""

_HALVES = """med AS (SELECT quantile_cont(leverage, 0.5) AS m FROM sample),
halves AS (
  SELECT s.*, CASE WHEN s.leverage IS NULL THEN NULL WHEN s.leverage <= med.m
                   THEN 'Low Leverage' ELSE 'High Leverage' END AS grp
  FROM sample s, med
)"""

LEVERAGE_HALVES_SQL = f"""WITH {SAMPLE_CTE},
{_HALVES}
SELECT gvkey, fyear, leverage, grp FROM halves"""

SIZE_LEVERAGE_BINNED_MEDIANS_SQL = f"""WITH {SAMPLE_CTE},
{_HALVES},
{_cut_cte('ln_at', 10)},
cells AS (SELECT s.grp, {_cut_bin('ln_at', 10)} AS bin, s.ln_at, s.roa FROM halves s)
SELECT c.grp, CAST(c.bin AS INTEGER) AS bin, k.lower, k.upper, count(*) AS rows,
       quantile_cont(c.ln_at, 0.5) AS median_ln_at, quantile_cont(c.roa, 0.5) AS median_roa
FROM cells c JOIN bounds_ln_at k ON k.bin = c.bin
WHERE c.grp IS NOT NULL
GROUP BY c.grp, c.bin, k.lower, k.upper"""

LABELLED_VARIABLES_SQL = f"""WITH {SAMPLE_CTE}
SELECT gvkey, fyear, roa, leverage, ln_at, capx_intensity, cash_ratio FROM sample"""

REGRESSION_SAMPLE_OVERVIEW_SQL = f"""WITH {SAMPLE_CTE}
SELECT count(*) AS obs, count(DISTINCT gvkey) AS firms FROM regression"""

HIGH_LEVERAGE_SHARE_SQL = f"""WITH {SAMPLE_CTE},
med AS (SELECT quantile_cont(leverage, 0.5) AS m FROM regression)
SELECT count(*) AS rows, count(*) FILTER (WHERE leverage > med.m) AS above,
       100.0 * count(*) FILTER (WHERE leverage > med.m) / count(*) AS pct
FROM regression, med GROUP BY med.m"""

_RESTATED = ("at", "sale", "seq", "emp", "ib", "dltt", "capx", "che")
_VALUE_SETS = ", ".join(
    f'list_sort(list_distinct(list("{c}") FILTER (NOT isnan("{c}")))) AS "{c}"' for c in _RESTATED)
_ITEMS = ", ".join(f"""CASE WHEN len(n."{c}") > 0 AND len(o."{c}") > 0 AND n."{c}" <> o."{c}"
                       THEN '{c}' END""" for c in _RESTATED)
PULL_RESTATEMENTS_SQL = f"""WITH {STANDARD_CTE},
written AS (SELECT DISTINCT pull_id, fyear FROM pull_log WHERE status = 'ok'),
pairs AS (
  SELECT l.pull_id, l.fyear, max(e.pull_id) AS earlier_pull_id
  FROM written l JOIN written e ON e.fyear = l.fyear AND e.pull_id < l.pull_id GROUP BY ALL
),
held AS (
  SELECT pull_id, gvkey, CAST(fyear AS INTEGER) AS fyear, {_VALUE_SETS}
  FROM standard WHERE gvkey IS NOT NULL GROUP BY ALL
),
new AS (SELECT p.earlier_pull_id, h.* FROM held h JOIN pairs p USING (pull_id, fyear)),
old AS (
  SELECT p.pull_id AS later, h.* FROM held h
  JOIN pairs p ON p.earlier_pull_id = h.pull_id AND p.fyear = h.fyear
),
compared AS (
  SELECT coalesce(n.pull_id, o.later) AS pull_id,
         coalesce(n.earlier_pull_id, o.pull_id) AS earlier_pull_id,
         coalesce(n.gvkey, o.gvkey) AS gvkey, coalesce(n.fyear, o.fyear) AS fyear,
         n.gvkey IS NULL AS dropped, o.gvkey IS NULL AS added,
         list_filter([{_ITEMS}], lambda x: x IS NOT NULL) AS restated_items
  FROM new n FULL JOIN old o ON n.pull_id = o.later AND n.gvkey = o.gvkey AND n.fyear = o.fyear
)
SELECT pull_id, earlier_pull_id, gvkey, fyear,
       CASE WHEN added THEN 'added' WHEN dropped THEN 'dropped' ELSE 'restated' END AS change,
       restated_items
FROM compared WHERE added OR dropped OR len(restated_items) > 0"""

_LONG_ITEMS = " UNION ALL ".join(
    f"""SELECT pull_id, gvkey, fyear, '{c}' AS item, "{c}" AS value FROM standard""" for c in _RESTATED)
# Within equal sets, places and row numbers move together as long as no pull lies between.
FIRM_YEAR_HISTORY_SQL = f"""WITH {STANDARD_CTE},
counting AS (
  SELECT pull_id, fyear, row_number() OVER w AS place, lead(pull_id) OVER w AS following
  FROM (SELECT DISTINCT pull_id, fyear FROM pull_log WHERE status = 'ok')
  WINDOW w AS (PARTITION BY fyear ORDER BY pull_id)
),
held AS (
  SELECT gvkey, CAST(fyear AS INTEGER) AS fyear, item, pull_id, place, following,
         list_sort(list(DISTINCT value)) AS item_values
  FROM ({_LONG_ITEMS}) JOIN counting USING (pull_id, fyear)
  WHERE gvkey IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
),
stretches AS (
  SELECT *, place - row_number() OVER (PARTITION BY gvkey, fyear, item, item_values ORDER BY place) AS stretch
  FROM held
)
SELECT gvkey, fyear, item, min(pull_id) AS known_from,
       nullif(max_by(coalesce(following, ''), place), '') AS known_until, item_values
FROM stretches GROUP BY gvkey, fyear, item, item_values, stretch"""

# All firms are compared with each other here, which suits small tables only.
FIRM_SUCCESSIONS_SQL = f"""WITH RECURSIVE {STANDARD_CTE},
named AS (
  SELECT DISTINCT trim(gvkey) AS firm,
         ' ' || trim(regexp_replace(lower(conm), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g')) || ' ' AS name
  FROM standard WHERE gvkey IS NOT NULL
),
firms AS (
  SELECT trim(gvkey) AS firm, min(fyear) AS first, max(fyear) AS last FROM standard WHERE gvkey IS NOT NULL GROUP BY 1
),
names AS (
  SELECT name, list_distinct([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS pieces
  FROM (SELECT DISTINCT name FROM named WHERE length(name) > 2)
),
alike AS (
  SELECT a.name AS a, b.name AS b, len(list_intersect(a.pieces, b.pieces)) AS common,
         common / (len(a.pieces) + len(b.pieces) - common) AS similarity
  FROM names a, names b
  WHERE len(a.pieces) >= 0.8 * len(b.pieces) AND len(b.pieces) >= 0.8 * len(a.pieces) AND similarity >= 0.8
),
follows AS (
  SELECT a.firm AS earlier, b.firm AS later, max(similarity) AS similarity
  FROM alike s JOIN named a ON a.name = s.a JOIN named b ON b.name = s.b
  JOIN firms fa ON fa.firm = a.firm JOIN firms fb ON fb.firm = b.firm
  WHERE fa.last < fb.first GROUP BY ALL
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY earlier ORDER BY similarity DESC) AS of_earlier,
         rank() OVER (PARTITION BY later ORDER BY similarity DESC) AS of_later
  FROM follows
),
single AS (
  SELECT *, count(*) FILTER (WHERE of_earlier = 1) OVER (PARTITION BY earlier) AS followers,
         count(*) FILTER (WHERE of_later = 1) OVER (PARTITION BY later) AS leaders
  FROM ranked
),
links AS (
  SELECT earlier, later, similarity FROM single
  WHERE of_earlier = 1 AND of_later = 1 AND followers = 1 AND leaders = 1
),
chains AS (
  SELECT firm AS start, firm FROM firms WHERE firm NOT IN (SELECT later FROM links)
  UNION ALL SELECT c.start, l.later FROM chains c JOIN links l ON l.earlier = c.firm
)
SELECT firm AS gvkey, earlier AS predecessor, similarity, start AS first_gvkey
FROM chains LEFT JOIN links ON later = firm"""
