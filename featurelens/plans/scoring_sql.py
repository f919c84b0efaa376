"""Reference SQL (DuckDB dialect) for the jobs in :mod:`featurelens.plans.scoring`.

Jobs that report p-values have no statement here: DuckDB has no beta or F distribution.
Their tests check p-values against closed forms instead.
"""

from featurelens.plans.tables_sql import CHURN_NUMERIC, PREPARED_PASSENGERS

_FEATURES = ["passenger_id", "voyage_id", "pclass", "sex", "age", "sib_sp", "parch", "fare",
             "embarked", "boarded_at", "recorded_at"]

SPEARMAN_CORRELATION = PREPARED_PASSENGERS + """,
long AS (""" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS feature, {f}::DOUBLE AS x, survived::DOUBLE AS y FROM prepared"
    for f in _FEATURES) + """),
r AS (
  SELECT feature,
    rank() OVER (PARTITION BY feature ORDER BY x)
      + (count(*) OVER (PARTITION BY feature, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY feature ORDER BY y)
      + (count(*) OVER (PARTITION BY feature, y) - 1) / 2.0 AS ry
  FROM long)
SELECT feature, CASE WHEN var_pop(rx) = 0 OR var_pop(ry) = 0 THEN 0.0 ELSE corr(rx, ry) END
  AS spearman_corr
FROM r GROUP BY feature"""

# Churn accounts in long form: one row per non-null numeric value, target coded 0/1.
_CHURN_LONG = """
WITH c AS (
  SELECT row_number() OVER () AS rid, """ + ", ".join(
    f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS {c}"
    for c in CHURN_NUMERIC) + """,
    CASE churn WHEN 'no' THEN 0.0 WHEN 'yes' THEN 1.0 END AS churn
  FROM churn_accounts),
long AS (UNPIVOT c ON COLUMNS(* EXCLUDE rid) INTO NAME name VALUE value),
top AS (
  SELECT name FROM (
    SELECT name, var_samp(value) AS v FROM long WHERE name <> 'churn' GROUP BY name)
  ORDER BY v DESC NULLS LAST, name LIMIT 20),
chart AS (SELECT name FROM top UNION ALL SELECT 'churn'),
pairs AS (
  SELECT a.name AS col_a, b.name AS col_b, a.value AS xa, b.value AS xb
  FROM long a JOIN long b USING (rid)
  WHERE a.name IN (SELECT name FROM chart) AND b.name IN (SELECT name FROM chart))
"""

PEARSON_MATRIX = _CHURN_LONG + """
SELECT col_a, col_b,
  CASE WHEN count(*) < 2 OR var_pop(xa) = 0 OR var_pop(xb) = 0 THEN NULL
       ELSE greatest(-1.0, least(1.0, covar_pop(xa, xb) / (stddev_pop(xa) * stddev_pop(xb))))
  END AS r
FROM pairs GROUP BY col_a, col_b"""

SPEARMAN_MATRIX = _CHURN_LONG + """,
ranked AS (
  SELECT col_a, col_b,
    rank() OVER (PARTITION BY col_a, col_b ORDER BY xa)
      + (count(*) OVER (PARTITION BY col_a, col_b, xa) - 1) / 2.0 AS ra,
    rank() OVER (PARTITION BY col_a, col_b ORDER BY xb)
      + (count(*) OVER (PARTITION BY col_a, col_b, xb) - 1) / 2.0 AS rb
  FROM pairs)
SELECT col_a, col_b,
  CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL
       ELSE greatest(-1.0, least(1.0, covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb))))
  END AS r
FROM ranked GROUP BY col_a, col_b"""

# Kendall tau-b by comparing every pair of rows directly (quadratic; fine for tests).
KENDALL_MATRIX = _CHURN_LONG.replace(
    "SELECT a.name AS col_a, b.name AS col_b, a.value AS xa, b.value AS xb",
    "SELECT a.name AS col_a, b.name AS col_b, rid, a.value AS xa, b.value AS xb") + """,
cmp AS (
  SELECT p.col_a, p.col_b, count(*) AS n0,
    sum(sign(p.xa - q.xa) * sign(p.xb - q.xb)) AS s,
    count(*) FILTER (WHERE p.xa = q.xa) AS tx, count(*) FILTER (WHERE p.xb = q.xb) AS ty
  FROM pairs p JOIN pairs q
    ON p.col_a = q.col_a AND p.col_b = q.col_b AND p.rid < q.rid
  GROUP BY p.col_a, p.col_b),
names AS (SELECT DISTINCT col_a, col_b FROM pairs)
SELECT n.col_a, n.col_b,
  CASE WHEN c.n0 > 0 AND (c.n0 - c.tx) * (c.n0 - c.ty) > 0
       THEN c.s / sqrt((c.n0 - c.tx)::DOUBLE * (c.n0 - c.ty)) END AS tau
FROM names n LEFT JOIN cmp c USING (col_a, col_b)"""

TARGET_CORRELATIONS = _CHURN_LONG + """,
tc AS (
  SELECT a.name AS column_name,
    CASE WHEN count(*) < 2 OR var_pop(a.value) = 0 OR var_pop(b.value) = 0 THEN NULL
         ELSE covar_pop(a.value, b.value) / (stddev_pop(a.value) * stddev_pop(b.value))
    END AS correlation
  FROM long a JOIN long b USING (rid)
  WHERE a.name <> 'churn' AND b.name = 'churn' GROUP BY a.name),
kept AS (
  SELECT * FROM tc WHERE correlation IS NOT NULL
  ORDER BY abs(correlation) DESC, column_name LIMIT 20)
SELECT column_name, correlation,
  CAST(row_number() OVER (ORDER BY correlation, column_name) AS INTEGER) AS position
FROM kept"""


def _histogram(feature: str, with_name: bool) -> str:
    name = f"'{feature}' AS feature, " if with_name else ""
    return f"""SELECT {name}survived, bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_lower,
  lo + bin * (hi - lo) / 20 AS bin_upper, count(*) AS count
FROM (
  SELECT survived, lo, hi,
    CASE WHEN hi = lo THEN 1
         ELSE least(CAST(floor((x - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) END AS bin
  FROM (SELECT survived, x, min(x) OVER () AS lo, max(x) OVER () AS hi
        FROM (SELECT survived, CASE WHEN isnan({feature}::DOUBLE) THEN NULL
                                    ELSE {feature}::DOUBLE END AS x FROM passengers)
        WHERE x IS NOT NULL AND survived IS NOT NULL))
GROUP BY ALL"""


CLASS_HISTOGRAM = _histogram("age", False)

CLASS_HISTOGRAM_GRID = "\nUNION ALL ".join(
    _histogram(f, True) for f in ["age", "fare", "sib_sp", "parch", "pclass"])

FEATURE_TREND = """
SELECT count(*) AS n,
  CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0
       THEN covar_pop(x, y) ^ 2 / (var_pop(x) * var_pop(y)) END AS r2
FROM (SELECT CASE WHEN isnan(age) THEN NULL ELSE age END AS x,
             CASE WHEN isnan(fare) THEN NULL ELSE fare END AS y FROM passengers)
WHERE x IS NOT NULL AND y IS NOT NULL"""

SUGGEST_DERIVED_FEATURES = """
WITH t AS (
  SELECT row_number() OVER () AS id, CASE churn WHEN 'yes' THEN 1.0 ELSE 0.0 END AS y,
         COLUMNS('^(tenure_months|monthly_charge|support_calls|m[0-9][0-9])$')::DOUBLE
  FROM churn_accounts WHERE churn IS NOT NULL),
cells AS (
  SELECT id, y, name, x FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (id, y)) INTO NAME name VALUE x) WHERE NOT isnan(x)),
centred AS (
  SELECT id, y, name, x - avg(x) OVER (PARTITION BY name) AS x FROM cells
  QUALIFY min(x) OVER (PARTITION BY name) <> max(x) OVER (PARTITION BY name)),
single AS (SELECT name, abs(corr(y, x)) AS r FROM centred GROUP BY name),
pairs AS (
  SELECT a.name AS column_a, b.name AS column_b, corr(a.y, a.x * b.x) AS r
  FROM centred a JOIN centred b ON a.id = b.id AND a.name <= b.name GROUP BY ALL)
SELECT column_a, column_b, p.r AS correlation, greatest(a.r, b.r) AS parent_correlation,
       abs(p.r) - greatest(a.r, b.r) AS gain,
       row_number() OVER (ORDER BY abs(p.r) - greatest(a.r, b.r) DESC, column_a, column_b)::INT AS rank
FROM pairs p JOIN single a ON a.name = column_a JOIN single b ON b.name = column_b
WHERE p.r IS NOT NULL AND NOT isnan(p.r)
"""
