"""Reference SQL (DuckDB dialect) for the jobs in :mod:`featurelens.plans.tables`.

Statements are written against the raw ``passengers`` and ``churn_accounts`` views; the
repetitive per-column parts are generated from the column lists below.
"""

PASSENGER_COLUMNS = ["passenger_id", "voyage_id", "survived", "pclass", "name", "sex", "age",
                     "sib_sp", "parch", "ticket", "fare", "cabin", "embarked", "boarded_at",
                     "recorded_at", "remarks"]
PASSENGER_NUMERIC = ["passenger_id", "voyage_id", "survived", "pclass", "age", "sib_sp",
                     "parch", "fare"]
PASSENGER_STRINGS = ["name", "sex", "ticket", "cabin", "embarked", "remarks"]
PASSENGER_FLOATS = ["age", "fare"]
CHURN_NUMERIC = ["tenure_months", "monthly_charge", "support_calls"] + \
    [f"m{i:02d}" for i in range(20)]

# passengers with NaN turned into NULL
_P = ("WITH p AS (SELECT * REPLACE ("
      + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
                  for c in PASSENGER_FLOATS) + ") FROM passengers)\n")
_C = ("WITH c AS (SELECT * REPLACE ("
      + ", ".join(f"CASE WHEN isnan(m{i:02d}) THEN NULL ELSE m{i:02d} END AS m{i:02d}"
                  for i in range(20)) + ") FROM churn_accounts)\n")


def _union(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


MISSING_PROFILE = _P + _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_pct FROM p"
    for c in PASSENGER_COLUMNS])

DISTINCT_COUNTS = _P + _union([
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM p"
    for c in PASSENGER_COLUMNS])

DUPLICATE_ROWS = """
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers)) AS duplicate_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers)) > 0
         AS has_duplicates
FROM passengers"""

NUMERIC_COLUMN_STATS = _P + _union([
    f"""SELECT '{c}' AS column_name, count(*) AS count, count(*) - count({c}) AS missing,
  count(DISTINCT {c}) AS unique, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max,
  quantile_cont({c}::DOUBLE, 0.5) AS median, quantile_cont({c}::DOUBLE, 0.25) AS q25,
  quantile_cont({c}::DOUBLE, 0.75) AS q75, avg({c}::DOUBLE) AS mean,
  CASE WHEN count({c}) < 2 THEN NULL WHEN var_pop({c}::DOUBLE) = 0 THEN 0
       ELSE stddev_samp({c}::DOUBLE) END AS std,
  CASE WHEN count({c}) < 3 THEN NULL WHEN var_pop({c}::DOUBLE) = 0 THEN 0
       ELSE skewness({c}::DOUBLE) END AS skew,
  CASE WHEN count({c}) < 4 THEN NULL WHEN var_pop({c}::DOUBLE) = 0 THEN 0
       ELSE kurtosis({c}::DOUBLE) END AS kurtosis
FROM p""" for c in PASSENGER_NUMERIC])

DESCRIBE_NUMERIC = _P + _union([
    f"""SELECT '{c}' AS column_name, count({c}) AS count, round(avg({c}::DOUBLE), 2) AS mean,
  round(stddev_samp({c}::DOUBLE), 2) AS std, round(min({c})::DOUBLE, 2) AS min,
  round(quantile_cont({c}::DOUBLE, 0.25), 2) AS q25,
  round(quantile_cont({c}::DOUBLE, 0.5), 2) AS median,
  round(quantile_cont({c}::DOUBLE, 0.75), 2) AS q75, round(max({c})::DOUBLE, 2) AS max
FROM p""" for c in PASSENGER_NUMERIC])

CATEGORICAL_COLUMN_STATS = """
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT column_name, value, count,
    row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank
  FROM (""" + _union([
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM passengers "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in PASSENGER_STRINGS]) + """))
WHERE rank <= 10"""

DATASET_SUMMARY = """
SELECT count(*) AS row_count, 16 AS column_count,
  ['passenger_id','voyage_id','survived','pclass','age','sib_sp','parch','fare']
    AS numeric_columns,
  ['name','sex','ticket','cabin','embarked','remarks'] AS categorical_columns,
  []::VARCHAR[] AS boolean_columns, ['boarded_at','recorded_at'] AS datetime_columns,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers)) AS duplicate_rows,
  round((8 * (count(passenger_id) + count(voyage_id) + count(survived) + count(pclass)
              + count(age) + count(sib_sp) + count(parch) + count(fare) + count(boarded_at)
              + count(recorded_at))
         + coalesce(sum(strlen((name))), 0)
         + coalesce(sum(strlen((sex))), 0)
         + coalesce(sum(strlen((ticket))), 0)
         + coalesce(sum(strlen((cabin))), 0)
         + coalesce(sum(strlen((embarked))), 0)
         + coalesce(sum(strlen((remarks))), 0)) / 1048576.0, 2) AS size_mb
FROM passengers"""

_KIND = {c: "numeric" for c in PASSENGER_NUMERIC}
_KIND.update({c: "categorical" for c in PASSENGER_STRINGS})
_KIND.update({"boarded_at": "datetime", "recorded_at": "datetime"})
_TYPE = {c: "bigint" for c in PASSENGER_NUMERIC}
_TYPE.update({c: "double" for c in PASSENGER_FLOATS})
_TYPE.update({c: "string" for c in PASSENGER_STRINGS})
_TYPE.update({"boarded_at": "timestamp", "recorded_at": "timestamp"})

PROFILE_DATASET = _P + _union([
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_TYPE[c]}' AS spark_type, "
    f"'{_KIND[c]}' AS kind, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct, "
    f"count(DISTINCT {c}) AS distinct_count FROM p"
    for i, c in enumerate(PASSENGER_COLUMNS)])

PREVIEW = ("SELECT * FROM passengers ORDER BY "
           + ", ".join(f"{c} ASC NULLS FIRST" for c in
                       ["passenger_id", "recorded_at"] +
                       [c for c in PASSENGER_COLUMNS if c not in ("passenger_id", "recorded_at")])
           + " LIMIT 10")

DETECT_TARGET = """
SELECT * FROM (VALUES ('passengers', 'survived', 'name'),
                      ('churn_accounts', 'churn', 'name')) t(table_name, target_column, how)"""


def _problem(table: str, column: str, string: bool, floating: bool) -> str:
    col = f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END" if floating else column
    rule = ("'classification'" if string else
            "CASE WHEN d <= 20 OR d / n < 0.05 THEN 'classification' ELSE 'regression' END")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, d AS distinct, "
            f"n AS rows, {rule} AS problem_type FROM (SELECT count(DISTINCT {col}) AS d, "
            f"count(*) AS n FROM {table})")


DETECT_PROBLEM_TYPE = _union([
    _problem("passengers", "survived", False, False),
    _problem("passengers", "pclass", False, False),
    _problem("passengers", "age", False, True),
    _problem("passengers", "fare", False, True),
    _problem("passengers", "embarked", True, False),
    _problem("churn_accounts", "churn", True, False),
    _problem("churn_accounts", "tenure_months", False, False),
    _problem("churn_accounts", "m00", False, True)])

TARGET_SUMMARY = """
SELECT 'passengers' AS table_name, 'survived' AS target_column,
  count(DISTINCT survived) AS distinct, count(*) - count(survived) AS missing,
  100.0 * (count(*) - count(survived)) / count(*) AS missing_pct,
  CASE WHEN count(DISTINCT survived) <= 20
         OR count(DISTINCT survived) / count(*) < 0.05 THEN 'classification'
       ELSE 'regression' END AS problem_type
FROM passengers
UNION ALL
SELECT 'churn_accounts', 'churn', count(DISTINCT churn), count(*) - count(churn),
  100.0 * (count(*) - count(churn)) / count(*), 'classification'
FROM churn_accounts"""

DROP_HIGH_CARDINALITY = _union([
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count, "
    f"count(DISTINCT {c}) > 50 AS dropped FROM passengers" for c in PASSENGER_STRINGS])

_CHURN_COLUMNS = (["account_id", "snapshot_date", "plan", "region", "autopay"]
                  + CHURN_NUMERIC + ["tags"])

DROP_CONSTANT_COLUMNS = _C + _union([
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_nonnull, "
    f"count(DISTINCT {c}) <= 1 AS dropped FROM c" for c in _CHURN_COLUMNS])

_KEPT = ["passenger_id", "voyage_id", "pclass", "sex", "age", "sib_sp", "parch", "fare",
         "embarked", "boarded_at", "recorded_at"]

DROP_INCOMPLETE_ROWS = _P + (
    "SELECT " + ", ".join(_KEPT) + ", survived FROM p WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in _KEPT + ["survived"]))

DROP_MISSING_TARGET = """
SELECT count(*) AS rows_before, count(*) - count(survived) AS rows_dropped,
  count(survived) AS rows_after FROM passengers"""

_PASSENGER_FEATURE_NUMERIC = [c for c in PASSENGER_NUMERIC if c != "survived"]

IMPUTE_MEDIAN = _P + _union([
    f"SELECT '{c}' AS column_name, quantile_cont({c}::DOUBLE, 0.5) AS fill_value, "
    f"count(*) - count({c}) AS filled_count FROM p" for c in _PASSENGER_FEATURE_NUMERIC])

IMPUTE_MEAN = _P + _union([
    f"SELECT '{c}' AS column_name, avg({c}::DOUBLE) AS fill_value, "
    f"count(*) - count({c}) AS filled_count FROM p" for c in _PASSENGER_FEATURE_NUMERIC])

IMPUTE_MODE = "SELECT * FROM (" + _union([
    f"""SELECT '{c}' AS column_name,
  (SELECT {c} FROM passengers WHERE {c} IS NOT NULL GROUP BY {c}
   ORDER BY count(*) DESC, {c} LIMIT 1) AS fill_value,
  (SELECT count(*) - count({c}) FROM passengers) AS filled_count"""
    for c in PASSENGER_STRINGS]) + ") WHERE fill_value IS NOT NULL"

ENCODE_TARGET = """
SELECT churn AS class_value, CAST(row_number() OVER (ORDER BY churn) - 1 AS INTEGER) AS code,
  count(*) AS row_count
FROM churn_accounts WHERE churn IS NOT NULL GROUP BY churn"""

ZERO_FILL = _C + _union([
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS filled_count FROM c"
    for c in CHURN_NUMERIC])

SELECT_BY_VARIANCE = _C + """, v AS (""" + _union([
    f"SELECT '{c}' AS column_name, var_pop(coalesce({c}::DOUBLE, 0)) AS variance FROM c"
    for c in CHURN_NUMERIC]) + """)
SELECT column_name, variance,
  variance > 0.01 OR (SELECT count(*) FROM v WHERE variance > 0.01) = 0 AS selected
FROM v"""

TOP_VARIANCE_FEATURES = _C + """, v AS (""" + _union([
    f"SELECT '{c}' AS column_name, var_samp({c}::DOUBLE) AS variance FROM c"
    for c in CHURN_NUMERIC]) + """)
SELECT * FROM (
  SELECT column_name, variance,
    CAST(row_number() OVER (ORDER BY variance DESC NULLS LAST, column_name) AS INTEGER)
      AS rank
  FROM v) WHERE rank <= 20"""

# The default preparation of passengers (target survived), as one statement.
PREPARED_PASSENGERS = _P + """,
med AS (SELECT """ + ", ".join(
    f"quantile_cont({c}::DOUBLE, 0.5) AS {c}" for c in
    ["passenger_id", "voyage_id", "pclass", "age", "sib_sp", "parch", "fare"]) + """,
  quantile_cont(epoch_us(boarded_at) / 1e6, 0.5) AS boarded_at,
  quantile_cont(epoch_us(recorded_at) / 1e6, 0.5) AS recorded_at FROM p),
mode_sex AS (SELECT sex AS v FROM p WHERE sex IS NOT NULL GROUP BY sex
             ORDER BY count(*) DESC, sex LIMIT 1),
mode_emb AS (SELECT embarked AS v FROM p WHERE embarked IS NOT NULL GROUP BY embarked
             ORDER BY count(*) DESC, embarked LIMIT 1),
kept AS (
  SELECT p.*, coalesce(p.sex, (SELECT v FROM mode_sex)) AS sex_f,
         coalesce(p.embarked, (SELECT v FROM mode_emb)) AS emb_f
  FROM p WHERE survived IS NOT NULL),
voc_sex AS (SELECT sex_f AS v, CAST(row_number() OVER (ORDER BY sex_f) - 1 AS INTEGER) AS code
            FROM (SELECT DISTINCT sex_f FROM kept)),
voc_emb AS (SELECT emb_f AS v, CAST(row_number() OVER (ORDER BY emb_f) - 1 AS INTEGER) AS code
            FROM (SELECT DISTINCT emb_f FROM kept)),
prepared AS (
  SELECT coalesce(k.passenger_id::DOUBLE, m.passenger_id) AS passenger_id,
    coalesce(k.voyage_id::DOUBLE, m.voyage_id) AS voyage_id,
    coalesce(k.pclass::DOUBLE, m.pclass) AS pclass,
    vs.code AS sex,
    coalesce(k.age, m.age) AS age,
    coalesce(k.sib_sp::DOUBLE, m.sib_sp) AS sib_sp,
    coalesce(k.parch::DOUBLE, m.parch) AS parch,
    coalesce(k.fare, m.fare) AS fare,
    ve.code AS embarked,
    coalesce(epoch_us(k.boarded_at) / 1e6, m.boarded_at) AS boarded_at,
    coalesce(epoch_us(k.recorded_at) / 1e6, m.recorded_at) AS recorded_at,
    k.survived
  FROM kept k CROSS JOIN med m
  JOIN voc_sex vs ON vs.v = k.sex_f JOIN voc_emb ve ON ve.v = k.emb_f)
"""

PREPARE_DATASET = PREPARED_PASSENGERS + "SELECT * FROM prepared"

PREPARE_UNENCODED = PREPARED_PASSENGERS + """
SELECT p.* REPLACE (vs.v AS sex, ve.v AS embarked)
FROM prepared p JOIN voc_sex vs ON vs.code = p.sex JOIN voc_emb ve ON ve.code = p.embarked"""

EXPORT_PREPARED_DATASET = PREPARED_PASSENGERS + \
    "SELECT * EXCLUDE (survived), survived AS target FROM prepared"

PROJECT_SELECTED = PREPARED_PASSENGERS + "SELECT fare, sex, pclass FROM prepared"

LABEL_ENCODE = PREPARED_PASSENGERS + """
SELECT 'sex' AS column_name, v.v AS value, v.code, count(*) AS row_count
FROM voc_sex v JOIN prepared p ON p.sex = v.code GROUP BY ALL
UNION ALL
SELECT 'embarked', v.v, v.code, count(*) FROM voc_emb v JOIN prepared p ON p.embarked = v.code
GROUP BY ALL"""

_PREP_FEATURES = _KEPT

SCALE_STANDARD = PREPARED_PASSENGERS + _union([
    f"SELECT '{c}' AS column_name, avg({c}::DOUBLE) AS mean, stddev_pop({c}::DOUBLE) AS std "
    f"FROM prepared" for c in _PREP_FEATURES])

SCALE_MINMAX = PREPARED_PASSENGERS + _union([
    f"SELECT '{c}' AS column_name, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
    f"FROM prepared" for c in _PREP_FEATURES])

PREPARATION_AUDIT = _P + """
SELECT 'rows_before' AS step, NULL AS column_name, count(*) AS value FROM p
UNION ALL SELECT 'columns_before', NULL, 16
UNION ALL SELECT 'rows_after', NULL, count(survived) FROM p
UNION ALL SELECT 'columns_after', NULL, 12
UNION ALL SELECT 'dropped_target_rows', 'survived', count(*) - count(survived) FROM p
""" + "".join(
    f"UNION ALL SELECT 'dropped_high_cardinality', '{c}', count(DISTINCT {c}) FROM p "
    f"HAVING count(DISTINCT {c}) > 50\n" for c in PASSENGER_STRINGS) + "".join(
    f"UNION ALL SELECT 'dropped_constant', '{c}', count(DISTINCT {c}) FROM p "
    f"HAVING count(DISTINCT {c}) <= 1\n" for c in PASSENGER_COLUMNS if c != "survived") + "".join(
    f"UNION ALL SELECT 'imputed', '{c}', count(*) - count({c}) FROM p "
    f"HAVING count(*) - count({c}) > 0\n" for c in _KEPT) + """
UNION ALL SELECT 'encoded', 'sex', count(DISTINCT coalesce(sex, (
  SELECT sex FROM p WHERE sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1)))
  FROM p WHERE survived IS NOT NULL
UNION ALL SELECT 'encoded', 'embarked', count(DISTINCT coalesce(embarked, (
  SELECT embarked FROM p WHERE embarked IS NOT NULL GROUP BY embarked
  ORDER BY count(*) DESC, embarked LIMIT 1)))
  FROM p WHERE survived IS NOT NULL"""

_CHURN_TYPE = {"account_id": "bigint", "snapshot_date": "date", "plan": "string",
               "region": "string", "autopay": "boolean", "tenure_months": "int",
               "monthly_charge": "decimal(10,2)", "support_calls": "int",
               "tags": "array<string>", "churn": "string"}

FEATURE_INFO = _C + _union(
    [f"""SELECT '{c}' AS column_name, '{_CHURN_TYPE.get(c, "double")}' AS spark_type,
  count(*) - count({c}) AS missing,
  100.0 * (count(*) - count({c})) / count(*) AS missing_pct, count(DISTINCT {c}) AS unique,
  100.0 * count(DISTINCT {c}) / count(*) AS unique_pct,
  {f"round(avg({c}::DOUBLE), 2)" if c in CHURN_NUMERIC + ["account_id"] else "NULL::DOUBLE"} AS mean,
  {f"round(stddev_samp({c}::DOUBLE), 2)" if c in CHURN_NUMERIC + ["account_id"] else "NULL::DOUBLE"} AS std,
  {f"min({c})::DOUBLE" if c in CHURN_NUMERIC + ["account_id"] else "NULL::DOUBLE"} AS min,
  {f"max({c})::DOUBLE" if c in CHURN_NUMERIC + ["account_id"] else "NULL::DOUBLE"} AS max FROM c"""
     for c in _CHURN_COLUMNS + ["churn"]])

FEATURE_DRIFT = """
WITH p AS (
  SELECT coalesce(recorded_at < TIMESTAMPTZ '2026-10-01 00:00:00+00', false) AS past, * FROM passengers),
cells AS (
  SELECT past, unnest([
    {'feature': 'passenger_id', 'x': passenger_id::DOUBLE, 's': NULL::VARCHAR},
    {'feature': 'voyage_id', 'x': voyage_id::DOUBLE, 's': NULL},
    {'feature': 'survived', 'x': survived::DOUBLE, 's': NULL},
    {'feature': 'pclass', 'x': pclass::DOUBLE, 's': NULL},
    {'feature': 'sex', 'x': NULL, 's': sex},
    {'feature': 'age', 'x': CASE WHEN isnan(age) THEN NULL ELSE age END, 's': NULL},
    {'feature': 'sib_sp', 'x': sib_sp::DOUBLE, 's': NULL},
    {'feature': 'parch', 'x': parch::DOUBLE, 's': NULL},
    {'feature': 'fare', 'x': CASE WHEN isnan(fare) THEN NULL ELSE fare END, 's': NULL},
    {'feature': 'embarked', 'x': NULL, 's': embarked},
    {'feature': 'boarded_at', 'x': epoch_us(boarded_at)::DOUBLE, 's': NULL},
    {'feature': 'recorded_at', 'x': epoch_us(recorded_at)::DOUBLE, 's': NULL}]) AS c FROM p),
counts AS (
  SELECT c.feature AS feature, c.x AS x, c.s AS s, count(*) FILTER (past) AS a, count(*) FILTER (NOT past) AS b
  FROM cells GROUP BY ALL),
sides AS (
  SELECT feature, sum(a) AS past_rows, sum(b) AS new_rows,
         coalesce(sum(a) FILTER (x IS NOT NULL OR s IS NOT NULL), 0) AS past_values,
         coalesce(sum(b) FILTER (x IS NOT NULL OR s IS NOT NULL), 0) AS new_values
  FROM counts GROUP BY feature),
gaps AS (
  SELECT feature, x, s,
         abs(sum(a) OVER upto / nullif(past_values, 0) - sum(b) OVER upto / nullif(new_values, 0)) AS below,
         abs(a / nullif(past_values, 0) - b / nullif(new_values, 0)) AS here
  FROM counts JOIN sides USING (feature) WHERE x IS NOT NULL OR s IS NOT NULL
  WINDOW upto AS (PARTITION BY feature ORDER BY x, s)),
distances AS (
  SELECT feature, CASE WHEN count(x) > 0 THEN max(below) ELSE sum(here) / 2 END AS distance FROM gaps GROUP BY feature)
SELECT feature, 100.0 * (past_rows - past_values) / nullif(past_rows, 0) AS past_missing_pct,
       100.0 * (new_rows - new_values) / nullif(new_rows, 0) AS new_missing_pct, distance,
       row_number() OVER (ORDER BY distance DESC NULLS LAST, feature)::INT AS rank
FROM sides LEFT JOIN distances USING (feature)
"""

LIVE_FEATURE_RANKING = """
WITH clean AS (
  SELECT passenger_id, recorded_at, survived, pclass, CASE WHEN isnan(age) THEN NULL ELSE age END AS age, sib_sp, parch,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM passengers),
latest AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC NULLS LAST,
    survived DESC NULLS LAST, pclass DESC NULLS LAST, age DESC NULLS LAST, sib_sp DESC NULLS LAST,
    parch DESC NULLS LAST, fare DESC NULLS LAST) = 1),
pairs AS (
  SELECT survived::DOUBLE AS y, unnest([{'feature': 'pclass', 'x': pclass::DOUBLE}, {'feature': 'age', 'x': age},
    {'feature': 'sib_sp', 'x': sib_sp::DOUBLE}, {'feature': 'parch', 'x': parch::DOUBLE}, {'feature': 'fare', 'x': fare}]) AS c
  FROM latest),
found AS (
  SELECT c.feature AS feature, count(*) FILTER (c.x IS NOT NULL AND y IS NOT NULL) AS pair_rows, corr(y, c.x) AS r
  FROM pairs GROUP BY 1)
SELECT feature, pair_rows, CASE WHEN isnan(r) THEN NULL ELSE r END AS correlation,
       row_number() OVER (ORDER BY CASE WHEN isnan(r) THEN NULL ELSE abs(r) END DESC NULLS LAST, feature)::INT AS rank
FROM found
"""
