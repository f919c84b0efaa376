"""Profiling and preparation jobs against their reference SQL."""

from __future__ import annotations

import pytest
from featurelens.plans import tables, tables_sql
from tests.oracle import assert_matches, duck

CASES = [
    ("missing_profile", tables_sql.MISSING_PROFILE),
    ("distinct_counts", tables_sql.DISTINCT_COUNTS),
    ("duplicate_rows", tables_sql.DUPLICATE_ROWS),
    ("numeric_column_stats", tables_sql.NUMERIC_COLUMN_STATS),
    ("describe_numeric", tables_sql.DESCRIBE_NUMERIC),
    ("categorical_column_stats", tables_sql.CATEGORICAL_COLUMN_STATS),
    ("dataset_summary", tables_sql.DATASET_SUMMARY),
    ("profile_dataset", tables_sql.PROFILE_DATASET),
    ("preview", tables_sql.PREVIEW),
    ("detect_target", tables_sql.DETECT_TARGET),
    ("detect_problem_type", tables_sql.DETECT_PROBLEM_TYPE),
    ("target_summary", tables_sql.TARGET_SUMMARY),
    ("drop_high_cardinality", tables_sql.DROP_HIGH_CARDINALITY),
    ("drop_constant_columns", tables_sql.DROP_CONSTANT_COLUMNS),
    ("drop_incomplete_rows", tables_sql.DROP_INCOMPLETE_ROWS),
    ("drop_missing_target", tables_sql.DROP_MISSING_TARGET),
    ("impute_median", tables_sql.IMPUTE_MEDIAN),
    ("impute_mean", tables_sql.IMPUTE_MEAN),
    ("impute_mode", tables_sql.IMPUTE_MODE),
    ("encode_target", tables_sql.ENCODE_TARGET),
    ("zero_fill", tables_sql.ZERO_FILL),
    ("select_by_variance", tables_sql.SELECT_BY_VARIANCE),
    ("top_variance_features", tables_sql.TOP_VARIANCE_FEATURES),
    ("feature_info", tables_sql.FEATURE_INFO),
    ("prepare_dataset", tables_sql.PREPARE_DATASET),
    ("prepare_unencoded", tables_sql.PREPARE_UNENCODED),
    ("export_prepared_dataset", tables_sql.EXPORT_PREPARED_DATASET),
    ("project_selected", tables_sql.PROJECT_SELECTED),
    ("label_encode", tables_sql.LABEL_ENCODE),
    ("scale_standard", tables_sql.SCALE_STANDARD),
    ("scale_minmax", tables_sql.SCALE_MINMAX),
    ("preparation_audit", tables_sql.PREPARATION_AUDIT),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium, name, sql):
    assert_matches(getattr(tables, name)(spark, medium), duck(medium), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_matches(getattr(tables, name)(spark, odd), duck(odd), sql)


def test_preparation_with_scaling_round_trips(spark, medium, tmp_path):
    from featurelens.operators import prepare as P
    from featurelens.plans.tables import passengers

    df = passengers(spark, medium)
    for scale in ("standard", "minmax"):
        model = P.fit_preparation(df, "survived", scale=scale)
        out = model.transform(df)
        stats = out.selectExpr("avg(age) m", "stddev_pop(age) s", "min(fare) lo",
                               "max(fare) hi").first()
        if scale == "standard":
            assert abs(stats["m"]) < 1e-9 and abs(stats["s"] - 1) < 1e-9
        else:
            assert abs(stats["lo"]) < 1e-12 and abs(stats["hi"] - 1) < 1e-12
        path = str(tmp_path / f"model-{scale}")
        model.save(spark, path)
        again = P.PreparedModel.load(spark, path)
        assert again == model
        assert again.transform(df).exceptAll(out).count() == 0


def test_apply_fitted_scalings(spark, medium):
    from featurelens.operators import prepare as P

    model, prepared = tables.prepared_passengers(spark, medium)
    feats = list(model.features)
    std = {r["column_name"]: (r["mean"], r["std"])
           for r in P.standard_scaling(prepared, feats).collect()}
    scaled = P.apply_standard(prepared, std)
    row = scaled.selectExpr("avg(fare) m", "stddev_pop(fare) s", "avg(survived) y").first()
    assert abs(row["m"]) < 1e-9 and abs(row["s"] - 1) < 1e-9
    assert row["y"] == prepared.selectExpr("avg(survived)").first()[0]
    mm = {r["column_name"]: (r["min"], r["max"])
          for r in P.minmax_scaling(prepared, feats).collect()}
    bounds = P.apply_minmax(prepared, mm).selectExpr("min(age) lo", "max(age) hi").first()
    assert bounds["lo"] == 0 and abs(bounds["hi"] - 1) < 1e-12


def test_approximate_profiles_within_bounds(spark, medium):
    exact = {r["column_name"]: r["distinct_count"]
             for r in tables.distinct_counts(spark, medium).collect()}
    for r in tables.approx_distinct_counts(spark, medium).collect():
        want, got = exact[r["column_name"]], r["approx_distinct"]
        if want <= 100:
            assert abs(got - want) <= 2
        else:
            assert abs(got - want) <= 0.05 * want
    con = duck(medium)
    for r in tables.approx_numeric_quantiles(spark, medium).collect():
        c = r["column_name"]
        n = con.execute(f"SELECT count({c}) FROM passengers WHERE NOT isnan({c}::DOUBLE)"
                        ).fetchall()[0][0]
        for p, got in ((0.25, r["q25"]), (0.5, r["median"]), (0.75, r["q75"])):
            below, at = con.execute(
                f"SELECT count(*) FILTER (WHERE {c} < {got}), count(*) FILTER (WHERE {c} = {got})"
                f" FROM passengers WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)"
            ).fetchall()[0]
            assert at > 0
            # Some position of the returned value is within 1% of n of the exact rank.
            assert below - 0.01 * n <= p * n <= below + at + 0.01 * n
