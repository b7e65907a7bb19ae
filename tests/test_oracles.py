"""Queries with an exact answer, checked against independent DuckDB SQL
over the same tables, on the regular tables and on the odd copy (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from tabularis.plans import drift, feeds, history, patients, pending, profiles, quality, retraining, screening, trees
from tests.conftest import assert_same_rows, folder

CASES = [
    (screening.latest_screening_versions, screening.LATEST_SCREENING_VERSIONS_SQL),
    (screening.validate_screenings, screening.VALIDATE_SCREENINGS_SQL),
    (screening.cast_text_int, screening.CAST_TEXT_INT_SQL),
    (screening.cast_numeric_int, screening.CAST_NUMERIC_INT_SQL),
    (screening.impute_mean, screening.IMPUTE_MEAN_SQL),
    (screening.index_categories, screening.INDEX_CATEGORIES_SQL),
    (screening.prepare_stroke_features, screening.PREPARE_STROKE_FEATURES_SQL),
    (screening.assemble_features, screening.ASSEMBLE_FEATURES_SQL),
    (screening.train_test_split, screening.TRAIN_TEST_SPLIT_SQL),
    (trees.index_label, trees.INDEX_LABEL_SQL),
    (quality.screening_quality_report, quality.SCREENING_QUALITY_REPORT_SQL),
    (quality.stroke_rate_by_region, quality.STROKE_RATE_BY_REGION_SQL),
    (pending.latest_followup_outcomes, pending.LATEST_FOLLOWUP_OUTCOMES_SQL),
    (history.site_feed_latency, history.SITE_FEED_LATENCY_SQL),
    (history.patient_revisit_history, history.PATIENT_REVISIT_HISTORY_SQL),
    (history.screening_corrections, history.SCREENING_CORRECTIONS_SQL),
    (drift.feature_drift_report, drift.FEATURE_DRIFT_REPORT_SQL),
    (retraining.build_retraining_set, retraining.BUILD_RETRAINING_SET_SQL),
    (patients.stroke_free_survival, patients.STROKE_FREE_SURVIVAL_SQL),
    (patients.fill_bmi_from_history, patients.FILL_BMI_FROM_HISTORY_SQL),
    (feeds.site_feed_outages, feeds.SITE_FEED_OUTAGES_SQL),
    (profiles.frequent_risk_profiles, profiles.FREQUENT_RISK_PROFILES_SQL),
    (screening.reload_csv_export, screening.RELOAD_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    path = folder(scale)
    # Interpolated quantiles differ in the last bits.
    assert_same_rows(query(spark, path), sql, path, 6 if query is history.site_feed_latency else 9)
