"""Series jobs against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from isotherm.plans import series as S
from isotherm.sources import readings as rd
from tests.oracle import assert_same

CASES = [
    (S.daily_series_job, rd.DAILY_SERIES_SQL),
    (S.lag_features_job, S.LAG_FEATURES_SQL),
    (S.drop_incomplete_job, S.DROP_INCOMPLETE_SQL),
    (S.to_supervised_job, S.TO_SUPERVISED_SQL),
    (S.sliding_matrix_job, S.SLIDING_MATRIX_SQL),
    (S.chrono_split_job, S.CHRONO_SPLIT_SQL),
    (S.assign_batches_job, S.ASSIGN_BATCHES_SQL),
    (S.latest_window_job, S.LATEST_WINDOW_SQL),
    (S.fit_minmax_global_job, S.FIT_MINMAX_GLOBAL_SQL),
    (S.fit_minmax_per_column_job, S.FIT_MINMAX_PER_COLUMN_SQL),
    (S.scale_minmax_job, S.SCALE_MINMAX_SQL),
    (S.inverse_scale_job, S.INVERSE_SCALE_SQL),
    (S.mean_abs_error_job, S.MEAN_ABS_ERROR_SQL),
    (S.mean_signed_error_job, S.MEAN_SIGNED_ERROR_SQL),
    (S.window_mean_backtest_job, S.WINDOW_MEAN_BACKTEST_SQL),
    (S.validation_loss_job, S.VALIDATION_LOSS_SQL),
    (S.actual_vs_predicted_job, S.ACTUAL_VS_PREDICTED_SQL),
    (S.preview_series_job, S.PREVIEW_SERIES_SQL),
    (S.series_profile_job, S.SERIES_PROFILE_SQL),
    (S.date_gaps_job, S.DATE_GAPS_SQL),
    (S.impossible_readings_job, S.IMPOSSIBLE_READINGS_SQL),
    (S.reading_revisions_job, S.READING_REVISIONS_SQL),
    (S.global_daily_series_job, S.GLOBAL_DAILY_SERIES_SQL),
    (S.city_daily_series_job, S.CITY_DAILY_SERIES_SQL),
    (S.city_lag_features_job, S.CITY_LAG_FEATURES_SQL),
    (S.station_coverage_job, S.STATION_COVERAGE_SQL),
    (S.long_series_lags_job, S.LONG_SERIES_LAGS_SQL),
    (S.quarantine_readings_job, rd.QUARANTINE_READINGS_SQL),
    (S.ingest_readings_job, rd.CURATED_READINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_series_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)
