import datetime as dt

import pytest
from helpers import history

from launchpulse.operators.timeseries import (
    resample_mean,
    retention_metrics,
    temporal_patterns,
    trend_slope,
    weekly_seasonality,
    zscore_anomalies,
)


def _series(spark, values, start=dt.datetime(2024, 1, 1), step=dt.timedelta(days=1), app_id=1):
    return history(spark, [
        {"app_id": app_id, "name": f"T{app_id}", "timestamp": start + i * step, "player_count": v}
        for i, v in enumerate(values)
    ])


def test_retention_examples(spark):
    r = retention_metrics(_series(spark, [100, 200, 50])).first()
    assert (r["retention_percentage"], r["peak_retention_percentage"]) == (50.0, 25.0)
    r = retention_metrics(_series(spark, [0, 200, 50])).first()
    assert (r["retention_percentage"], r["peak_retention_percentage"]) == (0.0, 0.0)
    r = retention_metrics(_series(spark, [None, 200, 50])).first()
    assert (r["retention_percentage"], r["peak_retention_percentage"]) == (0.0, 0.0)
    r = retention_metrics(_series(spark, [100, 200, None])).first()
    assert r["retention_percentage"] is None and r["data_points"] == 3
    assert retention_metrics(_series(spark, [5])).count() == 0


def test_temporal_daily(spark):
    r = temporal_patterns(_series(spark, [10, 20, 30, 40, 50, 60, 70]), "D").first()
    assert r["trend_slope"] == pytest.approx(10)
    assert r["seasonal_strength"] == 0
    assert r["average_player_count"] == pytest.approx(40)
    assert r["std_dev"] == pytest.approx(21.602469, rel=1e-6)
    assert r["coefficient_of_variation"] == pytest.approx(0.540062, rel=1e-5)


def test_seasonality_over_fourteen_days(spark):
    h = history(spark, [{"app_id": 1, "timestamp": dt.datetime(2024, 1, d), "player_count": 10} for d in range(1, 7)]
                + [{"app_id": 1, "timestamp": dt.datetime(2024, 1, 14), "player_count": 80}])
    assert weekly_seasonality(h).first()["seasonal_strength"] == pytest.approx(1.322876, rel=1e-6)
    assert trend_slope(h).first()["trend_slope"] == pytest.approx(5.384615, rel=1e-6)


def test_monthly_slope_and_bins(spark):
    h = history(spark, [{"app_id": 1, "timestamp": dt.datetime(2024, 1, d), "player_count": 10} for d in range(1, 7)]
                + [{"app_id": 1, "timestamp": dt.datetime(2024, 2, 1), "player_count": 39}])
    assert trend_slope(h, "M").first()["trend_slope"] == pytest.approx(1.0)
    bins = [r["bin"] for r in resample_mean(h, "M").orderBy("bin").collect()]
    assert bins == [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    weeks = resample_mean(h, "W").orderBy("bin").collect()
    assert weeks[0]["bin"] == dt.date(2024, 1, 7)
    assert [w["rows"] for w in weeks] == [6, 0, 0, 0, 1]
    with pytest.raises(ValueError):
        resample_mean(h, "Q")


def test_zscore_cases(spark):
    rows = zscore_anomalies(_series(spark, [10] * 10 + [120])).collect()
    assert len(rows) == 1 and rows[0]["type"] == "spike"
    assert rows[0]["z_score"] == pytest.approx(3.015113, rel=1e-6)
    assert zscore_anomalies(_series(spark, [10] * 9 + [120])).count() == 0
    assert zscore_anomalies(_series(spark, [7] * 20)).count() == 0
