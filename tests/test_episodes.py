import pytest
from comparison import assert_same_rows

from dramwatch import jobs
from dramwatch.plans import episodes, sensors

CASES = [
    ("ce_bursts", episodes.CE_BURSTS_SQL),
    ("ce_storm_episodes", episodes.CE_STORM_EPISODES_SQL),
    ("sensor_gaps", episodes.SENSOR_GAPS_SQL),
    ("rack_failure_clusters", episodes.RACK_FAILURE_CLUSTERS_SQL),
    ("sensor_hourly_resample", sensors.SENSOR_HOURLY_RESAMPLE_SQL),
    ("ce_with_latest_temperature", sensors.CE_WITH_LATEST_TEMPERATURE_SQL),
    ("temperature_error_correlation", sensors.TEMPERATURE_ERROR_CORRELATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root01, name, sql):
    df = getattr(jobs, name)(spark, root01)
    assert_same_rows(df, root01, sql)
