import pytest
from comparison import assert_same_rows

from dramwatch import jobs
from dramwatch.plans import reports

CASES = [
    ("fleet_error_rates", reports.FLEET_ERROR_RATES_SQL),
    ("error_cube_by_cohort", reports.ERROR_CUBE_BY_COHORT_SQL),
    ("failure_rate_by_cohort", reports.FAILURE_RATE_BY_COHORT_SQL),
    ("hourly_error_profile", reports.HOURLY_ERROR_PROFILE_SQL),
    ("top_noisy_servers", reports.TOP_NOISY_SERVERS_SQL),
    ("unknown_error_codes", reports.UNKNOWN_ERROR_CODES_SQL),
    ("decode_mce_status", reports.DECODE_MCE_STATUS_SQL),
    ("kernel_message_templates", reports.KERNEL_MESSAGE_TEMPLATES_SQL),
    ("duplicate_ticket_groups", reports.DUPLICATE_TICKET_GROUPS_SQL),
    ("retired_server_activity", reports.RETIRED_SERVER_ACTIVITY_SQL),
    ("resolve_server_keys", reports.RESOLVE_SERVER_KEYS_SQL),
    ("data_quality_report", reports.DATA_QUALITY_REPORT_SQL),
    ("ingestion_lag_percentiles", reports.INGESTION_LAG_PERCENTILES_SQL),
    ("dimm_fault_modes", reports.DIMM_FAULT_MODES_SQL),
    ("unified_error_timeline", reports.UNIFIED_ERROR_TIMELINE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, root01, name, sql):
    df = getattr(jobs, name)(spark, root01)
    assert_same_rows(df, root01, sql)
