import pytest
from comparison import assert_same_rows

from dramwatch import jobs
from dramwatch.plans import reliability

CASES = [
    ("time_to_first_error", reliability.TIME_TO_FIRST_ERROR_SQL),
    ("survival_after_first_ue", reliability.SURVIVAL_AFTER_FIRST_UE_SQL),
    ("failing_dimm_localization", reliability.FAILING_DIMM_LOCALIZATION_SQL),
    ("repair_effect", reliability.REPAIR_EFFECT_SQL),
    ("ue_precursor_counts", reliability.UE_PRECURSOR_COUNTS_SQL),
    ("server_health_snapshot", reliability.SERVER_HEALTH_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root01, name, sql):
    df = getattr(jobs, name)(spark, root01)
    assert_same_rows(df, root01, sql)
