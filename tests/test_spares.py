import math

import pytest
from comparison import assert_same_rows

from dramwatch import jobs
from dramwatch.plans import spares


@pytest.mark.parametrize("scale", ["root001", "root01"])
def test_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(jobs.plan_spare_stock(spark, root), root, spares.PLAN_SPARE_STOCK_SQL)


@pytest.mark.parametrize("mean", [0, 1e-9, 0.05, 0.06, 3.7, 60, 2000])
def test_poisson_quantile(mean):
    n, total = 0, 0.0
    while (total := total + (math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) if mean else 1)) < 0.95:
        n += 1
    assert spares.poisson_quantile(mean, 0.95) == n
