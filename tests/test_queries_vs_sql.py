"""Every query that SQL can state, against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cabflow.plans import (
    analytics,
)
from cabflow.streaming import audit
from tests.conftest import duck_for


ORDERED = [
    (analytics.max_tip_by_day_from_tables, analytics.MAX_TIP_BY_DAY_SQL),
    (analytics.top_destinations_from_tables, analytics.TOP_DESTINATIONS_SQL),
    (analytics.costliest_routes_from_tables, analytics.COSTLIEST_ROUTES_SQL),
]


@pytest.mark.parametrize("query,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_sorted_results_keep_their_order(spark, sf001, query, sql):
    rows = [tuple(r) for r in query(spark, sf001).collect()]
    expected = [tuple(r) for r in duck_for(sf001).execute(sql).fetchall()]
    assert [r[0] for r in rows] == [r[0] for r in expected]
