"""Every job with reference SQL agrees with it on the small and the odd tables."""

import os

import pytest

from lodgeflow.plans import queries, reference_sql
from tests.oracle import compare

NAMES = [n.lower() for n in dir(reference_sql)
         if n.isupper() and not n.startswith("_") and n.lower() != "quarantine"
         and hasattr(queries, n.lower())]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_jobs_match_reference_sql(spark, dataset):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    failures = {}
    for name in NAMES:
        problems = compare(getattr(queries, name)(spark, folder), folder,
                           getattr(reference_sql, name.upper()))
        if problems:
            failures[name] = problems
    assert not failures, failures


def test_ordered_reports_come_sorted(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ["monthly_occupancy", "payments_by_month", "current_occupancy"]:
        rows = getattr(queries, name)(spark, folder).collect()
        keys = [tuple(r)[:2] for r in rows]
        assert keys == sorted(keys)
    cost = [r.repair_cost for r in queries.maintenance_cost(spark, folder).collect()]
    assert cost == sorted(cost, reverse=True)
    busy = [r.requests_count for r in queries.maintenance_completion(spark, folder).collect()]
    assert busy == sorted(busy, reverse=True)


def test_approximate_occupancy_is_within_five_percent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    exact = {(r.dorm_name, r.room_type_name): r
             for r in queries.current_occupancy(spark, folder).collect()}
    approx = queries.approx_current_occupancy(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.dorm_name, r.room_type_name)]
        for est, true in [(r.rooms_estimate, e.rooms_count), (r.active_estimate,
                                                             e.active_assignments)]:
            assert abs(est - true) <= 0.05 * true
            assert (est == 0) == (true == 0)
        assert r.total_beds == e.total_beds
