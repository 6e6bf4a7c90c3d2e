"""The occupancy fact's log of changes: worked by hand, and against a full rebuild after every delivery."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from lodgeflow.plans import fact_updates
from lodgeflow.plans.operational import load_operational, with_parents

d = dt.date
JAN, FEB, MAR, APR, MAY = (d(2024, m, 3) for m in range(1, 6))


def made_up_history(spark):
    # Made-up rows: R2 arrives in February and R1 grows in April; stay S2 moves from May to June's room-month.
    return {
        "rooms": spark.createDataFrame([(JAN, "R1", "D1", 1), (FEB, "R1", "D1", 1), (FEB, "R2", "D1", 2), (APR, "R1", "D1", 4)],
                                       "feed_date date, room_code string, dorm_code string, capacity int"),
        "room_assignments": spark.createDataFrame(
            [(JAN, "S1", "R1", d(2024, 1, 9)), (MAR, "S2", "R2", d(2024, 5, 1)), (MAY, "S2", "R1", d(2024, 6, 1)), (MAY, "S3", "R1", None)],
            "feed_date date, assignment_code string, room_code string, assigned_from date"),
        "payments": spark.createDataFrame(
            [(JAN, "P1", "S1", D("10.00")), (MAR, "P2", "S2", D("5.00")), (MAR, "P1", "S1", D("10.00")), (APR, "P2", "S2", None)]
            + [(MAY, f"Q{k}", "S2", D("1.00")) for k in range(39)],
            "feed_date date, payment_code string, assignment_code string, amount_paid decimal(10,2)"),
    }


def test_changes_worked_by_hand(spark, scratch):
    log = fact_updates.update_fact(made_up_history(spark), scratch)
    assert {tuple(r) for r in fact_updates.changes_by_month(log).collect()} == {
        (JAN, 20240101, 1, 0, 0),
        (FEB, 20240101, 1, 0, 0),
        (MAR, 20240501, 2, 0, 0),
        # R1 grows in both months; P2 loses its amount.
        (APR, 20240101, 0, 1, 0), (APR, 20240501, 0, 2, 0),
        # No stay starts in May any more.  R1's June has 40 move-ins for 4 beds, which does not fit.
        (MAY, 20240501, 0, 0, 2), (MAY, 20240601, 1, 0, 0)}
    assert [(r.feed_date, r.room_code, r.occupied_beds, r.occupancy_rate) for r in log.filter("quarantined").collect()] == [(MAY, "R1", 40, D("1000.00"))]
    june = fact_updates.fact_as_of(log, MAY).filter("date_key = 20240601").collect()
    assert [(r.room_code, r.occupied_beds, r.available_beds) for r in june] == [("R2", 0, 2)]


def test_continued_log_equals_one_run(spark, scratch):
    history = made_up_history(spark)
    whole = fact_updates.update_fact(history, f"{scratch}/whole")
    log = None
    for day in (FEB, APR, MAY, MAY):
        log = fact_updates.update_fact({t: df.filter(F.col("feed_date") <= F.lit(day)) for t, df in history.items()},
                                       f"{scratch}/{day}-{log is None or log.count()}", log)
    assert sorted(log.collect(), key=str) == sorted(whole.collect(), key=str)


def test_no_rows_at_all(spark, scratch):
    log = fact_updates.update_fact({t: df.limit(0) for t, df in made_up_history(spark).items()}, scratch)
    assert log.count() == fact_updates.changes_by_month(log).count() == fact_updates.fact_as_of(log, MAY).count() == 0
