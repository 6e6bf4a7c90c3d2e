"""Stays over time: how full rooms are, under which terms, and who waits for one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.functions import rounded_ratio
from lodgeflow.operators.intervals import as_of_join, covers, levels, split_by_month
from lodgeflow.operators.keys import number_within

C = F.col


def bed_day_occupancy(rooms: DataFrame, dormitories: DataFrame, assignments: DataFrame) -> DataFrame:
    """Occupied beds per month and dormitory name, from every day of every stay.

    ``excess_days`` counts days of stays beyond their room's capacity.  The rate is the
    share of all beds and days that stays within capacity fill.
    """
    homes = rooms.join(dormitories.select("dorm_code", "dorm_name"), "dorm_code").select("room_code", "dorm_name", "capacity")
    months = split_by_month(levels(assignments, "room_code", "assigned_from", "assigned_to"))
    used = (months.join(homes, "room_code").groupBy("month", "dorm_name").agg(
        F.sum(C("level") * C("days")).alias("stay_days"),
        F.sum(F.greatest(C("level") - C("capacity"), F.lit(0)) * C("days")).alias("excess_days")))
    beds = homes.groupBy("dorm_name").agg(F.sum("capacity").alias("beds"))
    days = F.dayofmonth(F.last_day("month"))
    return (used.join(beds, "dorm_name").withColumn("bed_days", (C("beds") * days).cast("long"))
            .select("month", "dorm_name", "stay_days", "excess_days", "bed_days",
                    rounded_ratio((C("stay_days") - C("excess_days")) * 100, C("bed_days"), 2, schemas.RATE).alias("occupancy_rate")))


def stays_by_room_version(assignments: DataFrame, versions: DataFrame) -> DataFrame:
    """Each stay with the terms of its room on the day it began, and the room's price today.

    ``versions`` is the versioned room dimension.  A stay from before the room's first
    version has no terms.
    """
    terms = ["dorm_name", "room_type_name", "capacity", "monthly_price"]
    stays = assignments.select("assignment_code", "room_code", "assigned_from")
    marks = versions.select("room_code", C("effective_start_date").alias("version_start"), "effective_end_date", *terms)
    found = as_of_join(stays, marks, "room_code", "assigned_from", "version_start", ["version_start", "effective_end_date", *terms])
    in_force = C("effective_end_date").isNull() | (C("effective_end_date") >= C("assigned_from"))
    current = versions.filter("is_current").select("room_code", C("monthly_price").alias("current_price"))
    return found.join(current, "room_code", "left").select(
        "assignment_code", "room_code", "assigned_from", *[F.when(in_force, C(c)).alias(c) for c in ["version_start", *terms]], "current_price")


def allocate_rooms(applications: DataFrame, assignments: DataFrame, rooms: DataFrame, as_of: dt.date, location: str) -> DataFrame:
    """A free room of the preferred type for each waiting student, earliest application first.

    Applications and free beds form a queue per room type.  Both queues are numbered by
    many tasks, and the n-th application gets the n-th bed.  Students for whom no bed is
    left have no room_code.  Numbered queues are written under ``location``, a new folder.
    """
    day = F.lit(as_of).cast("date")
    active = assignments.filter(covers("assigned_from", "assigned_to", day))
    housed = applications.join(active.select("application_code"), "application_code", "left_semi").select("student_code")
    waiting = (applications.filter((C("application_status") == "Pending") & (C("application_date") <= day))
               .join(assignments.select("application_code"), "application_code", "left_anti")
               .join(housed, "student_code", "left_anti")
               .groupBy("student_code").agg(F.max(F.struct("application_date", "application_code", "preferred_room_type")).alias("last"))
               .select("student_code", "last.*").withColumnRenamed("preferred_room_type", "room_type_name"))
    taken = active.groupBy("room_code").agg(F.count("*").alias("taken"))
    free = (rooms.filter(C("room_status") == "Available").join(taken, "room_code", "left")
            .withColumn("free", C("capacity") - F.coalesce("taken", F.lit(0))).filter("free > 0"))
    beds = free.select("room_type_name", "room_code", F.explode(F.sequence(F.lit(1).cast("long"), "free")).alias("bed"))
    queue = number_within(waiting, "room_type_name", ["application_date", "application_code"], "queue_position", f"{location}/waiting")
    beds = number_within(beds, "room_type_name", ["room_code", "bed"], "queue_position", f"{location}/beds")
    return queue.join(beds.select("room_type_name", "queue_position", "room_code"), ["room_type_name", "queue_position"], "left").select(
        "student_code", "application_code", "room_type_name", "queue_position", "room_code")
