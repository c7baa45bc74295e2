"""Batches taken back, against the load done row by row, and damage learned from known rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from sparkwrangle.plans import hr, loads
from sparkwrangle.plans.assignments import split_days
from sparkwrangle.plans.undo import VALUES, undo_batch
from tests.test_employee_load import STAGED, sequential_load


def check_undo(spark, staged, stored, departments, batch):
    rows = [r.asDict() for r in staged.collect()]
    ids, known = ({r[0] for r in df.collect()} for df in (stored.select("employee_id"), departments.select("department_id")))
    full, accepted, _, _ = sequential_load(ids, rows, known)
    batch = min((b for b, ok in accepted.items() if ok), default=None) if batch is None else batch
    left, still, _, _ = sequential_load(ids, [r for r in rows if r["batch_id"] != batch], known)
    found = undo_batch(staged, stored, departments, batch)
    want = {k: ("replaced", *left[k][1:]) if k in left else ("removed", *[None] * len(VALUES))
            for k in full if left.get(k) != full[k]}
    got = found.changes.collect()
    assert {r.employee_id: (r.change, *[r[c] for c in VALUES]) for r in got} == want and len(got) == len(want)
    sent = {(r["batch_id"], r["employee_id"]) for r in rows}
    assert all((r.source_batch, r.employee_id) in sent for r in got if r.change == "replaced")
    assert {r.batch_id for r in found.rejected.collect()} == {b for b, ok in accepted.items() if ok and b != batch and not still[b]}
    assert found.employees.count() == len(ids) + len(left)
    again = undo_batch(staged, stored, departments, batch, undone=[batch])
    assert again.changes.isEmpty() and again.rejected.isEmpty()
    assert again.employees.exceptAll(found.employees).isEmpty() and found.employees.exceptAll(again.employees).isEmpty()
    return want, found


def test_undo_equals_a_load_without_the_batch(spark, sf001):
    staged = loads.staged_employee_feed(spark, sf001)
    want, _ = check_undo(spark, staged, hr.employees(spark, sf001), hr.departments(spark, sf001), None)
    assert {w[0] for w in want.values()} == {"removed", "replaced"}


def test_undo_can_reject_a_later_batch(spark):
    # Batch 2 sends an unknown department for a person whom batch 1 had added, so it depends on batch 1.
    rows = [(1, 1, 10, "A", 5), (2, 2, 10, "A", 99), (3, 2, 11, "B", 5), (4, 3, 11, "C", 5), (5, 3, 10, "A", 5)]
    staged = spark.createDataFrame([(s, b, e, n, "P", dt.date(2020, 1, 1), 70000, d, False) for s, b, e, n, d in rows], STAGED)
    stored = spark.createDataFrame([], hr.EMPLOYEE_SCHEMA)
    want, found = check_undo(spark, staged, stored, spark.createDataFrame([(5,)], "department_id int"), 1)
    assert [r.batch_id for r in found.rejected.collect()] == [2] and set(want) == {11}


def test_undo_without_an_accepted_batch(spark):
    staged = spark.createDataFrame([(1, 1, None, "A", "P", None, 1, 5, False)], STAGED)
    found = undo_batch(staged, spark.createDataFrame([], hr.EMPLOYEE_SCHEMA), spark.createDataFrame([(5,)], "department_id int"))
    assert found.changes.isEmpty() and found.employees.isEmpty() and found.rejected.isEmpty()


def test_split_days_equal_a_walk_over_days(spark):
    pick = random.Random(4)
    day = dt.date(2024, 1, 1)
    rows = [(pick.randrange(4), p, a := pick.randrange(40), a + pick.randrange(-2, 30)) for p in range(30)]
    want = {}
    for person in range(4):
        for d in range(80):
            on = [p for who, p, a, b in rows if who == person and a <= d < b]
            for p in on:
                want[p] = want.get(p, 0) + 1 / len(on)
    periods = spark.createDataFrame([(w, p, day + dt.timedelta(a), day + dt.timedelta(b)) for w, p, a, b in rows],
                                    "person int, project int, begin date, finish date")
    got = {r.project: r.days for r in split_days(periods).groupBy("project").agg(F.sum("days").alias("days")).collect()}
    assert got == pytest.approx(want)
