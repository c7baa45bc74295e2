"""The set-based employee load equals applying the batches one by one."""

import os
import tempfile

import pytest

from sparkwrangle.plans import loads
from sparkwrangle.plans.employee_load import EMPLOYEE_COLUMNS, resolve_employee_batches, summarize_bad_rows
from sparkwrangle.plans.staging import stage_employee_rows
from sparkwrangle.sources.tables import read_table

STAGED = ("seq bigint, batch_id bigint, employee_id bigint, name string, position string, "
          "start_date date, salary int, department_id int, is_dirty boolean")


def sequential_load(stored_ids, rows, dept_ids):
    """Apply batches in batch_id order exactly as the rules say, one row at a time."""
    table = set(stored_ids)
    stored = set(stored_ids)
    inserted, accepted, bad, report = {}, {}, {}, {}
    by_batch = {}
    for r in {r["seq"]: r for r in rows}.values():
        by_batch.setdefault(r["batch_id"], []).append(r)
    for b in sorted(by_batch):
        seen, add, bad_rows = set(), [], []
        for r in sorted(by_batch[b], key=lambda r: r["seq"]):
            e = r["employee_id"]
            if e is None:
                bad_rows.append((r["seq"], "null_key"))
                continue
            if e in table or e in seen:
                continue
            seen.add(e)
            if r["department_id"] is not None and r["department_id"] not in dept_ids:
                bad_rows.append((r["seq"], "unknown_department"))
            add.append(r)
        accepted[b] = not bad_rows
        report[b] = dict(distinct=len(by_batch[b]), null_keys=sum(r["employee_id"] is None for r in by_batch[b]),
                         repeats=sum(1 for r in by_batch[b] if r["employee_id"] is not None) - len(
                             {r["employee_id"] for r in by_batch[b] if r["employee_id"] is not None}),
                         stored=len({r["employee_id"] for r in by_batch[b] if r["employee_id"] in stored}),
                         inserted=0 if bad_rows else len(add))
        if bad_rows:
            ordered = sorted(by_batch[b], key=lambda r: r["seq"])
            first = min(bad_rows)
            index = [r["seq"] for r in ordered].index(first[0])
            bad[b] = (len(bad_rows), first[0], index, first[1])
        else:
            for r in add:
                table.add(r["employee_id"])
                inserted[r["employee_id"]] = tuple(r[c] for c in EMPLOYEE_COLUMNS)
    return inserted, accepted, bad, report


def check(spark, staged_df, stored_df, dept_df):
    rows = [r.asDict() for r in staged_df.collect()]
    stored_ids = [r.employee_id for r in stored_df.select("employee_id").collect()]
    dept_ids = {r.department_id for r in dept_df.collect()}
    want_inserted, want_accepted, want_bad, want_report = sequential_load(stored_ids, rows, dept_ids)
    res = resolve_employee_batches(staged_df, stored_df, dept_df)
    got_inserted = {r.employee_id: tuple(r) for r in res.inserted.collect()}
    got_accepted = {r.batch_id: r.accepted for r in res.batches.collect()}
    got_bad = {r.batch_id: (r.bad_rows, r.first_bad_seq, r.first_bad_index, r.reason)
               for r in summarize_bad_rows(res.bad_rows, staged_df).collect()}
    assert got_accepted == want_accepted
    assert got_inserted == want_inserted
    assert got_bad == want_bad
    got_report = {r.batch_id: dict(distinct=r.distinct_rows, null_keys=r.null_keys, repeats=r.repeated_ids,
                                   stored=r.stored_ids, inserted=r.inserted) for r in res.report.collect()}
    assert got_report == want_report
    return res


def row(seq, batch, e, dept, name="n"):
    return (seq, batch, e, name, "p", None, 70000, dept, False)


def test_chained_batches(spark):
    # Batch 1 is broken by a NULL key, so id 10 is not inserted there; batch 2 sends id 10
    # with an unknown department (bad, rejected); batch 3 inserts id 10 properly; batch 4
    # sends id 10 with an unknown department again, but now 10 is stored: it is skipped.
    # Batch 5 depends on batch 4 through id 11.
    rows = [
        row(1, 1, 10, 1), row(2, 1, None, 1),
        row(3, 2, 10, 99), row(4, 2, 12, 1),
        row(5, 3, 10, 1), row(6, 3, 11, 1),
        row(7, 4, 10, 99), row(8, 4, 11, 99), row(9, 4, 13, 1),
        row(10, 5, 11, 99), row(11, 5, 14, 1),
        row(12, 6, 15, 1), row(12, 6, 15, 1), row(13, 6, 15, 99),
        row(14, 7, 1, 99),
    ]
    staged = spark.createDataFrame(rows, STAGED)
    stored = spark.createDataFrame([(1,)], "employee_id bigint")
    depts = spark.createDataFrame([(1,)], "department_id int")
    res = check(spark, staged, stored, depts)
    accepted = {r.batch_id: r.accepted for r in res.batches.collect()}
    assert accepted == {1: False, 2: False, 3: True, 4: True, 5: True, 6: True, 7: True}


def test_long_dependency_chain(spark):
    # Each batch's fate hangs on the one before it through a shared id.
    rows = [row(1, 0, 100, 99)]
    for b in range(1, 12):
        rows.append(row(2 * b, b, 100 + b - 1, 99))
        rows.append(row(2 * b + 1, b, 100 + b, 99 if b % 3 else 1))
    staged = spark.createDataFrame(rows, STAGED)
    stored = spark.createDataFrame([(1,)], "employee_id bigint")
    depts = spark.createDataFrame([(1,)], "department_id int")
    check(spark, staged, stored, depts)


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_real_feed_matches_sequential_load(spark, request, scale):
    tables = request.getfixturevalue(scale)
    staged = stage_employee_rows(read_table(spark, tables, "employee_feed"))
    check(spark, staged, read_table(spark, tables, "employees"),
          read_table(spark, tables, "departments", ["department_id"]))


def test_load_resume_and_rerun(spark, sf01):
    full = sorted(map(tuple, loads.load_employees(spark, sf01).collect()))
    staged = loads.staged_employee_feed(spark, sf01)
    batches = sorted(r.batch_id for r in staged.select("batch_id").distinct().collect())
    for cut in (batches[len(batches) // 2], batches[0], batches[-1]):
        root = os.path.join(tempfile.mkdtemp(prefix="resume-"), "employees")
        loads.employee_loader(spark, sf01, root).apply(staged, through_batch=cut)
        resumed = loads.employee_loader(spark, sf01, root)
        resumed.apply(staged)
        assert sorted(map(tuple, resumed.read().collect())) == full
        assert resumed.apply(staged) is None
        assert sorted(map(tuple, resumed.read().collect())) == full


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([(1, "a")], "employee_id bigint, name string")
    with pytest.raises(ValueError, match="position, start_date, salary, department_id, is_dirty"):
        stage_employee_rows(df)
