"""Role conflicts and concurrent projects: results on small tables, and what their plans gather."""

import contextlib
import datetime as dt
import io
import re

from sparkwrangle.plans.assignments import assignment_role_conflicts, peak_concurrent_projects


def plan_of(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_role_conflicts_gather_text_of_conflicting_pairs_only(spark, tmp_path):
    rows = [(1, 1, 1, "Lead"), (2, 1, 1, "Lead"), (3, 1, 2, "Lead"), (4, 1, 2, None), (4, 1, 2, None), (5, 2, 1, None), (6, 2, 1, None),
            (7, 3, 1, "lead"), (8, 3, 1, "Lead"), (9, 3, 1, "lead"), (10, None, 1, "a"), (11, None, 1, "b")]
    spark.createDataFrame(rows, "seq long, employee_id long, project_id long, role_on_project string") \
        .write.parquet(f"{tmp_path}/assignment_feed.parquet")
    found = assignment_role_conflicts(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2, 2, "Lead", None), (3, 1, 3, 2, "lead", "lead")]
    assert "LeftSemi" in plan_of(found)


def test_concurrent_projects_are_counted_without_grouping_days(spark, tmp_path):
    day = dt.date
    tables = {
        "employees": ([(k, "A", "B", day(2020, 1, 1), 1, 1, False) for k in (1, 2, 3)],
                      "employee_id long, name string, position string, start_date date, salary int, department_id int, is_dirty boolean"),
        "projects": ([(1, "a", "t", day(2020, 1, 1), day(2020, 1, 9), 1), (2, "b", "t", day(2020, 1, 10), None, 1),
                      (3, "c", "t", day(2020, 1, 9), day(2020, 1, 10), 1), (4, "d", "t", day(2020, 2, 2), day(2020, 2, 1), 1)],
                     "project_id int, project_name string, project_type string, start_date date, end_date date, budget int"),
        "assignment_feed": ([(n, e, p, "Lead", dt.datetime(2025, 1, 1)) for n, (e, p) in enumerate(
            [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (2, 3), (3, 4)])],
            "seq long, employee_id long, project_id long, role_on_project string, assigned_at timestamp")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = peak_concurrent_projects(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(1, 1, day(2020, 1, 1)), (2, 2, day(2020, 1, 9))]
    assert not re.search(r"Aggregate\(keys=\[[^\]]*\bday#", plan_of(found))
