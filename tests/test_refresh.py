"""Whole flows, name groups, benchmark pay and merged matrices against plain versions."""

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkwrangle.operators.clean import clean_records
from sparkwrangle.operators.effects import fit_effects
from sparkwrangle.operators.keyed import upsert
from sparkwrangle.operators.prefix import with_previous
from sparkwrangle.plans import assignments, benchmark, hr, loads, matrices, names, refresh, reports
from tests.helpers import canon


def rows(df):
    return canon(map(tuple, df.collect()))


def test_new_ids_pass_over_taken_ones(spark):
    target = spark.createDataFrame([(1, "a", 1), (4, "b", 1)], "id int, name string, v int")
    batch = spark.createDataFrame([(k, name, 2) for k, name in enumerate("bcdef")], "seq bigint, name string, v int")
    taken = spark.createDataFrame([(5,), (7,), (7,), (2,), (None,), (2**31 - 1,)], "ref int")
    got = {r.name: r.id for r in upsert(target, batch, "name", "id", "seq", taken=taken).collect()}
    assert got == {"a": 1, "b": 4, "c": 6, "d": 8, "e": 9, "f": 10}
    assert upsert(target, batch.limit(0), "name", "id", "seq", taken=taken).count() == 2


def test_employee_analysis_writes_every_step(spark, sf001, tmp_path):
    root = str(tmp_path / "run")
    features = refresh.refresh_employee_analysis(spark, sf001, root)
    read = lambda name: spark.read.parquet(f"{root}/{name}")
    employees, departments = read("employees"), read("departments")
    assert rows(employees) == rows(loads.load_employees(spark, sf001))
    assert rows(departments.drop("department_id")) == rows(loads.seed_departments(spark, sf001).drop("department_id"))
    old = hr.departments(spark, sf001)
    sent = loads.staged_employee_feed(spark, sf001).select("department_id").union(hr.employees(spark, sf001).select("department_id"))
    assert departments.join(old, "department_id", "left_anti").join(sent, "department_id").count() == 0
    cleaned = clean_records(hr.join_departments(employees, departments))
    assert rows(features.select(*cleaned.columns)) == rows(cleaned)
    assert features.columns[-3:] == ["start_year", "years_of_service", "salary_scaled"]
    assert {r.stage: r.rows for r in read("employee_counts").collect()} == {
        "before": hr.employees(spark, sf001).count(), "after": employees.count()}
    assert rows(read("rejected_employee_batches")) == rows(loads.find_bad_rows(spark, sf001))
    assert rows(read("salary_by_department_and_position")) == rows(reports.department_matrix(cleaned))
    assert read("salary_by_position_and_year").count() > 0
    missing = {(r.stage, r.column_name): r.null_count for r in read("null_counts").collect()}
    assert missing["raw", "salary"] > 0 and missing["clean", "salary"] == 0


def test_project_staffing_equals_the_loads_by_hand(spark, sf001, tmp_path):
    got = refresh.refresh_project_staffing(spark, sf001, str(tmp_path / "run")).toPandas()
    employees, projects = (load(spark, sf001).toPandas() for load in (loads.load_employees, loads.load_projects))
    feed = spark.read.parquet(f"{sf001}/assignment_feed.parquet").toPandas().sort_values("seq")
    stored = set(hr.projects(spark, sf001).toPandas().project_id)
    kept = feed[feed.employee_id.isin(employees.employee_id) & feed.project_id.isin(stored)]
    kept = kept.drop_duplicates(["employee_id", "project_id"]).merge(projects[["project_id", "project_name", "budget"]], on="project_id")
    want = kept.merge(employees[["employee_id", "name", "salary"]], on="employee_id")
    plain = lambda df, budget: sorted(map(repr, df[["employee_id", "project_name", budget, "name", "salary", "role_on_project"]]
                                          .astype(object).where(lambda d: d.notna(), None).values.tolist()))
    assert plain(got, "project_budget") == plain(want, "budget")
    arrived = set(employees.employee_id) - set(hr.employees(spark, sf001).toPandas().employee_id)
    assert arrived & set(got.employee_id)
    held = spark.read.parquet(str(tmp_path / "run/assignments/quarantine"))
    assert held.count() == len(feed.drop_duplicates("seq")) - len(feed.drop_duplicates("seq")[lambda d: d.employee_id.isin(
        employees.employee_id) & d.project_id.isin(stored)])


def test_alike_names(spark):
    found = ["Data  Lab", "data lab", " DATA\tLAB ", "Datalab", "data-lab", "Été", "été ", "ete", "x", "X", None]
    stored = ["data lab", "Data  Lab", "x", "gone"]
    table = spark.createDataFrame([(n, k) for k, n in enumerate(found)], "name string, budget int")
    groups = {}
    for n in found[:-1]:
        groups.setdefault(re.sub(r"\s+", " ", n.strip()).lower(), []).append(n)
    want = {n: min([m for m in g if m in stored] or g) for g in groups.values() if len(g) > 1 for n in g}
    got = names.alike_names(table, spark.createDataFrame([(n,) for n in stored], "name string"), "name").collect()
    assert {r.name: r.keep_name for r in got} == want and len(got) == len(want)


def test_duplicate_names_after_load(spark, sf01):
    got = names.duplicate_names_after_load(spark, sf01).toPandas()
    for table, load, key in (("departments", loads.seed_departments, "department_name"), ("projects", loads.load_projects, "project_name")):
        loaded = load(spark, sf01).toPandas().set_index(key)
        part = got[got.table_name == table]
        canonical = pd.Series({n: re.sub(r"\s+", " ", n.strip()).lower() for n in loaded.index})
        assert len(part) and set(part.name) == set(canonical.index[canonical.duplicated(keep=False)])
        assert part.budget.tolist() == loaded.loc[part.name].budget.tolist()


@pytest.mark.parametrize("kind", ["mixed", "chain", "explained"])
def test_effects_equal_least_squares(spark, kind):
    pick = np.random.default_rng(3)
    a = pick.integers(0, 12, 600) if kind != "chain" else np.arange(600) // 10
    b = pick.integers(0, 9, 600) if kind != "chain" else (np.arange(600) + 5) // 10  # each label meets two others only
    x = pick.normal(5, 3, 600).round(2) if kind != "explained" else a * 2.0 + b
    y = (1000 * a - 300 * b + 77 * x + pick.normal(0, 500, 600)).round().astype(int)
    data = [(str(i) if i else None, int(j) if j else None, float(v), int(w)) for i, j, v, w in zip(a, b, x, y)]
    df = spark.createDataFrame([(k, *row) for k, row in enumerate(data)] + [(600, "new", 3, 1.0, 5), (601, "1", 1, None, None)][:0 if kind != "mixed" else 2],
                               "k int, a string, b int, x double, y int")
    got = {r.k: r.fitted for r in fit_effects(df, "a", "b", "x", "y").collect()}
    if kind == "mixed":
        assert got[601] is None and got[600] == pytest.approx(5)
    design = np.column_stack([a[:, None] == np.unique(a), b[:, None] == np.unique(b), x]).astype(float)
    want = design @ np.linalg.lstsq(design, y.astype(float), rcond=1e-12)[0]
    assert np.allclose([got[k] for k in range(600)], want, rtol=1e-8, atol=1e-5)


def test_salary_benchmark_keeps_totals(spark, sf01):
    got = benchmark.salary_benchmark(spark, sf01).toPandas()
    assert len(got) == hr.cleaned_employees(spark, sf01).where("not has_any_issue").count()
    for key in ("position", "department_name"):
        sums = got.groupby(key, dropna=False)[["salary", "expected_salary"]].sum()
        assert np.allclose(sums.salary, sums.expected_salary, rtol=1e-9)


def test_previous_and_highest(spark):
    pick = np.random.default_rng(1)
    values = [None if v < 5 else int(v) for v in pick.integers(0, 100, 500)]
    df = spark.createDataFrame(list(enumerate(values)), "k int, v int").repartition(7)
    got = with_previous(df, "k", "v").orderBy("k").collect()
    for k, row in enumerate(got):
        assert row.previous == (values[k - 1] if k else None)
        assert row.highest == max((v for v in values[:k] if v is not None), default=None)
    assert with_previous(df.limit(0), "k", "v").count() == 0


def test_late_events_do_not_depend_on_file_order(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/assignment_feed.parquet")
    feed.orderBy(F.hash("seq")).write.parquet(str(tmp_path / "assignment_feed.parquet"))
    assert rows(assignments.assignment_late_events(spark, str(tmp_path))) == rows(assignments.assignment_late_events(spark, sf001))


def test_updated_matrices_equal_new_ones(spark, sf001, tmp_path):
    got = matrices.update_salary_matrices(spark, sf001, str(tmp_path / "run"))
    loaded = hr.join_departments(loads.load_employees(spark, sf001), hr.departments(spark, sf001))
    cleaned = hr.add_features(clean_records(loaded), dt.date(2026, 1, 1))
    want = [("department_position", *r) for r in reports.department_matrix(cleaned).collect()] \
        + [("position_year", r[0], str(r[1]), r[2]) for r in reports.year_matrix(cleaned).collect()]
    assert rows(got) == canon(want)
    again = matrices.SalaryTotals.read(spark, str(tmp_path / "run/updated"))
    nobody = matrices.SalaryTotals.of(loaded.limit(0))
    assert rows(again.plus(nobody).matrices()) == canon(want)
