"""Project and department upserts against a row-by-row upsert in plain Python."""

from sparkwrangle.plans import loads
from sparkwrangle.plans.staging import stage_project_rows
from sparkwrangle.sources.tables import read_table

REQUIRED = ["project_name", "project_type", "start_date", "budget"]


def sequential_project_upsert(stored, staged):
    table = {r["project_name"]: dict(r) for r in stored}
    by_batch = {}
    for r in {r["seq"]: r for r in staged}.values():
        by_batch.setdefault(r["batch_id"], []).append(r)
    for b in sorted(by_batch):
        rows = sorted(by_batch[b], key=lambda r: r["seq"])
        if any(r[c] is None for r in rows for c in REQUIRED):
            continue
        for r in rows:
            old = table.get(r["project_name"], {})
            table[r["project_name"]] = dict(old, **{k: r[k] for k in
                                                   ("project_name", "project_type", "start_date",
                                                    "end_date", "budget")})
    return table


def test_load_projects_equals_sequential_upsert(spark, sf01):
    stored = [r.asDict() for r in read_table(spark, sf01, "projects").collect()]
    staged = [r.asDict() for r in stage_project_rows(read_table(spark, sf01, "project_feed")).collect()]
    want = sequential_project_upsert(stored, staged)
    got = {r.project_name: r.asDict() for r in loads.load_projects(spark, sf01).collect()}
    assert set(got) == set(want)
    cols = ["project_type", "start_date", "end_date", "budget"]
    assert all([got[n][c] for c in cols] == [want[n][c] for c in cols] for n in want)
    stored_ids = {r["project_name"]: r["project_id"] for r in stored}
    assert all(got[n]["project_id"] == i for n, i in stored_ids.items())
    new_ids = [got[n]["project_id"] for n in got if n not in stored_ids]
    assert len(set(new_ids)) == len(new_ids)
    assert min(new_ids) > max(stored_ids.values())


def test_seed_departments_equals_sequential_upsert(spark, sf01):
    target = {r.department_name: r.asDict() for r in read_table(spark, sf01, "departments").collect()}
    feed = sorted({r.seq: r.asDict() for r in read_table(spark, sf01, "department_feed").collect()}.values(),
                  key=lambda r: r["seq"])
    want = {k: dict(v) for k, v in target.items()}
    if not any(r[c] is None for r in feed for c in ("department_name", "location", "budget")):
        for r in feed:
            old = want.get(r["department_name"], {})
            want[r["department_name"]] = dict(old, department_name=r["department_name"],
                                              location=r["location"], budget=r["budget"])
    got = {r.department_name: r.asDict() for r in loads.seed_departments(spark, sf01).collect()}
    assert set(got) == set(want)
    assert all((got[n]["location"], got[n]["budget"]) == (want[n]["location"], want[n]["budget"]) for n in want)
    assert all(got[n]["department_id"] == target[n]["department_id"] for n in target)
    ids = [v["department_id"] for v in got.values()]
    assert len(set(ids)) == len(ids)


def test_rejected_seed_batch_changes_nothing(spark, tmp_path, sf01):
    d = tmp_path / "tables"
    d.mkdir()
    read_table(spark, sf01, "departments").write.parquet(str(d / "departments.parquet"))
    # A made-up seed batch with one row lacking a location.
    spark.createDataFrame([(1, "New Dept", None, 5), (2, "Other Dept", "X", 7)],
                          "seq long, department_name string, location string, budget int") \
        .write.parquet(str(d / "department_feed.parquet"))
    got = sorted(map(tuple, loads.seed_departments(spark, str(d)).collect()))
    want = sorted(map(tuple, read_table(spark, sf01, "departments").collect()))
    assert got == want
