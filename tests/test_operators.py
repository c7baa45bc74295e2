"""Edge cases of the single operators, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkwrangle.functions import clamp_to_int32, parse_date_text, parse_number_text, title_case_letter_runs
from sparkwrangle.operators import keyed, profile, reshape
from sparkwrangle.operators.clean import (CleaningRules, clean_records, flag_date_range,
                                          flag_numeric_range, impute_median, impute_mode)
from sparkwrangle.operators.constraints import orphans
from sparkwrangle.operators.features import min_max_scale, years_of_service
from sparkwrangle.operators.quantiles import exact_quantiles
from sparkwrangle.operators.synth import dirty_count

D = dt.date


def test_title_case_runs(spark):
    texts = ["ML Engineer", "front-end dev", "o'neil", "3d artist", "\t data  ENGINEER\n",
             "   ", " BI Developer", None, "site-reliability ENGINEER"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(title_case_letter_runs("t")).collect()]
    assert got == ["Ml Engineer", "Front-End Dev", "O'Neil", "3D Artist", "Data  Engineer", "",
                   "Bi Developer", None, "Site-Reliability Engineer"]


def test_number_text(spark):
    texts = ["85000", " 85000 ", "85000.5", "-2.5", "85,000", "85000e0", "n/a", "NaN", "", None,
             "3e9", "0.49999999999999999", "+7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number_text("t")).collect()]
    assert got == [85000.0, 85000.0, 85001.0, -3.0, None, 85000.0, None, None, None, None,
                   3e9, 0.0, 7.0]


def test_date_text(spark):
    texts = ["2021-03-04", " 2021/03/04 ", "2021-03-04T00:00:00", "2021-02-30", "2019-13-01",
             "04.03.2021", "2021-03/04", "", "n/a", None, "2021-03-04T23:59:59.5", "2021-03-04T99:99", "2021-03-04T24:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    assert got == [D(2021, 3, 4), D(2021, 3, 4), D(2021, 3, 4), None, None, None, None, None, None, None,
                   D(2021, 3, 4), None, None]


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(3e9,), (-3e9,), (None,), (5.0,)], "x double")
    got = [r[0] for r in df.select(clamp_to_int32("x")).collect()]
    assert got == [2147483647, -2147483648, None, 5]


def _emp(spark, rows):
    return spark.createDataFrame(rows, "employee_id bigint, name string, position string, "
                                       "start_date date, salary int")


def test_clean_flags_bounds_and_imputation(spark):
    df = _emp(spark, [
        (1, "a", "x", D(2014, 12, 31), 59999),
        (2, "b", "x", D(2015, 1, 1), 60000),
        (3, None, None, D(2024, 12, 31), 200000),
        (4, "d", "   ", D(2025, 1, 1), 200001),
        (5, "e", "Chef", None, None),
    ])
    out = {r.employee_id: r for r in clean_records(df).collect()}
    assert [out[i].issue_invalid_salary for i in range(1, 6)] == [True, False, False, True, False]
    assert [out[i].issue_invalid_start_date for i in range(1, 6)] == [True, False, False, True, False]
    assert out[3].name == "Unknown" and out[3].position == "Unknown"
    assert out[4].position == ""
    # valid salaries 60000 and 200000: median 130000
    assert out[1].salary == 130000 and out[5].salary == 130000
    # valid dates tie once each: the earliest wins
    assert out[1].start_date == D(2015, 1, 1) and out[5].start_date == D(2015, 1, 1)
    assert out[5].has_any_issue and out[5].position == "Chef"


def test_median_is_truncated(spark):
    df = _emp(spark, [(1, "a", "x", D(2020, 1, 1), 60001), (2, "a", "x", D(2020, 1, 1), 60002),
                      (3, "a", "x", D(2020, 1, 1), None), (4, "a", "x", D(2020, 1, 1), 2000000)])
    got = [r.salary for r in clean_records(df).orderBy("employee_id").collect()]
    assert got == [60001, 60002, 60001, 60001]


def test_mode_fallback_and_ties(spark):
    df = _emp(spark, [(1, "a", "x", D(2020, 1, 1), 70000), (2, "a", "x", D(2020, 1, 1), 70000),
                      (3, "a", "x", D(2016, 1, 1), 70000), (4, "a", "x", D(2016, 1, 1), 70000),
                      (5, "a", "x", None, 70000)])
    assert clean_records(df).where("employee_id = 5").first().start_date == D(2016, 1, 1)
    none_valid = _emp(spark, [(1, "a", "x", D(2030, 1, 1), 70000), (2, "a", "x", None, 70000)])
    assert {r.start_date for r in clean_records(none_valid).collect()} == {D(2019, 1, 1)}


def test_no_valid_salary_raises_unless_fallback(spark):
    df = _emp(spark, [(1, "a", "x", D(2020, 1, 1), 5)])
    with pytest.raises(Exception):
        clean_records(df).collect()
    ok = clean_records(df, CleaningRules(numeric_fallback=90000)).first()
    assert ok.salary == 90000


def test_clean_is_idempotent_on_values(spark, sf001):
    from sparkwrangle.plans import hr
    once = hr.cleaned_employees(spark, sf001)
    twice = clean_records(once)
    cols = ["employee_id", "name", "position", "start_date", "salary"]
    assert sorted(once.select(cols).collect()) == sorted(twice.select(cols).collect())
    flags = [c for c in twice.columns if c.startswith("issue_")] + ["has_any_issue"]
    assert twice.where(" OR ".join(flags)).count() == 0


def test_existing_issue_column_counts(spark):
    df = _emp(spark, [(1, "a", "x", D(2020, 1, 1), 70000)]).withColumn("issue_custom", F.lit(True))
    assert clean_records(df).first().has_any_issue


def test_tenure_and_scaling(spark):
    df = spark.createDataFrame([(D(2024, 1, 1),), (D(2030, 1, 1),), (None,)], "start_date date")
    got = [r.years_of_service for r in years_of_service(df, D(2025, 1, 1)).collect()]
    assert got == [1.0, -5.0, None]
    s = spark.createDataFrame([(60000,), (130000,), (200000,), (None,)], "salary int")
    assert [r.salary_scaled for r in min_max_scale(s).collect()] == [0.0, 0.5, 1.0, None]
    c = spark.createDataFrame([(5,), (5,)], "salary int")
    assert [r.salary_scaled for r in min_max_scale(c).collect()] == [0.0, 0.0]


def test_duplicate_count_counts_null_keys_once(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "k int")
    assert profile.duplicate_count(df, ["k"]).first().duplicate_rows == 2


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4)] + [("b", 7.0), ("b", None)],
                               "g string, v double")
    got = {r.g: (r.q25, r.q50, r.q75) for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()}
    assert got == {"a": (1.75, 2.5, 3.25), "b": (7.0, 7.0, 7.0)}


def test_exact_quantiles_match_numpy_on_many_values(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    values = rng.integers(0, 5000, 20000).tolist()
    df = spark.createDataFrame([("x", int(v)) for v in values], "g string, v long").repartition(13)
    got = exact_quantiles(df, "g", "v", [0.1, 0.5, 0.9]).first()
    want = np.quantile(values, [0.1, 0.5, 0.9])
    assert [got.q10, got.q50, got.q90] == pytest.approx(list(want))


def test_matrix_keeps_all_zero_unknown_row(spark):
    df = spark.createDataFrame([(None, "Chef", 90000), ("Security", "Nurse", 70000)],
                               "department_name string, position string, salary int")
    known = F.when(F.col("department_name").isNotNull(), F.col("salary"))
    long = {(r[0], r[1]): r[2] for r in reshape.mean_matrix(
        df, F.coalesce("department_name", F.lit("Unknown")), F.col("position"), known, ["d", "p", "m"]).collect()}
    assert long == {("Security", "Chef"): 0.0, ("Security", "Nurse"): 70000.0,
                    ("Unknown", "Chef"): 0.0, ("Unknown", "Nurse"): 0.0}


def test_upsert_last_wins_and_dense_ids(spark):
    target = spark.createDataFrame([(1, "A", 10)], "id int, k string, v int")
    batch = spark.createDataFrame([("A", 20, 1), ("B", 5, 2), ("A", 30, 3)], "k string, v int, seq long")
    got = sorted(map(tuple, keyed.upsert(target, batch, "k", "id", "seq").collect()))
    assert got == [(1, "A", 30), (2, "B", 5)]


def test_upsert_overwrites_with_null(spark):
    target = spark.createDataFrame([(1, "A", 10)], "id int, k string, v int")
    batch = spark.createDataFrame([("A", None, 1)], "k string, v int, seq long")
    assert keyed.upsert(target, batch, "k", "id", "seq").first().v is None


def test_insert_ignore_first_wins(spark):
    target = spark.createDataFrame([(1, "x")], "k int, v string")
    batch = spark.createDataFrame([(1, "y", 1), (2, "p", 2), (2, "q", 3)], "k int, v string, seq long")
    got = sorted(map(tuple, keyed.insert_ignore(target, batch, "k", "seq").collect()))
    assert got == [(1, "x"), (2, "p")]


def test_number_rows_dense_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(9)
    got = keyed.number_rows(df, "k").select("k", "row_number").collect()
    assert sorted((r.k, r.row_number) for r in got) == [(k, k + 1) for k in range(5000)]


def test_orphans_let_null_pass(spark):
    child = spark.createDataFrame([(1, None), (2, 99), (3, 1)], "id int, d int")
    parent = spark.createDataFrame([(1,)], "d int")
    assert [r.id for r in orphans(child, parent, "d").collect()] == [2]


def test_dirty_count_half_to_even():
    assert dirty_count(500, 0.20) == 100
    assert dirty_count(10, 0.25) == 2
    assert dirty_count(10, 0.35) == 4


def test_single_range_flags_and_imputation(spark):
    df = spark.createDataFrame([(59999, D(2014, 12, 31)), (60000, D(2015, 1, 1)), (200000, D(2024, 12, 31)),
                                (200001, D(2025, 1, 1)), (None, None)], "salary int, start_date date")
    flagged = flag_date_range(flag_numeric_range(df, "salary", 60000, 200000),
                              "start_date", D(2015, 1, 1), D(2024, 12, 31))
    rows = flagged.collect()
    assert [r.issue_invalid_salary for r in rows] == [True, False, False, True, False]
    assert [r.issue_invalid_start_date for r in rows] == [True, False, False, True, False]
    filled = impute_mode(impute_median(flagged, "salary"), "start_date", D(2019, 1, 1)).collect()
    assert [r.salary for r in filled] == [130000, 60000, 200000, 130000, 130000]
    assert filled[0].start_date == D(2015, 1, 1)


def test_add_column_default(spark):
    from sparkwrangle.operators.keyed import add_column_default
    df = spark.createDataFrame([(1,)], "k int")
    out = add_column_default(df, "is_dirty", False, "boolean")
    assert out.first().is_dirty is False
    assert add_column_default(out, "is_dirty", True, "boolean").first().is_dirty is False


def test_matrix_compares_labels_exactly(spark):
    df = spark.createDataFrame([("d", "Sr. Engineer", 10), ("d", "sr. engineer", 20), ("e", "Sr. Engineer", 30)],
                               "dept string, pos string, salary int")
    got = {(r[0], r[1]): r[2] for r in reshape.mean_matrix(
        df, F.col("dept"), F.col("pos"), F.col("salary"), ["dept", "pos", "m"]).collect()}
    assert got == {("d", "Sr. Engineer"): 10.0, ("d", "sr. engineer"): 20.0,
                   ("e", "Sr. Engineer"): 30.0, ("e", "sr. engineer"): 0.0}


def test_title_case_is_stable_for_letters_with_two_capitals(spark):
    from sparkwrangle.functions.text import title_case_letter_runs
    texts = ["\ufb01nance lead", "\u00dfales", "ML engineer", "M\u00dcHEND\u0130S", "\u0130\u0130", "\u0390a", "\u01c6ep \u0149a"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    once = df.select(title_case_letter_runs("t").alias("t"))
    assert [r.t for r in once.collect()][:6] == ["Finance Lead", "Ssales", "Ml Engineer", "M\u00fchendis", "\u0130i", "\u0390a"]
    assert once.select(title_case_letter_runs("t")).collect() == once.collect()


def test_employees_written_before_is_dirty_existed(spark, sf001, tmp_path):
    from sparkwrangle.plans import hr
    hr.employees(spark, sf001).drop("is_dirty").write.parquet(str(tmp_path / "employees.parquet"))
    assert hr.employees(spark, str(tmp_path)).where("is_dirty = false").count() == hr.employees(spark, sf001).count()


def test_employees_partly_written_before_is_dirty_existed(spark, sf001, tmp_path):
    from sparkwrangle.plans import hr
    stored = hr.employees(spark, sf001).coalesce(1)
    old, new = stored.where("employee_id % 2 = 0").drop("is_dirty"), stored.where("employee_id % 2 = 1")
    want = [tuple(r)[:6] + (r.is_dirty and r.employee_id % 2 == 1,) for r in stored.collect()]
    for k, parts in enumerate([(old, new), (new, old), (old,), (new,)]):
        for name, part in zip("ab", parts):  # the first file by name gives a table its columns, if none are declared
            part.write.parquet(str(tmp_path / str(k) / "employees.parquet" / f"part={name}"))
        got = hr.employees(spark, str(tmp_path / str(k)))
        assert got.columns == hr.EMPLOYEE_COLUMNS
        kept = {1, 0} if len(parts) == 2 else {0} if k == 2 else {1}
        assert sorted(map(tuple, got.collect()), key=str) == sorted((r for r in want if r[0] % 2 in kept), key=str)


def test_unmarked_rows_keep_their_values(spark, sf01):
    from sparkwrangle.plans import hr, synth
    stored = {r.employee_id: r for r in hr.employees(spark, sf01).collect()}
    damaged = synth.inject_defects_into_employees(spark, sf01).collect()
    kinds = {}
    for row in damaged:
        if row.kind is None:
            assert tuple(row)[:6] == tuple(stored[row.employee_id])[:6] and row.is_dirty is False
        kinds[row.kind] = kinds.get(row.kind, 0) + 1
    marked = len(damaged) - kinds.pop(None)
    assert all(abs(n / marked - 0.2) < 0.04 for n in kinds.values()) and len(kinds) == 5


def test_sketched_assignees_stay_near_the_exact_count(spark, sf01):
    from sparkwrangle.plans.profiles import approx_distinct_assignees_per_project
    from sparkwrangle.sources.tables import read_table
    exact = {r[0]: r[1] for r in read_table(spark, sf01, "assignment_feed").where("project_id is not null")
             .groupBy("project_id").agg(F.count_distinct("employee_id")).collect()}
    for row in approx_distinct_assignees_per_project(spark, sf01).collect():
        want = exact[row.project_id]
        assert row.approx_employees == want if want < 100 else abs(row.approx_employees / want - 1) < 0.05
