"""Properties: title-casing follows its rule, cleaning keeps rows and bounds, generation
ignores partitioning."""

import datetime

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkwrangle.functions import title_case_letter_runs
from sparkwrangle.operators import synth

# Letters with simple one-to-one case mappings, digits, punctuation and white space
# (including tab, newline and no-break space).
ALPHABET = "abcXYZéÉøÅñ123-' .\t\n _/"


def title_rule(text):
    """The rule, stated in Python: strip, then case every maximal run of letters."""
    if text is None:
        return None
    stripped = text.strip()
    return "".join(run[0].upper() + run[1:].lower() if regex.match(r"\p{L}", run) else run
                   for run in regex.findall(r"\p{L}+|\P{L}+", stripped))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=1, max_size=40))
def test_title_case_follows_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(title_case_letter_runs("t")).collect()]
    assert got == [title_rule(t) for t in texts]


def test_generation_ignores_partitioning(spark):
    ids = spark.createDataFrame([(i,) for i in (3, 5, 8, 13)], "department_id int")
    a = synth.generate_records(spark, 2000, ["A", "B"], ["X"], ids, 0.2, 7)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = synth.generate_records(spark, 2000, ["A", "B"], ["X"], ids.repartition(4), 0.2, 7)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.where("is_dirty").count() == 400
    assert a.select("employee_id").distinct().count() == 2000
    clean = a.where("NOT is_dirty")
    assert clean.where(F.col("position").isin("A", "B") & F.col("salary").between(60000, 200000)
                       & F.col("start_date").between("2015-01-01", "2024-12-31")
                       & F.col("name").isNotNull()).count() == clean.count()
    assert a.where(F.col("department_id").isNull() | ~F.col("department_id").isin(3, 5, 8, 13)).count() == 0


def test_dirty_rows_carry_a_defect_but_for_a_few(spark):
    g = synth.generate_records(spark, 100_000, ["A"], ["X"], None, 0.2, 11)
    dirty = g.where("is_dirty")
    defect = (F.col("name").isNull() | F.col("position").isNull() | F.col("start_date").isNull()
              | F.col("salary").isNull() | (F.col("position") == "X")
              | F.col("salary").isin(synth.BAD_SALARIES)
              | F.col("start_date").isin(*synth.BAD_DATES))
    # A fifth of the dirty rows have fields left out, each with chance 0.6: of 4,000 rows about 102 stay intact.
    intact = dirty.count() - dirty.where(F.coalesce(defect, F.lit(False))).count()
    assert dirty.count() == 20_000 and 60 < intact < 150
    assert g.where(F.col("department_id").isNotNull()).count() == 0


def test_too_many_rows_for_the_id_range(spark):
    import pytest
    with pytest.raises(ValueError):
        synth.generate_records(spark, 11, ["A"], ["X"], None, 0.2, 1, id_range=(1, 10))


def test_marks_ignore_partitioning(spark):
    df = spark.range(1000).select(F.col("id").alias("employee_id"))
    a = synth.select_dirty_rows(df, "employee_id", 0.25, 5)
    b = synth.select_dirty_rows(df.repartition(7), "employee_id", 0.25, 5)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.where("marked").count() == 250


# Made-up employee rows: ids, optional text, dates around the valid range, salaries
# inside and outside it; at least one salary is always valid.
EMPLOYEE_ROW = st.tuples(
    st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)),
    st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)),
    st.one_of(st.none(), st.dates(min_value=datetime.date(2010, 1, 1), max_value=datetime.date(2030, 12, 31))),
    st.one_of(st.none(), st.integers(min_value=-10000, max_value=3000000)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(EMPLOYEE_ROW, min_size=1, max_size=60), st.integers(min_value=60000, max_value=200000))
def test_cleaning_properties(spark, rows, anchor):
    from sparkwrangle.operators.clean import clean_records
    from sparkwrangle.operators.features import min_max_scale
    data = [(i, n, p, d, s) for i, (n, p, d, s) in enumerate(rows)] + [(len(rows), "a", "b", None, anchor)]
    df = spark.createDataFrame(data, "employee_id bigint, name string, position string, start_date date, "
                                     "salary int")
    cleaned = clean_records(df)
    out = min_max_scale(cleaned, "salary", "salary_scaled").collect()
    assert len(out) == len(data)
    assert all(r.name is not None and r.position is not None and r.start_date is not None for r in out)
    assert all(60000 <= r.salary <= 200000 for r in out)
    assert all(0.0 <= r.salary_scaled <= 1.0 for r in out)
    again = {r.employee_id: (r.name, r.position, r.start_date, r.salary) for r in clean_records(cleaned).collect()}
    assert again == {r.employee_id: (r.name, r.position, r.start_date, r.salary) for r in out}
    shuffled = sorted(map(tuple, clean_records(df.repartition(5)).collect()))
    assert shuffled == sorted(map(tuple, cleaned.collect()))
