"""Linked ids, same people and dependencies against brute force."""

import datetime as dt
import random
import re
import time
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from sparkwrangle.operators.dependencies import discover_dependencies
from sparkwrangle.operators.links import smallest_linked
from sparkwrangle.plans.people import same_people, sharing_half
from sparkwrangle.session import materialize


def smallest(links, ids):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_smallest_linked(spark):
    pick = random.Random(2)
    links = [(i, i + 1) for i in range(200, 230)] + [(9, k) for k in range(300, 340)] + [
        (pick.randint(0, 80), pick.randint(0, 80)) for _ in range(50)]
    got = smallest_linked(spark.createDataFrame(links + [(None, 1000)], "a bigint, b bigint")).collect()
    assert {r.id: r.smallest for r in got} == smallest(links, {i for e in links for i in e})
    assert smallest_linked(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:]


def test_same_people(spark):
    pick = random.Random(3)
    names = ["".join(pick.choice("abé") for _ in range(pick.randint(1, 5))) for _ in range(150)]
    rows = [(k, pick.choice([n, n.upper(), f" {n} "]), pick.choice([1, 1, 2]), dt.date(2020, 1, pick.randint(1, 2))) for k, n in enumerate(names)]
    long_name = "long name " * 200
    rows += [(500, long_name, 1, dt.date(2020, 1, 1)), (501, long_name.replace("g n", "gn", 1), 1, dt.date(2020, 1, 1))]
    odd = [(900, None, 1, dt.date(2020, 1, 1)), (901, " ", 1, dt.date(2020, 1, 1)), (902, "ab", None, dt.date(2020, 1, 1)),
           (903, "ab", None, dt.date(2020, 1, 1)), (904, "ab", 1, None), (905, "zzz", 1, dt.date(2031, 1, 1)), (906, "zzz", 1, dt.date(2031, 1, 1))]
    plain = {r[0]: (" ".join(r[1].split()).lower(), r[2], r[3]) for r in rows}
    links = [(a, b) for a, b in combinations(plain, 2) if plain[a][1:] == plain[b][1:] and one_apart(plain[a][0], plain[b][0])]
    low = smallest(links, plain)
    linked = {i for e in links for i in e}
    got = same_people(spark.createDataFrame(rows + odd, "employee_id bigint, name string, department_id int, start_date date")).collect()
    assert {r.employee_id: r.person_id for r in got} == {i: low[i] for i in linked} and len(got) == len(linked)
    assert {r.employee_id: r.name for r in got} == {r[0]: r[1] for r in rows if r[0] in linked}


def findings_of(rows, columns):
    """Minimal keys and dependencies by testing every column set."""
    rows, found = set(rows), set()
    for target in [*range(len(columns)), None]:
        minimal = []
        for size in range(len(columns) + 1):
            for chosen in combinations([c for c in range(len(columns)) if c != target], size):
                if any(set(m) <= set(chosen) for m in minimal):
                    continue
                groups = {}
                for r in rows:
                    groups.setdefault(tuple(r[c] for c in chosen), set()).add(r if target is None else r[target])
                if all(len(g) == 1 for g in groups.values()):
                    minimal.append(chosen)
        found |= {(",".join(sorted(columns[c] for c in m)), "*" if target is None else columns[target]) for m in minimal}
    return found


@pytest.mark.parametrize("seed, size, width", [(1, 40, 5), (2, 150, 6), (3, 0, 3), (4, 1, 3)])
def test_minimal_keys_and_dependencies(spark, seed, size, width):
    pick = random.Random(seed)
    columns = ["d", "b", "a", "e", "c", "f"][:width]
    rows = []
    for _ in range(size):
        row = [pick.choice([None, *range(k + 2)]) for k in range(width)]
        row[1] = (row[0] or 0) % 2  # b follows from d
        rows.append(tuple(row))
    got = discover_dependencies(spark.createDataFrame(rows + rows[:5], ", ".join(f"{c} int" for c in columns))).collect()
    assert set(map(tuple, got)) == findings_of(rows, columns) and len(got) == len(set(got))


def test_dependencies_of_the_joined_assignments(spark, sf001):
    from sparkwrangle.plans.assignments import assignments_joined, discover_keys_and_dependencies
    table = assignments_joined(spark, sf001).distinct().toPandas()
    columns = sorted(table.columns)
    codes = [pd.factorize(table[c].astype(object).where(table[c].notna(), None), use_na_sentinel=False)[0] for c in columns]
    classes = {(): np.zeros(len(table), int)}  # rows with equal numbers agree on the columns
    for size in range(1, len(columns) + 1):
        for chosen in combinations(range(len(columns)), size):
            classes[chosen] = np.unique(classes[chosen[:-1]] * len(table) + codes[chosen[-1]], return_inverse=True)[1]
    count = {chosen: found.max() + 1 for chosen, found in classes.items()}
    want = set()
    for target in [*range(len(columns)), None]:
        holds = [set(c) for c in count if target not in c and (
            count[c] == len(table) if target is None else count[c] == count[tuple(sorted((*c, target)))])]
        want |= {(",".join(columns[k] for k in sorted(c)), "*" if target is None else columns[target])
                 for c in holds if not any(other < c for other in holds)}
    assert set(map(tuple, discover_keys_and_dependencies(spark, sf001).collect())) == want


def test_dependency_search_leaves_no_shuffle_files(spark):
    def shuffle_files():
        env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        return set(re.findall(r"shuffle_\d+_\S*data", env.blockManager().diskBlockManager().getAllFiles().mkString(" ")))

    rows = materialize(spark.range(3000).selectExpr("id as a", "id % 50 as b", "id % 7 as c", "id % 10 as d").repartition(4), "rows")
    before = shuffle_files()
    assert {("a", "*"), ("b", "d")} <= set(map(tuple, discover_dependencies(rows).collect()))
    for _ in range(50):  # they are deleted in the background
        if not shuffle_files() - before:
            break
        time.sleep(0.2)
    assert not shuffle_files() - before


def test_only_names_that_share_a_half_are_looked_up(spark):
    pick = random.Random(5)
    names = sorted({"".join(pick.choice("abcd") for _ in range(pick.randint(1, 9))) for _ in range(400)})
    rows = [(k % 2, n, k) for k, n in enumerate(names)] + [(0, "xyzzy xyzzy", 1000), (0, "quux", 1001)]
    kept = {tuple(r) for r in sharing_half(spark.createDataFrame(rows, "team int, plain string, first long"), ["team"]).collect()}

    def one_apart(a, b):
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))

    linked = {r for r in rows if any(r[0] == o[0] and one_apart(r[1], o[1]) for o in rows)}
    assert linked and linked <= kept <= set(rows[:-2])
