"""Monthly movements against a plain look at who is where when each month begins."""

import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from sparkwrangle.plans.history import department_movements, employee_history, workforce_movements


def expected(versions):
    """Rows of the report by looking every employee up at the start and the end of each month."""
    times = versions.valid_from.dropna()
    rows = {}
    for month in pd.date_range(times.min().to_period("M").to_timestamp(), times.max(), freq="MS") if len(times) else []:
        at = [{r.employee_id: None if pd.isna(r.department_id) else int(r.department_id) for r in versions[
            (versions.valid_from.isna() | (versions.valid_from <= t)) & (versions.valid_to.isna() | (versions.valid_to > t))].itertuples()}
              for t in (month, month + pd.offsets.MonthBegin(1))]
        opening, closing = (Counter(x.values()) for x in at)
        joined = Counter(d for k, d in at[1].items() if k not in at[0])
        into = Counter(d for k, d in at[1].items() if k in at[0] and at[0][k] != d)
        out = Counter(d for k, d in at[0].items() if at[1][k] != d)
        for d in opening.keys() | closing.keys():
            rows[month.date(), d] = (opening[d], joined[d], into[d], out[d], closing[d])
    return rows


def found(report):
    rows = report.collect()
    got = {(r.month, r.department_id): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows)
    return got


def test_movements_of_stored_and_sent_employees(spark, sf001):
    versions = employee_history(spark, sf001).select("employee_id", "department_id", "valid_from", "valid_to").toPandas()
    want = expected(versions)
    assert want and found(workforce_movements(spark, sf001)) == want


@pytest.mark.parametrize("timed", [True, False])
def test_movements_at_the_turn_of_months(spark, timed):
    t = lambda text: dt.datetime.fromisoformat(text) if text else None
    rows = [(1, 5, None, "2024-03-01"), (1, 6, "2024-03-01", "2024-03-20"), (1, 5, "2024-03-20", None),
            (2, 5, "2024-02-01", "2024-02-10"), (2, None, "2024-02-10", "2024-05-02"), (2, 7, "2024-05-02", None),
            (3, 8, "2024-02-03", "2024-02-04"), (3, 9, "2024-02-04", None)] if timed else []
    rows = [(k, d, t(a), t(b)) for k, d, a, b in rows + [(4, 5, None, None)]]
    frame = pd.DataFrame(rows, columns=["employee_id", "department_id", "valid_from", "valid_to"])
    frame[["valid_from", "valid_to"]] = frame[["valid_from", "valid_to"]].apply(pd.to_datetime)
    versions = spark.createDataFrame(rows, "employee_id bigint, department_id int, valid_from timestamp, valid_to timestamp")
    assert found(department_movements(versions)) == expected(frame)
