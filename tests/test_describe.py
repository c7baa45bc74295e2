"""describe() against the same statistics computed with pandas on collected rows."""

import math

import pandas as pd
import pytest

from sparkwrangle.plans import hr
from sparkwrangle.plans.profiles import describe


def expected(pdf: pd.DataFrame, dtypes: dict) -> dict:
    out = {}
    for name in pdf.columns:
        s = pdf[name].dropna()
        kind = dtypes[name]
        row = {"count": len(s)}
        if kind in ("int", "bigint", "double"):
            v = s.astype(float)
            row.update(mean=v.mean(), std=v.std(ddof=1) if len(v) > 1 else None, min=v.min(),
                       q25=v.quantile(0.25), q50=v.quantile(0.5), q75=v.quantile(0.75), max=v.max())
        elif kind in ("string", "boolean"):
            text = s.map(lambda x: str(x).lower() if isinstance(x, bool) else x)
            counts = text.value_counts()
            best = counts.max()
            row.update(unique=len(counts), top=min(counts[counts == best].index), freq=int(best))
        elif kind == "date":
            row.update(min_date=s.min(), max_date=s.max())
        out[name] = row
    return out


def test_describe_matches_pandas(spark, sf001):
    df = hr.featured_employees(spark, sf001)
    dtypes = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    want = expected(df.toPandas(), dtypes)
    got = {r.column_name: r.asDict() for r in describe(df).collect()}
    assert set(got) == set(want)
    for name, w in want.items():
        for key, value in w.items():
            g = got[name][key]
            if isinstance(value, float) and not math.isnan(value):
                assert g == pytest.approx(value, rel=1e-9), (name, key)
            else:
                assert g == value, (name, key)
