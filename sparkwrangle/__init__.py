"""Composable PySpark operators for wrangling messy tables at scale.

Every operator is a plain function from DataFrame (plus column names and
thresholds) to DataFrame, built on Spark's own functions so that Catalyst can
prune, push down and code-generate the whole plan. The HR preset in
``sparkwrangle.plans`` binds them to a stored employees/departments/projects
schema and its raw feeds.
"""

__version__ = "0.1.0"
