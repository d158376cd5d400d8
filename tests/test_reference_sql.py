"""Every query with reference SQL returns the same rows as DuckDB over the same tables,
at sf0.01, at sf0.1 and on the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from chanlake.plans import analytics, collection, reference_sql, routing, snapshots, tables, upkeep
from tests.compare import diff, rows_of_duck, rows_of_spark
from tests.conftest import duck, sf_dir

# Reference SQL too slow for the largest tables (recursive walks).
SMALL_ONLY = {"channel_topic_components"}

JOBS = {}
for module in (collection, snapshots, tables, routing, analytics, upkeep):
    for name in reference_sql.names():
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, folder):
    if name in SMALL_ONLY and folder == "sf0.1":
        pytest.skip("the SQL walks every path of the graph; checked at the smaller scales")
    d = sf_dir(folder)
    df = JOBS[name](spark, d)
    con = duck(d)
    sql = reference_sql.reference_sql(name)
    want_cols = [c[0] for c in con.execute(sql).description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in want_cols]
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"
    assert len(got) == len(want)
