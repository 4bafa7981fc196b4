"""Each job with a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from compare import duck, rows_of_duck, rows_of_spark, same_rows
from screenwise import jobs, reference_sql

STATEMENTS = reference_sql.statements()


@pytest.fixture(scope="module")
def connections(data_root):
    out = {"sf0.01": (f"{data_root}/sf0.01", duck(f"{data_root}/sf0.01"))}
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root, "odd")):
        odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out["odd"] = (odd, duck(odd))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, connections, name, dataset):
    if dataset not in connections:
        pytest.skip("dataset not present")
    folder, con = connections[dataset]
    df = getattr(jobs, name)(spark, folder)
    cols, want = rows_of_duck(con, STATEMENTS[name])
    assert cols == df.columns
    ok, spark_only, duck_only = same_rows(rows_of_spark(df), want)
    assert ok, (spark_only, duck_only)
