"""Result comparison for tests: Spark DataFrames against DuckDB SQL or rows."""

from __future__ import annotations

import math
import duckdb

TABLES = ["shoppers", "purchases", "purchase_counts", "plane_points",
          "seed_centroids", "landing_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x)) for x in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return normalize([tuple(r) for r in df.collect()])


def sql_rows(data_dir: str, sql: str):
    return normalize(duck(data_dir).execute(sql).fetchall())


def assert_same_rows(df, expected_rows):
    got = spark_rows(df)
    exp = normalize(expected_rows)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for a, b in zip(got, exp):
        assert _close(a, b), f"{a} != {b}"


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def shuffled_rows(df):
    """Rows that all shuffles of a query wrote, once it has been collected."""
    total, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            total += plan.metrics().apply("shuffleRecordsWritten").value()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        else:
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return total
