"""Properties of the operators, against brute-force versions (inputs made up for the tests)."""

import random
from collections import Counter, deque

import duckdb
import pytest
from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.operators import joins, keys
from tests.support import data_dir, duck


def test_surrogate_keys_are_dense_and_ordered(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 60), rng.choice([None, 1, 2])) for _ in range(400)]
    rows += [(5, None)] * 30  # a group of identical copies
    expected = sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1]))
    for parts in (1, 3, 16):
        df = spark.createDataFrame(rows, "id long, parent long").repartition(parts)
        got = keys.with_surrogate_key(df, ["id", "parent"], "k", partitions=parts).collect()
        assert sorted(r["k"] for r in got) == list(range(1, len(rows) + 1))
        by_key = [(r["id"], r["parent"]) for r in sorted(got, key=lambda r: r["k"])]
        assert by_key == expected


def test_surrogate_keys_expand_large_copy_groups_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(keys, "EXPAND_CHUNK", 4)
    rows = [(1, "a")] * 3 + [(2, "b")] * 11 + [(3, "c")]
    df = spark.createDataFrame(rows, "id long, v string")
    got = sorted((r["k"], r["id"]) for r in keys.with_surrogate_key(df, ["id"], "k").collect())
    assert got == [(i + 1, r[0]) for i, r in enumerate(rows)]


def test_surrogate_keys_repeat_between_runs(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/customer_entity.parquet").select("entity_id", "group_id")
    first = keys.with_surrogate_key(df, ["entity_id"], "k").collect()
    second = keys.with_surrogate_key(df.repartition(5), ["entity_id"], "k").collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, second))


def test_lookup_with_null_keys_matches_a_plain_join(spark):
    rng = random.Random(3)
    left = [(i, rng.choice([None, None, 1, 2, 3, 4])) for i in range(300)]
    right = [(k, f"v{k}-{j}") for k in (1, 2, 2, 5) for j in range(2)]
    ldf = spark.createDataFrame(left, "id long, k long")
    rdf = spark.createDataFrame(right, "k2 long, v string")
    got = Counter(map(tuple, joins.lookup(ldf, rdf, "k", "k2", ["v"]).collect()))
    expected = Counter()
    for i, k in left:
        matches = [v for k2, v in right if k is not None and k2 == k]
        for v in matches or [None]:
            expected[(i, k, v)] += 1
    assert got == expected


def test_flag_exists_never_multiplies(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    right = spark.createDataFrame([(1,), (1,), (1,), (3,)], "p long")
    got = sorted(map(tuple, joins.flag_exists(left, right, "k", "p", "hit").collect()), key=str)
    assert got == sorted([(1, True), (1, True), (2, False), (None, False)], key=str)


def _bfs_closure(edges):
    succ = {}
    for a, b in set(edges):
        if a != b:
            succ.setdefault(a, set()).add(b)
    out = {}
    for start in succ:
        seen = {start: 0}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            for nxt in succ.get(node, ()):
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        for node, d in seen.items():
            if node != start:
                out[(start, node)] = d
    return out


def test_approx_distinct_buyers_within_error(spark):
    source = data_dir("sf0.01")
    got = {r["shipping_region"]: r["buyers_estimate"] for r in jobs.approx_distinct_buyers_by_region(spark, source).collect()}
    exact = dict(jobs.orders_by_shipping_region(spark, source).select("shipping_region", "buyers").collect())
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.05 * n + 2


def test_order_total_quantiles_within_rank_error(spark):
    source = data_dir("sf0.01")
    got = {r["order_status"]: r for r in jobs.order_total_quantiles(spark, source).collect()}
    _, values = duck(source, "SELECT status, CAST(grand_total AS DOUBLE) FROM sales_order WHERE grand_total IS NOT NULL")
    groups = {}
    for status, v in values:
        groups.setdefault(status, []).append(v)
    assert set(got) == set(groups)
    for status, vs in groups.items():
        vs.sort()
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = sum(1 for v in vs if v <= got[status][col]) / n
            assert q - 0.01 <= rank <= q + 0.01 or rank >= q and sum(1 for v in vs if v < got[status][col]) / n <= q


def test_frequent_products_meet_the_thresholds(spark):
    source = data_dir("sf0.01")
    got = {r["product_id"]: r["lines_estimate"] for r in jobs.approx_top_products(spark, source).collect()}
    con = duckdb.connect()
    path = f"{source}/sales_order_item.parquet"
    n = con.execute(f"SELECT count(*) FROM '{path}'").fetchone()[0]
    counts = dict(con.execute(f"SELECT product_id, count(*) FROM '{path}' WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    for product, c in counts.items():
        if c >= 0.01 * n:
            assert product in got
        if c < 0.009 * n:
            assert product not in got
    for product, est in got.items():
        assert abs(est - counts[product]) <= 0.001 * n


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["dim_customers", "fact_orders", "fact_order_items", "bridge_product_category", "stg_products"])
def test_plans_have_no_cartesian_or_row_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_surrogate_key_plan_has_no_single_partition_exchange(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/customer_entity.parquet").select("entity_id")
    plan = _plan(keys.with_surrogate_key(df, ["entity_id"], "k"))
    assert "SinglePartition" not in plan


def test_scans_prune_columns_and_push_filters(spark):
    plan = _plan(jobs.filtered_lookup_join(spark, data_dir("sf0.01")))
    assert "telephone" not in plan and "street" not in plan and "lastname" not in plan
    orders = jobs.extract_order(spark, data_dir("sf0.01")).where(F.col("entity_id") > 100)
    assert "PushedFilters: [IsNotNull(entity_id), GreaterThan(entity_id,100)]" in _plan(orders)
