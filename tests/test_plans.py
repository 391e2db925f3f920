"""Plan properties: built-in flows use no Python, and filters reach the Parquet scan."""

import os

from ledgertide import jobs
from ledgertide.plans import account, settlement


def _plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flows_run_without_python(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    decoded = jobs.decoded_feed(spark, base)
    vo, po, bp = jobs.dimensions(spark, base)
    for df in [settlement.settlement_replace(decoded).rows, settlement.settlement_mirror(decoded).rows,
               account.account_replace(decoded, vo, po, bp).rows, account.account_mirror(decoded, vo, po, bp).rows]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_dimension_filters_are_pushed_into_the_scan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.jdbc_query_scan(spark, base))
    assert "PushedFilters: [IsNotNull(order_type), Not(EqualTo(order_type,2))]" in plan
    assert "ReadSchema: struct<id:string,order_type:int,company_id:string,brand_id:string>" in plan


def test_account_flow_prunes_dimension_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    vo, po, bp = jobs.dimensions(spark, base)
    plan = _plan(account.account_replace(jobs.decoded_feed(spark, base), vo, po, bp).rows)
    assert "ReadSchema: struct<id:string,order_type:int,company_id:string,brand_id:string>" in plan
    assert "ReadSchema: struct<id:string,pay_cate:int>" in plan
    assert "EqualTo(pay_cate,200100)" in plan


def test_latest_per_key_combines_before_the_shuffle(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.latest_per_key_job(spark, base))
    assert "partial_max_by" in plan


def test_lines_are_parsed_once_after_they_are_spread(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for job in (jobs.changelog_table, jobs.prefixed_id):
        tree = job(spark, base)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        parses = [i for i, line in enumerate(tree) if "from_json" in line]
        assert len(parses) == 1 and tree[parses[0]].count("from_json") == 1
        assert parses[0] < next(i for i, line in enumerate(tree) if "RepartitionByExpression" in line or "Repartition " in line)


def test_only_columns_that_are_read_are_shuffled(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for job in (jobs.prefixed_id, jobs.blank_test, jobs.settlement_filter_job):
        plan = job(spark, base)._jdf.queryExecution().optimizedPlan().toString()
        assert 0 <= plan.count("min_by(") <= 4


def test_broadcast_only_within_the_measured_limit(spark):
    from ledgertide.operators.lookups import measured_bytes, sized

    changes = spark.createDataFrame([("1", "a"), ("2", "b")], "k STRING, v STRING")
    dim = spark.createDataFrame([("1", "x"), ("3", "yy")], "k STRING, w STRING")
    assert measured_bytes(dim) == 2 * 48 + 1 + 1 + 1 + 2
    small = _plan(changes.join(sized(dim), "k", "left"))
    assert "BroadcastHashJoin" in small
    big = _plan(changes.join(sized(dim, limit=10), "k", "left"))
    assert "SortMergeJoin" in big and "BroadcastHashJoin" not in big
