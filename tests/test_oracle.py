"""Every job with reference SQL gives exactly the rows DuckDB computes from the raw tables."""

import os

import pytest

from ledgertide import jobs
from ledgertide.oracle import oracle_queries

from compare import compare
from varied import varied_dataset

JOBS = {
    "cdc_envelope_scan": jobs.envelope_scan,
    "malformed_records": jobs.malformed_records,
    "feed_store": jobs.feed_store,
    "cdc_op_filter": jobs.op_filter_job,
    "cdc_capture_filter": jobs.capture_filter_job,
    "route_by_table": jobs.route_by_table_job,
    "table_fan_out": jobs.table_fan_out,
    "cdc_after_image": jobs.after_image,
    "json_typed_extract": jobs.json_typed_extract,
    "epoch_to_timestamp": jobs.epoch_to_timestamp,
    "timestamp_gmt_seconds": jobs.timestamp_gmt_seconds,
    "cdc_changelog_table": jobs.changelog_table,
    "cdc_snapshot_then_tail": jobs.snapshot_then_tail_job,
    "latest_per_key": jobs.latest_per_key_job,
    "settle_profit_current": jobs.settle_profit_current,
    "acct_profit_current": jobs.acct_profit_current,
    "settlement_filter": jobs.settlement_filter_job,
    "custom_filter": jobs.custom_filter_job,
    "custom_flat_map": jobs.custom_flat_map_job,
    "account_filter": jobs.account_filter_job,
    "dimension_filter": jobs.dimension_filter_job,
    "time_cutoff": jobs.time_cutoff_job,
    "record_projection": jobs.record_projection_job,
    "join_virtual_order": jobs.join_virtual_order_job,
    "join_pay_order": jobs.join_pay_order_job,
    "lookup_join": jobs.lookup_join_job,
    "fallback_lookup": jobs.fallback_lookup_job,
    "role_attribution": jobs.role_attribution_job,
    "first_match_lookup": jobs.first_match_lookup,
    "scalar_subquery_lookup": jobs.scalar_subquery_lookup,
    "remark_choice": jobs.remark_choice_job,
    "code_mapping": jobs.code_mapping_job,
    "prefixed_id": jobs.prefixed_id,
    "blank_test": jobs.blank_test,
    "blank_default": jobs.blank_default_job,
    "blank_to_null": jobs.blank_to_null_job,
    "null_semantics": jobs.null_semantics,
    "redelivery_audit": jobs.redelivery_audit,
    "late_change_audit": jobs.late_change_audit,
    "settlement_replace": jobs.settlement_replace_job,
    "settlement_mirror": jobs.settlement_mirror_job,
    "account_replace": jobs.account_replace_job,
    "account_mirror": jobs.account_mirror_job,
    "account_replace_corrected": jobs.account_replace_corrected_job,
    "account_mirror_corrected": jobs.account_mirror_corrected_job,
    "union_all_branches": jobs.union_all_branches,
    "insert_select": jobs.insert_select,
    "sink_upsert_delete": jobs.sink_upsert_delete,
    "sink_replace_by_key": jobs.sink_replace_by_key,
    "sink_fan_in": jobs.sink_fan_in,
    "custom_sink": jobs.custom_sink,
    "replace_vs_mirror_diff": jobs.replace_vs_mirror_diff,
    "account_replace_vs_mirror_diff": jobs.account_replace_vs_mirror_diff,
    "change_volume": jobs.change_volume,
    "capture_lag": jobs.capture_lag,
    "settlement_history": jobs.settlement_history,
    "lost_change_audit": jobs.lost_change_audit,
    "settlement_at_booking": jobs.settlement_at_booking,
    "order_payout_audit": jobs.order_payout_audit,
    "double_count_audit": jobs.double_count_audit,
    "stale_row_audit": jobs.stale_row_audit,
    "share_tree_totals": jobs.share_tree_totals,
    "field_drift_audit": jobs.field_drift_audit,
    "payee_statement": jobs.payee_statement,
    "divided_target": jobs.divided_target,
    "settlement_mirror_stored": jobs.settlement_mirror_stored,
    "payee_settlement_totals": jobs.payee_settlement_totals,
    "target_change_preview": jobs.target_change_preview,
    "jdbc_table_scan": jobs.jdbc_table_scan,
    "jdbc_query_scan": jobs.jdbc_query_scan,
    "table_discovery": jobs.table_discovery,
}

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("dataset", ["sf0.001", "varied"])
def test_job_matches_reference_sql(spark, data_root, name, dataset):
    base = os.path.join(data_root, varied_dataset(data_root) if dataset == "varied" else dataset)
    ok, message = compare(JOBS[name](spark, base), base, SQL[name])
    assert ok, message


@pytest.mark.parametrize("name", ["settlement_replace", "settlement_mirror", "account_replace", "account_mirror"])
def test_flows_match_reference_sql_at_sf001(spark, data_root, name):
    base = os.path.join(data_root, "sf0.01")
    ok, message = compare(JOBS[name](spark, base), base, SQL[name])
    assert ok, message


def test_rows_to_json_export(spark, data_root):
    import json

    base = os.path.join(data_root, "sf0.001")
    exported = {r.id: json.loads(r.json) for r in jobs.rows_to_json_job(spark, base).collect()}
    rows = jobs.settlement_replace_job(spark, base).collect()
    assert len(exported) == len(rows)
    for r in rows:
        expected = {k: (v.strftime("%Y-%m-%d %H:%M:%S") if hasattr(v, "strftime") else str(v))
                    for k, v in r.asDict().items() if v is not None}
        assert exported[r.id] == expected


def test_table_registration_is_repeatable(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    first = dict(jobs.table_registration(spark, base).collect())
    assert first == {"settle_profit": 28, "acct_profit": 28, "virtual_order": 43, "pay_order": 36,
                     "brand_partner": 20, "profit_record": 16}
    spark.sql("INSERT INTO profit.profit_record (id) VALUES ('kept')")
    assert dict(jobs.table_registration(spark, base).collect()) == first
    assert spark.table("profit.profit_record").filter("id = 'kept'").count() == 1
    assert spark.sql("SELECT count(*) FROM settle_profit").collect()[0][0] > 0
