"""Entry points: one function per job, each taking a session and a folder of tables.

Every function reads its inputs from ``<base_dir>/<table>.parquet`` (the change feed
``change_feed`` and the dimensions ``virtual_order``, ``pay_order``, ``brand_partner``,
plus ``profit_record_prior`` and ``source_catalog``) and returns a DataFrame. Jobs that
write (targets, rejects, exports) do so in a new run folder under the shared folder
named by ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.codes import ACCOUNT, SETTLEMENT
from ledgertide.functions.decode import decode_struct
from ledgertide.functions.export import rows_to_json
from ledgertide.functions.text import blank_default, blank_to_null, is_blank, null_as_text, prefixed
from ledgertide.functions.time import format_seconds, truncate_to_second
from ledgertide.operators import filters, lookups
from ledgertide.operators.enrich import code_mapping, remark_choice
from ledgertide.operators.ordered import as_of
from ledgertide.operators.sinks import KeyedTarget
from ledgertide.operators.user import JsonLinesFileWriter, custom_filter, custom_flat_map, write_with
from ledgertide.plans import account, audits, history, reports, settlement
from ledgertide.plans.settlement import FlowResult
from ledgertide.schemas import (
    ACCT_PROFIT, ACCT_TABLE, BRAND_PARTNER, PAY_ORDER, POSITION, PROFIT_RECORD, SETTLE_PROFIT,
    SETTLE_TABLE, TARGET_COLUMNS, UPSERT_OPS, VIRTUAL_ORDER,
)
from ledgertide.session import run_dir, ship_package
from ledgertide.sources import catalog as cat
from ledgertide.sources import store
from ledgertide.sources.changelog import (
    changelog, current_rows, late_changes, latest_per_key, readable_changes, readable_keys,
    reject_reason, snapshot_then_tail, typed_changes,
)
from ledgertide.sources.dimensions import read_parquet_table
from ledgertide.sources.feed import (
    ENVELOPE_COLUMNS, capture_filter, decode_feed, envelopes, op_filter, read_feed, route_by_table,
    spread_for_parse,
)

CAPTURE_LIST = [SETTLE_TABLE, ACCT_TABLE]
# Bare table names each flow routes on, as the discovery step returns them.
FAN_OUT_TABLES = ["settle_profit", "acct_profit"]
# Tables the jobs are allowed to follow; the last one does not exist on the source server.
DISCOVERY_ALLOW = ["shop.settle_profit", "ledger.acct_profit", "shop.settle_profit_hist"]


# ----------------------------------------------------------------------------- inputs

def decoded_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_feed(read_feed(spark, f"{base_dir.rstrip('/')}/change_feed.parquet"))


def dimensions(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_parquet_table(spark, base_dir, "virtual_order", VIRTUAL_ORDER),
        read_parquet_table(spark, base_dir, "pay_order", PAY_ORDER),
        read_parquet_table(spark, base_dir, "brand_partner", BRAND_PARTNER),
    )


def _settle_changes(spark, base_dir, ops=None) -> DataFrame:
    """Distinct readable settlement changes, restricted to ``ops`` when given."""
    return changelog(decoded_feed(spark, base_dir), SETTLE_TABLE, ops=ops)


def _acct_changes(spark, base_dir, ops=None) -> DataFrame:
    """Distinct readable account changes, restricted to ``ops`` when given."""
    return changelog(decoded_feed(spark, base_dir), ACCT_TABLE, ops=ops)


def _change_key(*extra):
    return ["id", *POSITION, *extra]


# ----------------------------------------------------------------------------- running a flow

def run_flow(spark: SparkSession, flow: FlowResult, target: KeyedTarget, rejects_path: str,
             batch_id: int, flow_name: str | None = None) -> None:
    """Quarantine a flow's rejects and apply its rows to the target as one batch."""
    flow.rejects.write.mode("overwrite").parquet(f"{rejects_path.rstrip('/')}/batch={batch_id}")
    target.write_batch(flow.rows, batch_id, flow_name)


def _decoded_for(spark, base_dir, tables: list[str]) -> DataFrame:
    """The decoded feed narrowed to lines the flows of ``tables`` read, kept for reuse.

    Rows and rejects of a flow are two writes over the same lines; persisting the
    narrowed decode parses every line once. It is recomputed from the feed if an
    executor holding part of it is lost.
    """
    decoded = decoded_feed(spark, base_dir)
    keep = F.col("line_error").isin("unparseable", "no_source") | (
        F.concat_ws(".", F.col("source_db"), F.col("source_table")).isin(*tables)
    )
    return decoded.filter(keep).persist(StorageLevel.MEMORY_AND_DISK)


def _written(spark, job: str, result: DataFrame, shared: list[DataFrame]) -> DataFrame:
    """Write ``result`` to a new run folder and return it read back.

    ``shared`` are persisted inputs that several branches of ``result`` read (so the
    feed is parsed once); they are released once the result is written.
    """
    path = f"{run_dir(spark, job)}/result"
    try:
        result.write.parquet(path)
    finally:
        for df in shared:
            df.unpersist()
    return spark.read.parquet(path)


def _sync(spark, base_dir, job: str, make_flow, tables: list[str]) -> DataFrame:
    folder = run_dir(spark, job)
    decoded = _decoded_for(spark, base_dir, tables)
    try:
        target = KeyedTarget(spark, f"{folder}/target")
        run_flow(spark, make_flow(decoded), target, f"{folder}/rejects", 1)
    finally:
        decoded.unpersist()
    return target.current()


def settlement_replace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement sync, replace policy: feed to target in one run, rejects quarantined."""
    return _sync(spark, base_dir, "settlement_replace",
                 lambda d: settlement.settlement_replace(d), [SETTLE_TABLE])


def settlement_mirror_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement sync, mirror policy: live rows upserted, other touched ids deleted."""
    return _sync(spark, base_dir, "settlement_mirror",
                 lambda d: settlement.settlement_mirror(d), [SETTLE_TABLE])


def _account_sync(spark, base_dir, job, policy, corrected) -> DataFrame:
    vo, po, bp = dimensions(spark, base_dir)
    fn = account.account_replace if policy == "replace" else account.account_mirror
    return _sync(spark, base_dir, job, lambda d: fn(d, vo, po, bp, ACCOUNT, corrected), [ACCT_TABLE])


def account_replace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account sync, replace policy, dimensions looked up as they stand at the run."""
    return _account_sync(spark, base_dir, "account_replace", "replace", False)


def account_mirror_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account sync, mirror policy, from the fixed cutoff on."""
    return _account_sync(spark, base_dir, "account_mirror", "mirror", False)


def account_replace_corrected_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account replace with the real add_time written and NULL text kept NULL."""
    return _account_sync(spark, base_dir, "account_replace_corrected", "replace", True)


def account_mirror_corrected_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account mirror with the physical branch attributed."""
    return _account_sync(spark, base_dir, "account_mirror_corrected", "mirror", True)


# ----------------------------------------------------------------------------- feed scans

def envelope_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat, typed envelope fields of every JSON-object line with an object source."""
    return envelopes(decoded_feed(spark, base_dir))


def op_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelope lines of snapshot reads, inserts and updates."""
    return op_filter(envelope_scan(spark, base_dir)).select("feed_offset", "op")


def capture_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelope lines of the captured tables, by exact ``db.table``."""
    return capture_filter(envelope_scan(spark, base_dir), CAPTURE_LIST).select(
        "feed_offset", "source_db", "source_table", "op")


def route_by_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelope lines of the bare table ``settle_profit`` in any database."""
    return route_by_table(envelope_scan(spark, base_dir), "settle_profit").select("feed_offset", "source_db")


def malformed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected feed lines with the first failing test; written as a rejects table."""
    decoded = decoded_feed(spark, base_dir)
    rejects = decoded.select("feed_offset", reject_reason(CAPTURE_LIST).alias("reason")).filter(F.col("reason").isNotNull())
    return _written(spark, "malformed_records", rejects, [])


def table_fan_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """One pass over the feed, one written output per bare table name."""
    lines = envelope_scan(spark, base_dir).filter(F.col("source_table").isin(*FAN_OUT_TABLES))
    path = f"{run_dir(spark, 'table_fan_out')}/by_table"
    lines.select(F.col("source_table").alias("table_name"), "feed_offset").write.partitionBy(
        "table_name").parquet(path)
    return spark.read.parquet(path).select("table_name", "feed_offset")


def after_image(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement upsert lines replaced by their typed after row (unreadable -> NULL)."""
    decoded = decoded_feed(spark, base_dir)
    lines = op_filter(capture_filter(decoded, [SETTLE_TABLE]).filter(F.col("has_after")))
    return lines.select("feed_offset", *decode_struct("after", SETTLE_PROFIT))


def json_typed_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three integer fields of settlement after rows, with a count of unreadable ones."""
    from ledgertide.functions.decode import int_from_text, unreadable

    decoded = decoded_feed(spark, base_dir)
    lines = op_filter(capture_filter(decoded, [SETTLE_TABLE]).filter(F.col("has_after")))
    names = ["biz_type", "amount", "user_type"]
    bad = sum((unreadable(f"after.{n}", SETTLE_PROFIT[n].dataType).cast("int") for n in names), F.lit(0))
    return lines.select("feed_offset", *[int_from_text(f"after.{n}").alias(n) for n in names],
                        bad.cast("int").alias("bad_fields"))


def _acct_after_lines(spark, base_dir) -> DataFrame:
    decoded = decoded_feed(spark, base_dir)
    return op_filter(capture_filter(decoded, [ACCT_TABLE]).filter(F.col("has_after")))


def epoch_to_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """profit_time and add_time of account after rows as zone-less timestamps."""
    from ledgertide.functions.decode import timestamp_from_text

    return _acct_after_lines(spark, base_dir).select(
        "feed_offset",
        timestamp_from_text("after.profit_time").alias("profit_time"),
        timestamp_from_text("after.add_time").alias("add_time"),
    )


def timestamp_gmt_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """profit_time cut to the second, and as 'yyyy-MM-dd HH:mm:ss' text."""
    from ledgertide.functions.decode import timestamp_from_text

    t = timestamp_from_text("after.profit_time")
    return _acct_after_lines(spark, base_dir).select(
        "feed_offset", truncate_to_second(t).alias("profit_time_s"), format_seconds(t).alias("profit_time_text"))


def redelivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change lines of the captured tables delivered more than once, per change."""
    lines = capture_filter(envelope_scan(spark, base_dir), CAPTURE_LIST).filter(F.col("row_id").isNotNull())
    return (
        lines.groupBy("source_table", *POSITION, "row_id")
        .agg(F.count(F.lit(1)).cast("int").alias("copies"), F.min("feed_offset").alias("first_offset"))
        .filter(F.col("copies") > 1)
    )


# ----------------------------------------------------------------------------- changelogs

def changelog_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, keyed settlement changes (all ops) with their binlog position."""
    return _settle_changes(spark, base_dir)


def snapshot_then_tail_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement changes in replay order: snapshot reads first, then by position."""
    changes = _settle_changes(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return _written(spark, "cdc_snapshot_then_tail", snapshot_then_tail(changes), [changes])


def latest_per_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last settlement change of every id, deletes included."""
    decoded = decoded_feed(spark, base_dir)
    changes = readable_changes(decoded, SETTLE_TABLE).select("id", "_op", *POSITION, "feed_offset")
    return latest_per_key(changes).select("id", "_op", *POSITION)


def settle_profit_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current settlement source table rebuilt from its changelog."""
    return current_rows(decoded_feed(spark, base_dir), SETTLE_TABLE)


def acct_profit_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current account source table rebuilt from its changelog."""
    return current_rows(decoded_feed(spark, base_dir), ACCT_TABLE)


def late_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes first delivered after a newer change of the same row was; written as a table."""
    keys = readable_keys(decoded_feed(spark, base_dir), CAPTURE_LIST)
    # One shuffle by (table, id, binlog file) serves the per-change minimum, the in-file
    # window and the per-file summary; a hot id is still spread over its files.
    firsts = (keys.repartition("source_table", "id", "file_no")
              .groupBy("source_table", "id", *POSITION).agg(F.min("feed_offset").alias("first_offset"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    return _written(spark, "late_change_audit", late_changes(firsts, ["source_table", "id"]), [firsts])


# ----------------------------------------------------------------------------- history

def settlement_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each settlement profit record with its period of validity; written as a table."""
    versions = history.settlement_versions(decoded_feed(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    return _written(spark, "settlement_history", history.settlement_history(versions), [versions])


def lost_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes before which something is missing from the feed, and the positions around the gap."""
    changes = history.reported_and_left(decoded_feed(spark, base_dir), CAPTURE_LIST).persist(StorageLevel.MEMORY_AND_DISK)
    return _written(spark, "lost_change_audit", history.lost_changes(changes), [changes])


def settlement_at_booking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each booked account change beside its settlement record as it stood when the change happened."""
    decoded = _decoded_for(spark, base_dir, CAPTURE_LIST)
    timeline = history.booking_timeline(decoded).persist(StorageLevel.MEMORY_AND_DISK)
    found = history.settlement_at_booking(as_of(timeline, "settle_id"))
    return _written(spark, "settlement_at_booking", found, [timeline, decoded])


# ----------------------------------------------------------------------------- filters

def settlement_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement upserts of the handled type with a non-NULL id; ``api_ok`` for non-blank."""
    return filters.settlement_filter(_settle_changes(spark, base_dir, UPSERT_OPS)).select(*_change_key("api_ok"))


def account_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled account upserts of the handled circle."""
    return filters.account_filter(_acct_changes(spark, base_dir, UPSERT_OPS)).select(*_change_key())


def dimension_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the dimension rows the account flow may join."""
    vo, po, _ = dimensions(spark, base_dir)
    return filters.dimension_filter(vo, po)


def time_cutoff_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account upserts added at or after the account flow's cutoff."""
    return filters.time_cutoff(_acct_changes(spark, base_dir, UPSERT_OPS)).select(*_change_key("add_time"))


def record_projection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement upserts narrowed to the 16 target columns, with their position."""
    return filters.record_projection(_settle_changes(spark, base_dir, UPSERT_OPS))


def custom_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user predicate (non-blank id and the settlement type) over settlement upserts."""
    rows = custom_filter(_settle_changes(spark, base_dir, UPSERT_OPS), filters.settlement_api_ok(SETTLEMENT))
    return rows.select(*_change_key())


def custom_flat_map_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user function emitting the after row's id and op for settlement upsert lines."""
    decoded = decoded_feed(spark, base_dir)

    def after_rows(df: DataFrame):
        usable = (
            F.col("line_error").isNull()
            & (F.concat_ws(".", "source_db", "source_table") == SETTLE_TABLE)
            & F.col("op").isin(*UPSERT_OPS)
        )
        row = F.struct(F.col("feed_offset"), F.col("after.id").alias("id"), F.col("op"))
        return F.when(usable, F.array(row)).otherwise(F.array().cast("array<struct<feed_offset:bigint,id:string,op:string>>"))

    return custom_flat_map(decoded, after_rows)


# ----------------------------------------------------------------------------- lookups

def _acct_upserts(spark, base_dir) -> DataFrame:
    return _acct_changes(spark, base_dir, UPSERT_OPS)


def join_virtual_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account upserts inner-joined to their joinable virtual order."""
    vo, _, _ = dimensions(spark, base_dir)
    joined = lookups.join_virtual_order(_acct_upserts(spark, base_dir), vo, "inner")
    return joined.select(*_change_key(), *[F.col(f"vo_{c}").alias(c) for c in lookups.VO_COLUMNS])


def join_pay_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account upserts that have a physical-goods pay order."""
    _, po, _ = dimensions(spark, base_dir)
    return lookups.join_pay_order(_acct_upserts(spark, base_dir), po).select(*_change_key())


def lookup_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account upsert with its virtual order, misses kept."""
    vo, _, _ = dimensions(spark, base_dir)
    joined = lookups.join_virtual_order(_acct_upserts(spark, base_dir), vo, "left")
    return joined.select(*_change_key(), F.col("_vo_id").isNotNull().alias("matched"),
                         *[F.col(f"vo_{c}").alias(c) for c in lookups.VO_COLUMNS])


def fallback_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrichment branch of each account upsert; unmatched changes dropped."""
    vo, po, _ = dimensions(spark, base_dir)
    branched = lookups.with_branch(_acct_upserts(spark, base_dir), vo, po)
    return branched.filter(F.col("branch").isNotNull()).select(*_change_key("branch"))


def first_match_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One brand owner per company: the partner row with the smallest id."""
    _, _, bp = dimensions(spark, base_dir)
    return lookups.first_match_owner(bp)


def scalar_subquery_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand owner of brand-owner account upserts from their company's first partner."""
    _, _, bp = dimensions(spark, base_dir)
    joined = lookups.with_owner(_acct_upserts(spark, base_dir), lookups.first_match_owner(bp))
    owner = F.when((F.col("user_type") == ACCOUNT.brand_owner_user_type) & F.col("biz_company_id").isNotNull(),
                   F.col("bp_brand_owner_id"))
    return joined.select(*_change_key(), owner.alias("relation_brand_owner_id"))


def role_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch, contributor and brand owner of every kept account upsert, as stored."""
    vo, po, bp = dimensions(spark, base_dir)
    enriched = account.attributed(_acct_upserts(spark, base_dir), vo, po, bp)
    return enriched.select(*_change_key("branch"), F.col("_contributor").alias("contribute_user_id"),
                           F.col("_owner").alias("relation_brand_owner_id"))


def remark_choice_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The remark of virtual-order matches: title for the title-remark order types."""
    vo, _, _ = dimensions(spark, base_dir)
    joined = lookups.join_virtual_order(_acct_upserts(spark, base_dir), vo, "inner")
    return joined.select(*_change_key(),
                         remark_choice(F.col("vo_order_type"), F.col("title"), F.col("remark")).alias("remark"))


def code_mapping_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business type of every virtual order; unmapped types give NULL."""
    vo, _, _ = dimensions(spark, base_dir)
    return vo.select("id", code_mapping(F.col("order_type")).alias("biz_type"))


# ----------------------------------------------------------------------------- scalar rules

def prefixed_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shown profit id of account upserts."""
    return _acct_upserts(spark, base_dir).select(
        *_change_key(), prefixed(ACCOUNT.show_id_prefix, F.col("id")).alias("show_profit_id"))


def blank_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blank flags of remark and acct_circle of account upserts."""
    return _acct_upserts(spark, base_dir).select(
        *_change_key(), is_blank(F.col("remark")).alias("remark_blank"),
        is_blank(F.col("acct_circle")).alias("acct_circle_blank"))


def blank_default_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement circle defaulted, and account remark defaulted to the title."""
    decoded = _decoded_for(spark, base_dir, CAPTURE_LIST)
    settle = changelog(decoded, SETTLE_TABLE).filter(F.col("_op").isin(*UPSERT_OPS)).select(
        F.lit("settle").alias("src"), *_change_key(),
        blank_default(F.col("acct_circle"), SETTLEMENT.default_circle).alias("value"))
    acct = changelog(decoded, ACCT_TABLE).filter(F.col("_op").isin(*UPSERT_OPS)).select(
        F.lit("acct").alias("src"), *_change_key(),
        blank_default(F.col("remark"), F.col("title")).alias("value"))
    return _written(spark, "blank_default", settle.unionByName(acct), [decoded])


def blank_to_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """biz_company_id of account upserts with blanks turned into NULL."""
    return _acct_upserts(spark, base_dir).select(
        *_change_key(), blank_to_null(F.col("biz_company_id")).alias("biz_company_id"))


def null_semantics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text splicing of NULL as 'null', and not-equal against NULL (always NULL)."""
    return _acct_upserts(spark, base_dir).select(
        *_change_key(),
        null_as_text(F.col("out_no")).alias("order_no_text"),
        null_as_text(F.col("from_user_id")).alias("from_user_id_text"),
        null_as_text(F.col("user_id")).alias("user_id_text"),
        null_as_text(F.col("remark")).alias("remark_text"),
        (F.col("biz_company_id") != F.lit(None).cast("string")).alias("guard"),
    )


def rows_to_json_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """settlement_replace rows exported as JSON text with every value a string."""
    rows = settlement_replace_job(spark, base_dir)
    path = f"{run_dir(spark, 'rows_to_json')}/export"
    rows_to_json(rows, TARGET_COLUMNS).select("json").write.text(path)
    return spark.read.text(path).select(F.get_json_object("value", "$.id").alias("id"), F.col("value").alias("json"))


# ----------------------------------------------------------------------------- account branches

def _current_acct(spark, base_dir) -> DataFrame:
    return account.current_account_rows(decoded_feed(spark, base_dir)).filter(F.col("id").isNotNull())


def union_all_branches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both enrichments of the current qualifying account rows, duplicates kept."""
    vo, po, bp = dimensions(spark, base_dir)
    return account.mirror_branches(_current_acct(spark, base_dir), vo, po, bp).select("id", "branch", "biz_type")


def insert_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physical branch rows bound by position to the target's 16 columns."""
    vo, po, bp = dimensions(spark, base_dir)
    current = _current_acct(spark, base_dir).filter(account.mirror_qualifies(ACCOUNT))
    physical = lookups.join_pay_order(current, po)
    query = physical.select(
        "id", F.concat(F.lit(ACCOUNT.show_id_prefix), F.col("id")), "out_no", "from_user_id", "from_user_type",
        "user_id", "user_type", "amount", "profit_time", "profit_state", "acct_circle",
        F.lit(ACCOUNT.physical_biz_type), F.lit(None).cast("string"), F.lit(None).cast("string"),
        "remark", "add_time",
    )
    bound = query.toDF(*TARGET_COLUMNS)
    return bound.select(*[F.col(f.name).cast(f.dataType) for f in PROFIT_RECORD.fields])


# ----------------------------------------------------------------------------- sinks

def _prior_target(spark, base_dir, folder, flows=None) -> KeyedTarget:
    target = KeyedTarget(spark, f"{folder}/target", flows=flows)
    target.initialize(read_parquet_table(spark, base_dir, "profit_record_prior", PROFIT_RECORD))
    return target


def sink_upsert_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prior target after applying the settlement mirror's upserts and deletes."""
    folder = run_dir(spark, "sink_upsert_delete")
    target = _prior_target(spark, base_dir, folder)
    target.write_batch(settlement.settlement_mirror_changes(decoded_feed(spark, base_dir)), 1)
    return target.current()


def sink_replace_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prior target after writing settlement_replace rows over it by key."""
    folder = run_dir(spark, "sink_replace_by_key")
    target = _prior_target(spark, base_dir, folder)
    target.write_batch(settlement.settlement_replace(decoded_feed(spark, base_dir)).rows, 1)
    return target.current()


def sink_fan_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both mirror flows writing one target; the settlement flow wins shared ids."""
    return _shared_target(spark, base_dir, "sink_fan_in").current()


def divided_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both mirror flows writing one target that is divided by key, so reading it shuffles nothing."""
    return _shared_target(spark, base_dir, "divided_target", int(spark.conf.get("spark.sql.shuffle.partitions"))).current()


def _shared_target(spark, base_dir, job: str, buckets: int | None = None) -> KeyedTarget:
    """A new target that both mirror flows have written to."""
    target = KeyedTarget(spark, f"{run_dir(spark, job)}/target", flows=["settle", "acct"], buckets=buckets)
    _write_both_mirrors(spark, base_dir, target)
    return target


def _write_both_mirrors(spark, base_dir, target: KeyedTarget) -> None:
    """Both mirror flows into one target, over one persisted decode of the feed."""
    decoded = _decoded_for(spark, base_dir, CAPTURE_LIST)
    try:
        vo, po, bp = dimensions(spark, base_dir)
        target.write_batch(settlement.settlement_mirror_changes(decoded), 1, "settle")
        target.write_batch(account.account_mirror_changes(decoded, vo, po, bp), 1, "acct")
    finally:
        decoded.unpersist()


def custom_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """settlement_replace rows delivered to a per-task user writer, read back."""
    rows = settlement.live(settlement.settlement_replace(decoded_feed(spark, base_dir)).rows)
    folder = f"{run_dir(spark, 'custom_sink')}/delivered"
    ship_package(spark)
    write_with(rows, lambda: JsonLinesFileWriter(folder))
    delivered = spark.read.schema(PROFIT_RECORD).json(folder)
    # A retried task delivers its rows again (at least once); copies are identical rows.
    return delivered.select(*[F.col(f.name).cast(f.dataType) for f in PROFIT_RECORD.fields]).dropDuplicates()


# ----------------------------------------------------------------------------- reconciliation

def _diff(left: DataFrame, right: DataFrame, column: str, kinds: tuple[str, str, str],
          names: tuple[str, str]) -> DataFrame:
    l = left.select("id", F.col(column).alias("_l"), F.lit(True).alias("_in_l"))
    r = right.select("id", F.col(column).alias("_r"), F.lit(True).alias("_in_r"))
    j = l.join(r, "id", "full_outer")
    kind = (
        F.when(F.col("_in_r").isNull(), F.lit(kinds[0]))
        .when(F.col("_in_l").isNull(), F.lit(kinds[1]))
        .when(~F.col("_l").eqNullSafe(F.col("_r")), F.lit(kinds[2]))
    )
    return j.select("id", kind.alias("kind"), F.col("_l").alias(names[0]), F.col("_r").alias(names[1])).filter(
        F.col("kind").isNotNull())


def replace_vs_mirror_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement ids in only one policy's target, or with different amounts."""
    decoded = _decoded_for(spark, base_dir, [SETTLE_TABLE])
    typed = typed_changes(decoded, SETTLE_TABLE)
    rep = settlement.live(settlement.settlement_replace(decoded).rows)
    mir = settlement.live(settlement.settlement_mirror_changes(decoded, typed=typed))
    diff = _diff(rep, mir, "amount", ("only_replace", "only_mirror", "amount_differs"),
                 ("replace_amount", "mirror_amount"))
    return _written(spark, "replace_vs_mirror_diff", diff, [decoded])


def account_replace_vs_mirror_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account ids in only one policy's target, or with a different business type."""
    decoded = _decoded_for(spark, base_dir, [ACCT_TABLE])
    vo, po, bp = dimensions(spark, base_dir)
    rep = settlement.live(account.account_replace(decoded, vo, po, bp).rows)
    mir = settlement.live(account.account_mirror_changes(decoded, vo, po, bp))
    diff = _diff(rep, mir, "biz_type", ("only_replace", "only_mirror", "biz_type_differs"),
                 ("replace_biz_type", "mirror_biz_type"))
    return _written(spark, "account_replace_vs_mirror_diff", diff, [decoded])


# ----------------------------------------------------------------------------- decoded store

def feed_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode the feed once into a store partitioned by source table; read it back.

    Returns the stored envelope fields and each line's test result; the stored row
    images are what the flows read instead of parsing the JSON again.
    """
    decoded = decoded_feed(spark, base_dir)
    path = f"{run_dir(spark, 'feed_store')}/decoded"
    store.store_decoded(decoded, path)
    stored = store.read_decoded(spark, path, decoded.columns)
    return stored.select(*ENVELOPE_COLUMNS, "line_error")


def settlement_mirror_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement mirror sync from the decoded store: one source table's partition, no JSON parsed again."""
    path = f"{run_dir(spark, 'settlement_mirror_stored')}/decoded"
    decoded = decoded_feed(spark, base_dir)
    store.store_decoded(decoded, path)
    return settlement.live(settlement.settlement_mirror_changes(store.read_decoded(spark, path, decoded.columns)))


# ----------------------------------------------------------------------------- reports

def change_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes and deliveries of the captured tables per op and event hour."""
    return reports.change_volume(decoded_feed(spark, base_dir), CAPTURE_LIST)


def capture_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capture delay of the captured tables' changes per event hour."""
    path = f"{base_dir.rstrip('/')}/change_feed.parquet"
    feed = spread_for_parse(spark.read.parquet(path).select("feed_offset", "value", "captured_at"))
    return reports.capture_lag(decode_feed(feed), CAPTURE_LIST)


def payee_settlement_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled profit per payee and day in the target that both mirror flows write."""
    return reports.settled_totals(sink_fan_in(spark, base_dir))


def payee_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payee's settled records in the shared target, with the balance after each."""
    return audits.payee_statement(sink_fan_in(spark, base_dir))


def order_payout_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders from which more profit was paid out than the cash they kept."""
    vo, po, _ = dimensions(spark, base_dir)
    return audits.order_payouts(acct_profit_current(spark, base_dir), vo, po)


def double_count_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account rows of the shared target booked from a settlement that it reports as well."""
    target = _shared_target(spark, base_dir, "double_count_audit").current(with_flow=True)
    return audits.counted_twice(target, acct_profit_current(spark, base_dir), "settle", "acct")


def stale_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the captured tables whose newest change was rejected."""
    return audits.stale_rows(decoded_feed(spark, base_dir), CAPTURE_LIST)


def share_tree_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit shared out under each top-level settlement record, through all levels below it."""
    folder = run_dir(spark, "share_tree_totals")
    current = settle_profit_current(spark, base_dir).select("id", "parent_id", "amount")
    current.write.parquet(f"{folder}/current")
    return audits.share_trees(spark.read.parquet(f"{folder}/current"), f"{folder}/rounds")


def field_drift_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields and their JSON types in the row images of every captured table."""
    return audits.field_profile(read_feed(spark, f"{base_dir.rstrip('/')}/change_feed.parquet"))


def rejects_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined lines of the four sync jobs per table and reason, written as a table.

    The four flows share one decode of the feed, kept for the duration of the write.
    """
    decoded = _decoded_for(spark, base_dir, CAPTURE_LIST)
    vo, po, bp = dimensions(spark, base_dir)
    path = f"{run_dir(spark, 'rejects_summary')}/summary"
    try:
        reports.rejects_summary({
            "settlement_replace": settlement.settlement_replace(decoded).rejects,
            "settlement_mirror": settlement.settlement_mirror(decoded).rejects,
            "account_replace": account.account_replace(decoded, vo, po, bp).rejects,
            "account_mirror": account.account_mirror(decoded, vo, po, bp).rejects,
        }).write.parquet(path)
    finally:
        decoded.unpersist()
    return spark.read.parquet(path)


def target_change_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """What both mirror flows would insert, update or delete in the existing target."""
    folder = run_dir(spark, "target_change_preview")
    target = _prior_target(spark, base_dir, folder, flows=["settle", "acct"])
    _write_both_mirrors(spark, base_dir, target)
    prior = read_parquet_table(spark, base_dir, "profit_record_prior", PROFIT_RECORD)
    return reports.change_preview(prior, target.current())


# ----------------------------------------------------------------------------- dimensions and catalog

def jdbc_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """A whole dimension read in parallel with its declared schema."""
    vo = read_parquet_table(spark, base_dir, "virtual_order", VIRTUAL_ORDER)
    return vo.select("id", "order_type", "company_id", "brand_id", "add_time")


def jdbc_query_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account flow's lookup condition evaluated at the source scan."""
    vo = read_parquet_table(spark, base_dir, "virtual_order", VIRTUAL_ORDER)
    return vo.filter(F.col("order_type") != ACCOUNT.excluded_order_type).select(
        "id", "order_type", "company_id", "brand_id")


def table_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow-listed captured tables that exist in the source catalog."""
    catalog = read_parquet_table(spark, base_dir, "source_catalog")
    return cat.table_discovery(catalog, DISCOVERY_ALLOW)


def table_registration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the typed sources and the target for SQL; a second run is harmless."""
    decoded = decoded_feed(spark, base_dir)
    vo, po, bp = dimensions(spark, base_dir)
    folder = run_dir(spark, "table_registration")
    views = {
        "settle_profit": (changelog(decoded, SETTLE_TABLE), len(SETTLE_PROFIT.fields)),
        "acct_profit": (changelog(decoded, ACCT_TABLE), len(ACCT_PROFIT.fields)),
        "virtual_order": (vo, len(VIRTUAL_ORDER.fields)),
        "pay_order": (po, len(PAY_ORDER.fields)),
        "brand_partner": (bp, len(BRAND_PARTNER.fields)),
    }
    cat.register_tables(spark, "profit", views, "profit_record", PROFIT_RECORD, f"{folder}/profit_record")
    return cat.register_tables(spark, "profit", views, "profit_record", PROFIT_RECORD, f"{folder}/profit_record")
