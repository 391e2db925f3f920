"""Audits over the feed and the shared target: money paid or counted twice, rows gone stale."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.text import is_not_blank
from ledgertide.operators.trees import roots
from ledgertide.schemas import CAPTURED, POSITION
from ledgertide.sources.changelog import IMAGE_SQL, reject_reason
from ledgertide.sources.feed import capture_filter, decode_feed, qualified_name


def _cash(paid: str) -> Column:
    """What an order kept: the amount paid less refunds, nothing while it is unpaid."""
    kept = F.coalesce(F.col(paid), F.lit(0)).cast("long") - F.coalesce("refund_amount", F.lit(0))
    return F.when(F.col("pay_time").isNull(), 0).otherwise(kept)


def order_payouts(shares: DataFrame, virtual_order: DataFrame, pay_order: DataFrame) -> DataFrame:
    """Orders from which more profit was paid out than the cash they kept.

    ``shares`` are current account rows. Settled and not refunded ones are summed per pair of
    order numbers before they meet the orders, so an order with very many shares arrives as a
    few rows, and so do the blank numbers that most rows may have.
    """
    paid = shares.filter((F.col("profit_state") == 1) & F.col("refund_time").isNull())
    sums = paid.groupBy("out_no", "pay_order_no").agg(
        F.count(F.lit(1)).alias("shares"), F.sum(F.coalesce("amount", F.lit(0))).alias("payout"))
    virtual = virtual_order.select(F.col("id").alias("_virtual"), _cash("pay_cash").alias("_virtual_cash"))
    pay = pay_order.select(F.col("id").alias("_pay"), _cash("amount").alias("_pay_cash"))
    found = sums.join(virtual, F.col("out_no") == F.col("_virtual"), "left").join(
        pay, F.col("_virtual").isNull() & (F.col("pay_order_no") == F.col("_pay")), "left")
    orders = found.filter("_virtual IS NOT NULL OR _pay IS NOT NULL").groupBy(
        F.when(F.col("_virtual").isNotNull(), "virtual").otherwise("pay").alias("order_kind"),
        F.coalesce("_virtual", "_pay").alias("order_id"),
    ).agg(F.sum("shares").alias("shares"), F.sum("payout").alias("payout"),
          F.max(F.coalesce("_virtual_cash", "_pay_cash")).alias("cash"))
    return orders.filter(F.col("payout") > F.col("cash"))


def counted_twice(target: DataFrame, account_rows: DataFrame, settle_flow: str, account_flow: str) -> DataFrame:
    """Account rows of the shared target booked from a settlement row that it also holds.

    ``target`` has the ``flow`` that each row came from; ``account_rows`` are the current
    source rows, which name the settlement in ``oc_profit_id``.
    """
    booked = account_rows.filter(is_not_blank(F.col("oc_profit_id"))).select("id", F.col("oc_profit_id").alias("settle_id"))
    accounts = target.filter(F.col("flow") == account_flow).select("id", "biz_type", "amount")
    settlements = target.filter(F.col("flow") == settle_flow).select(
        F.col("id").alias("settle_id"), F.col("amount").alias("settle_amount"))
    return accounts.join(booked, "id").join(settlements, "settle_id").select(
        "id", "settle_id", "biz_type", "amount", "settle_amount")


def stale_rows(decoded: DataFrame, tables: list[str]) -> DataFrame:
    """Rows whose newest change was rejected, with the older change that targets go on showing.

    One grouped reduction per table and id: the newest reject and the newest readable change.
    """
    lines = capture_filter(decoded, tables).select(
        "source_table", F.coalesce(F.when(F.col("line_error").isNull(), F.expr(f"{IMAGE_SQL}.id")), "row_id").alias("id"),
        *POSITION, reject_reason(tables).alias("reason"))
    at = F.struct(*POSITION)
    newest = lines.filter(F.col("id").isNotNull()).groupBy("source_table", "id").agg(
        F.max(F.when(F.col("reason").isNotNull(), F.struct(*POSITION, "reason"))).alias("_reject"),
        F.max(F.when(F.col("reason").isNull(), at)).alias("_shown"))
    reject = F.struct(*[F.col(f"_reject.{c}").alias(c) for c in POSITION])
    stale = F.col("_reject").isNotNull() & (F.col("_shown").isNull() | (reject > F.col("_shown")))
    return newest.filter(stale).select(
        "source_table", "id", "_reject.*", *[F.col(f"_shown.{c}").alias(f"shown_{c}") for c in POSITION])


def payee_statement(target: DataFrame) -> DataFrame:
    """Each payee's settled records in order of profit time, with the balance after each.

    Entries are ranked within (payee, day) and daily totals carry place and balance on, so a
    payee with a tenth of all rows is spread over days and is never sorted in one task.
    """
    rows = target.filter(F.col("state") == 1).select(
        "user_id", "id", "profit_time", "amount", F.struct("user_id").alias("_payee"),
        F.struct(F.col("profit_time").isNull().alias("last"), F.to_date("profit_time").alias("day")).alias("_day"))
    in_day = Window.partitionBy("_payee", "_day").orderBy("profit_time", "id")
    money = F.coalesce("amount", F.lit(0)).cast("long")
    placed = rows.select("*", F.row_number().over(in_day).alias("_entry"), F.sum(money).over(
        in_day.rowsBetween(Window.unboundedPreceding, 0)).alias("_balance"))
    earlier = Window.partitionBy("_payee").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("_payee", "_day").agg(F.count(F.lit(1)).alias("_n"), F.sum(money).alias("_sum")).select(
        "_payee", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum"))
    return placed.join(days, ["_payee", "_day"]).select(
        "user_id", (F.col("_n") + F.col("_entry")).alias("entry_no"), "id", "profit_time", "amount",
        (F.col("_sum") + F.col("_balance")).alias("balance"))


def share_trees(settlements: DataFrame, folder: str) -> DataFrame:
    """Profit shared out under each top-level settlement record, or under each loop of records.

    A parent that is blank or that no record has as id is no parent. Rounds are written below
    ``folder``, a new one.
    """
    amounts = settlements.select("id", "parent_id", F.coalesce("amount", F.lit(0)).cast("long").alias("amount"))
    parents = amounts.select(F.col("id").alias("parent_id"))
    named = amounts.filter(is_not_blank(F.col("parent_id"))).join(parents, "parent_id").select("id", "parent_id")
    links = amounts.select("id").join(named, "id", "left")
    return roots(links, folder).join(amounts.select("id", "amount"), "id").groupBy("root_id", "looped").agg(
        F.count(F.lit(1)).alias("records"), F.max("level").alias("levels"), F.sum("amount").alias("amount"))


# JSON types by the head of a variant's type name; all other names are of numbers.
VALUE_TYPES = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def image_shapes(feed: DataFrame) -> DataFrame:
    """How many row images of each captured table have the same fields with the same JSON types.

    ``fields`` holds the names, sorted, with their types. Every line gives one row to group,
    however many fields it has. A name repeated in one image counts once, by its first value.
    """
    lenient = {"allowUnquotedControlChars": "true"}
    lines = decode_feed(feed.withColumn("line", F.col("value")), ["id"])
    usable = (F.col("has_after") | F.col("has_before")) & (
        F.col("line_error").isNull() | F.col("line_error").isin("bad_op", "no_image"))
    names = F.create_map(*[F.lit(x) for pair in VALUE_TYPES.items() for x in pair])

    def image(of: str) -> Column:
        parsed = F.from_json("line", f"before map<string,{of}>, after map<string,{of}>", lenient)
        return F.transform(F.array(parsed), lambda p: F.coalesce(p["after"], p["before"]))[0]

    def typed(values: Column) -> Column:
        def field(name: Column) -> Column:
            head = F.regexp_extract(F.coalesce(F.schema_of_variant(values[name]), F.lit("VOID")), "^[A-Z]+", 0)
            return F.struct(name.alias("field"), F.coalesce(names[head], F.lit("number")).alias("value_type"))
        return F.transform(F.array_sort(F.array_distinct(F.map_keys(values))), field)

    def told_apart(fields: Column) -> Column:
        # A variant drops the zeros of 1.0 and rounds very long integers; the text tells them apart.
        texts = F.when(F.exists(fields, lambda f: f["value_type"] == "number"), image("string"))
        return F.transform(F.array(texts), lambda text: F.transform(fields, lambda f: F.struct(
            f["field"].alias("field"),
            F.when((f["value_type"] == "number") & text[f["field"]].rlike(r"\A-?[0-9]+\z"), "integer")
            .otherwise(f["value_type"]).alias("value_type"))))[0]

    # Lambda arguments are computed once, so each line is parsed once for all of its fields.
    shape = F.transform(F.transform(F.array(image("variant")), typed), told_apart)
    return lines.select("source_db", "source_table", "feed_offset", F.explode(F.when(usable, shape)).alias("fields")).groupBy(
        "source_db", "source_table", "fields").agg(
        F.count(F.lit(1)).alias("lines"), F.min("feed_offset").alias("first_offset"), F.max("feed_offset").alias("last_offset"))


def field_profile(feed: DataFrame) -> DataFrame:
    """The JSON types of every field in the row images of each captured table.

    A field that another image of the table has, or that the jobs declare for it, counts as
    'missing' where an image lacks it. The feed is read once: its few shapes of images are kept,
    and types and missing fields both come from them.
    """
    table = ["source_db", "source_table"]
    sizes = [F.sum("lines").alias("lines"), F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")]
    shapes = image_shapes(feed).persist(StorageLevel.MEMORY_AND_DISK)
    counts = ["lines", "first_offset", "last_offset"]
    found = shapes.select(*table, *counts, F.inline("fields")).groupBy(*table, "field", "value_type").agg(*sizes)
    sets = shapes.groupBy(*table, F.col("fields.field").alias("names")).agg(*sizes)
    declared = F.lit(None).cast("array<string>")
    for name, schema in CAPTURED.items():
        declared = F.when(qualified_name() == name, F.array(*map(F.lit, schema.fieldNames()))).otherwise(declared)
    known = found.select(*table, "field").union(sets.select(*table, F.explode(declared))).distinct()
    known = known.select(F.struct(*table).alias("_table"), "field")
    missing = sets.withColumn("_table", F.struct(*table)).join(known, "_table").filter(~F.array_contains("names", F.col("field")))
    missing = missing.groupBy(*table, "field").agg(*sizes).withColumn("value_type", F.lit("missing"))
    return found.unionByName(missing)
