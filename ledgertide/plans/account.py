"""Account flow: account profit changes enriched from orders, payments and partners.

``account_replace`` enriches every eligible change from its virtual order, else its
physical-goods payment, and keeps the latest written change per id. ``account_mirror``
first reduces each id to its current row, then keeps it when it qualifies now and one
of the two enrichments exists (the virtual one wins). ``corrected=True`` fixes three
apparent defects of the original jobs: the real ``add_time`` is written and NULL text
stays NULL (replace), and the physical branch is attributed (mirror).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.codes import ACCOUNT, AccountCodes
from ledgertide.functions.text import blank_default, blank_to_null, is_not_blank, null_as_text, prefixed
from ledgertide.functions.time import truncate_to_second
from ledgertide.operators.enrich import (
    code_mapping,
    physical_brand_owner,
    physical_contributor,
    remark_choice,
    virtual_brand_owner,
    virtual_contributor,
)
from ledgertide.operators.filters import account_eligible, cutoff_literal
from ledgertide.operators.lookups import LookupSides, lookup_sides, with_branch_sides, with_owner_side
from ledgertide.plans.settlement import FlowResult, _change_rejects, line_rejects
from ledgertide.schemas import ACCT_TABLE, POSITION, PROFIT_RECORD, UPSERT_OPS
from ledgertide.sources.changelog import latest_per_key, readable_changes, typed_changes


def account_changes(decoded: DataFrame, ops: list[str] | None = None,
                    typed: DataFrame | None = None) -> DataFrame:
    """Readable account changes, restricted to ``ops`` when given."""
    changes = readable_changes(decoded, ACCT_TABLE, typed=typed)
    return changes.filter(F.col("_op").isin(*ops)) if ops else changes


def attributed(changes: DataFrame, virtual_order: DataFrame, pay_order: DataFrame,
               brand_partner: DataFrame, codes: AccountCodes = ACCOUNT,
               sides: LookupSides | None = None) -> DataFrame:
    """Changes with their branch and the raw business type, contributor, owner and remark.

    Drops changes that match neither lookup. Contributor, owner and remark are taken as
    stored here; blank handling is the caller's.
    """
    sides = sides or lookup_sides(virtual_order, pay_order, brand_partner, codes)
    enriched = with_owner_side(with_branch_sides(changes, sides), sides.owners)
    enriched = enriched.filter(F.col("branch").isNotNull())
    ot, ut = F.col("vo_order_type"), F.col("user_type")
    virtual = F.col("branch") == "virtual"
    return enriched.select(
        "*",
        F.when(virtual, code_mapping(ot, codes)).otherwise(F.lit(codes.physical_biz_type)).alias("_biz_type"),
        F.when(virtual, virtual_contributor(ot, ut, F.col("vo_company_id"), codes))
        .otherwise(physical_contributor(ut, F.col("biz_company_id"), True, codes)).alias("_contributor"),
        F.when(virtual, virtual_brand_owner(ot, ut, F.col("vo_brand_id"), codes))
        .otherwise(physical_brand_owner(ut, F.col("biz_company_id"), F.col("bp_brand_owner_id"), True, codes))
        .alias("_owner"),
        F.when(virtual, remark_choice(ot, F.col("title"), F.col("remark"), codes))
        .otherwise(F.col("remark")).alias("_remark"),
    )


def account_replace(decoded: DataFrame, virtual_order: DataFrame, pay_order: DataFrame,
                    brand_partner: DataFrame, codes: AccountCodes = ACCOUNT,
                    corrected: bool = False, sides: LookupSides | None = None) -> FlowResult:
    """Replace policy of the account flow, as described in the module docstring.

    Quarantined changes: NULL ``profit_state`` (any circle); NULL ``user_type`` where the
    attribution rule needs it (physical branch, or an attributed order type); NULL
    ``profit_time`` on a row to be written; with ``corrected``, NULL ``add_time`` too.
    """
    typed = typed_changes(decoded, ACCT_TABLE)
    changes = account_changes(decoded, UPSERT_OPS, typed)
    state_rejects = _change_rejects(
        changes, F.when(F.col("profit_state").isNull(), F.lit("null_profit_state")), ACCT_TABLE)
    eligible = changes.filter(account_eligible(codes))
    enriched = attributed(eligible, virtual_order, pay_order, brand_partner, codes, sides)
    needs_user_type = (F.col("branch") == "physical") | F.col("vo_order_type").isin(*codes.attributed_order_types)
    reason = (
        F.when(F.col("user_type").isNull() & needs_user_type, F.lit("null_user_type"))
        .when(F.col("profit_time").isNull(), F.lit("null_profit_time"))
    )
    if corrected:
        reason = reason.when(F.col("add_time").isNull(), F.lit("null_add_time"))
    rejects = _change_rejects(enriched, reason, ACCT_TABLE)
    ok = enriched.filter(reason.isNull())
    remark = blank_default(F.col("_remark"), F.col("title"))
    text = (lambda c: c) if corrected else null_as_text
    profit_time = truncate_to_second(F.col("profit_time"))
    written = ok.select(
        "id",
        prefixed(codes.show_id_prefix, F.col("id")).alias("show_profit_id"),
        text(F.col("out_no")).alias("order_no"),
        text(F.col("from_user_id")).alias("from_user_id"),
        "from_user_type",
        text(F.col("user_id")).alias("user_id"),
        "user_type",
        "amount",
        profit_time.alias("profit_time"),
        F.col("profit_state").alias("state"),
        "acct_circle",
        F.col("_biz_type").cast("int").alias("biz_type"),
        blank_to_null(F.col("_contributor")).alias("contribute_user_id"),
        blank_to_null(F.col("_owner")).alias("relation_brand_owner_id"),
        text(remark).alias("remark"),
        (truncate_to_second(F.col("add_time")) if corrected else profit_time).alias("add_time"),
        *POSITION,
        "feed_offset",
    )
    rows = latest_per_key(written).drop("feed_offset").withColumn("_deleted", F.lit(False))
    all_rejects = line_rejects(decoded, ACCT_TABLE, typed).unionByName(state_rejects).unionByName(rejects)
    return FlowResult(rows, all_rejects)


def current_account_rows(decoded: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Per id the latest readable account change (any op), with its position."""
    return latest_per_key(account_changes(decoded, typed=typed))


def mirror_qualifies(codes: AccountCodes = ACCOUNT):
    """Current row test of the mirror policy: live, eligible and added from the cutoff on."""
    return (
        (F.col("_op") != "d")
        & account_eligible(codes)
        & (F.col("add_time") >= cutoff_literal(codes.add_time_cutoff))
    )


def _mirror_columns(codes: AccountCodes, biz_type, contributor, owner, remark) -> list:
    return [
        "id",
        prefixed(codes.show_id_prefix, F.col("id")).alias("show_profit_id"),
        F.col("out_no").alias("order_no"),
        "from_user_id", "from_user_type", "user_id", "user_type", "amount", "profit_time",
        F.col("profit_state").alias("state"),
        "acct_circle",
        biz_type.cast("int").alias("biz_type"),
        contributor.alias("contribute_user_id"),
        owner.alias("relation_brand_owner_id"),
        remark.alias("remark"),
        "add_time",
    ]


def mirror_branches(current: DataFrame, virtual_order: DataFrame, pay_order: DataFrame,
                    brand_partner: DataFrame, codes: AccountCodes = ACCOUNT,
                    corrected: bool = False) -> DataFrame:
    """Both enrichments of the qualifying current rows, concatenated with duplicates kept.

    One row per matching branch (``branch`` 'virtual' or 'physical'); an id matching
    both gives two rows. Target columns plus ``branch`` and the position. Both lookups
    run as left joins in one pass and the matches are exploded into rows.
    """
    sides = lookup_sides(virtual_order, pay_order, brand_partner, codes)
    vo, po = sides.virtual_orders, sides.physical_payments
    joined = (
        current.filter(mirror_qualifies(codes))
        .join(vo, F.col("out_no") == vo["_vo_id"], "left")
        .join(po, F.col("pay_order_no") == po["_po_id"], "left")
    )
    if corrected:
        joined = with_owner_side(joined, sides.owners)
    matches = F.array_compact(F.array(
        F.when(F.col("_vo_id").isNotNull(), F.lit("virtual")),
        F.when(is_not_blank(F.col("pay_order_no")) & F.col("_po_id").isNotNull(), F.lit("physical")),
    ))
    rows = joined.withColumn("branch", F.explode(matches))
    ot, ut = F.col("vo_order_type"), F.col("user_type")
    virtual = F.col("branch") == "virtual"
    if corrected:
        p_contributor = physical_contributor(ut, F.col("biz_company_id"), False, codes)
        p_owner = physical_brand_owner(ut, F.col("biz_company_id"), F.col("bp_brand_owner_id"), False, codes)
    else:
        # As written, the SQL job compares with NULL using '<>', which is never true.
        p_contributor = F.lit(None).cast("string")
        p_owner = F.lit(None).cast("string")
    return rows.select(
        *_mirror_columns(
            codes,
            F.when(virtual, code_mapping(ot, codes)).otherwise(F.lit(codes.physical_biz_type)),
            F.when(virtual, virtual_contributor(ot, ut, F.col("vo_company_id"), codes)).otherwise(p_contributor),
            F.when(virtual, virtual_brand_owner(ot, ut, F.col("vo_brand_id"), codes)).otherwise(p_owner),
            F.when(virtual, remark_choice(ot, F.col("title"), F.col("remark"), codes)).otherwise(F.col("remark")),
        ),
        "branch", *POSITION,
    )


def account_mirror_changes(decoded: DataFrame, virtual_order: DataFrame, pay_order: DataFrame,
                           brand_partner: DataFrame, codes: AccountCodes = ACCOUNT,
                           corrected: bool = False, typed: DataFrame | None = None,
                           sides: LookupSides | None = None) -> DataFrame:
    """Per touched id: the mirror row (the virtual enrichment wins) or a tombstone.

    The current rows are already one per id, so both lookups run as left joins in one
    pass over them and the branch is chosen per row; rows that no longer qualify, or
    match neither lookup, become tombstones. One pass means the feed is read once.
    """
    current = current_account_rows(decoded, typed).filter(F.col("id").isNotNull())
    sides = sides or lookup_sides(virtual_order, pay_order, brand_partner, codes)
    candidates = with_branch_sides(current, sides)
    if corrected:
        candidates = with_owner_side(candidates, sides.owners)
    branch = F.when(F.coalesce(mirror_qualifies(codes), F.lit(False)), F.col("branch"))
    candidates = candidates.withColumn("branch", branch)
    ot, ut = F.col("vo_order_type"), F.col("user_type")
    virtual = F.col("branch") == "virtual"
    if corrected:
        p_contributor = physical_contributor(ut, F.col("biz_company_id"), False, codes)
        p_owner = physical_brand_owner(ut, F.col("biz_company_id"), F.col("bp_brand_owner_id"), False, codes)
    else:
        # As written, the SQL job compares with NULL using '<>', which is never true.
        p_contributor = F.lit(None).cast("string")
        p_owner = F.lit(None).cast("string")
    live = F.col("branch").isNotNull()
    columns = _mirror_columns(
        codes,
        F.when(virtual, code_mapping(ot, codes)).otherwise(F.lit(codes.physical_biz_type)),
        F.when(virtual, virtual_contributor(ot, ut, F.col("vo_company_id"), codes)).otherwise(p_contributor),
        F.when(virtual, virtual_brand_owner(ot, ut, F.col("vo_brand_id"), codes)).otherwise(p_owner),
        F.when(virtual, remark_choice(ot, F.col("title"), F.col("remark"), codes)).otherwise(F.col("remark")),
    )
    rows = candidates.select(*columns, *POSITION, (~live).alias("_deleted"))
    # A tombstone carries only its id and position.
    return rows.select(
        *[F.col(f.name) if f.name == "id" else F.when(~F.col("_deleted"), F.col(f.name)).cast(f.dataType).alias(f.name)
          for f in PROFIT_RECORD.fields],
        *POSITION, "_deleted",
    )


def account_mirror(decoded: DataFrame, virtual_order: DataFrame, pay_order: DataFrame,
                   brand_partner: DataFrame, codes: AccountCodes = ACCOUNT,
                   corrected: bool = False, sides: LookupSides | None = None) -> FlowResult:
    """Mirror policy of the account flow: rows and tombstones, with quarantined lines.

    ``sides`` are lookup sides prepared once (:func:`lookup_sides`) for dimensions that
    do not change, such as a stream's start-time snapshot.
    """
    typed = typed_changes(decoded, ACCT_TABLE)
    rows = account_mirror_changes(decoded, virtual_order, pay_order, brand_partner, codes, corrected, typed, sides)
    return FlowResult(rows, line_rejects(decoded, ACCT_TABLE, typed))
