"""Reference SQL of the jobs, for DuckDB over the raw tables.

Each constant is a self-contained DuckDB query over views named like the tables
(``change_feed``, ``virtual_order``, ``pay_order``, ``brand_partner``,
``profit_record_prior``, ``source_catalog``). The SQL decodes the JSON feed with
DuckDB's own JSON functions, independently of the Spark code, and states what each
job must return; the tests compare the jobs against it.
"""

from __future__ import annotations

from ledgertide.schemas import ACCT_PROFIT, PROFIT_RECORD, SETTLE_PROFIT
from pyspark.sql import types as T

# Characters that count as blank: Java whitespace (space, tab, line feed, vertical tab,
# form feed, carriage return, U+001C..U+001F, U+1680, U+2000..U+2006, U+2008..U+200A,
# U+2028, U+2029, U+205F, U+3000).
BLANK_RE = r"[\t\n\v\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*"
INT_RE = r"-?[0-9]+"
MOST_MILLIS = (2**63 - 1) // 1000  # what a timestamp in microseconds can hold
DATETIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR regexp_full_match({x}, '{BLANK_RE}'))"


def _typed(img: str, name: str, data_type: T.DataType) -> str:
    """DuckDB expression reading field ``name`` of JSON ``img`` as ``data_type``."""
    txt = f"({img}->>'$.{name}')"
    jt = f"json_type({img}, '$.{name}')"
    if isinstance(data_type, T.StringType):
        return txt
    if isinstance(data_type, T.IntegerType):
        return (f"CASE WHEN {jt} IN ('UBIGINT', 'BIGINT', 'VARCHAR') AND regexp_full_match({txt}, '{INT_RE}') "
                f"THEN try_cast({txt} AS INTEGER) END")
    if isinstance(data_type, T.TimestampNTZType):
        return (f"CASE WHEN {jt} IN ('UBIGINT', 'BIGINT', 'VARCHAR') AND regexp_full_match({txt}, '{INT_RE}') "
                f"AND abs(try_cast({txt} AS HUGEINT)) <= {MOST_MILLIS} "
                f"THEN make_timestamp(CAST({txt} AS BIGINT) * 1000) "
                f"WHEN {jt} = 'VARCHAR' AND regexp_full_match({txt}, '{DATETIME_RE}') "
                f"THEN try_strptime({txt}, '%Y-%m-%d %H:%M:%S') END")
    raise TypeError(data_type)


def _bad(img: str, name: str, data_type: T.DataType) -> str:
    if isinstance(data_type, T.StringType):
        return "0"
    return (f"CASE WHEN coalesce(json_type({img}, '$.{name}'), 'NULL') <> 'NULL' "
            f"AND ({_typed(img, name, data_type)}) IS NULL THEN 1 ELSE 0 END")


# Every feed line as a decoded envelope with its first failing test (line_error).
ENVELOPES_CTE = f"""
raw AS (
  -- Raw tabs, line feeds and carriage returns inside strings are read as themselves.
  SELECT feed_offset, captured_at,
    replace(replace(replace(value, chr(9), '\\t'), chr(10), '\\n'), chr(13), '\\r') AS value
  FROM change_feed
),
lines AS (
  SELECT feed_offset, captured_at, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM raw
),
objs AS (
  SELECT feed_offset, captured_at, CAST(CASE WHEN is_obj THEN value END AS JSON) AS j FROM lines WHERE is_obj
),
env0 AS (
  SELECT feed_offset, captured_at, j,
    j->>'$.op' AS op,
    coalesce(json_type(j, '$.source') = 'OBJECT', false) AS has_source,
    coalesce(json_type(j, '$.before') = 'OBJECT', false) AS has_before,
    coalesce(json_type(j, '$.after') = 'OBJECT', false) AS has_after,
    j->>'$.source.db' AS source_db,
    j->>'$.source.table' AS source_table,
    CASE WHEN regexp_full_match(string_split(j->>'$.source.file', '.')[-1], '{INT_RE}')
         THEN try_cast(string_split(j->>'$.source.file', '.')[-1] AS INTEGER) END AS file_no,
    CASE WHEN regexp_full_match(j->>'$.source.pos', '{INT_RE}') THEN try_cast(j->>'$.source.pos' AS BIGINT) END AS pos,
    CASE WHEN regexp_full_match(j->>'$.source.row', '{INT_RE}') THEN try_cast(j->>'$.source.row' AS INTEGER) END AS row_no,
    CASE WHEN regexp_full_match(j->>'$.ts_ms', '{INT_RE}') THEN try_cast(j->>'$.ts_ms' AS BIGINT) END AS ts_ms,
    CASE WHEN regexp_full_match(j->>'$.source.ts_ms', '{INT_RE}')
         THEN try_cast(j->>'$.source.ts_ms' AS BIGINT) END AS event_ms,
    coalesce(j->>'$.source.snapshot' = 'true', false) AS snapshot
  FROM objs
),
env AS (
  SELECT *,
    CASE WHEN has_after THEN j->>'$.after.id' WHEN has_before THEN j->>'$.before.id' END AS row_id,
    CASE WHEN NOT has_source THEN 'no_source'
         WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
         WHEN op IN ('r', 'c', 'u') AND NOT has_after THEN 'no_image'
         WHEN op = 'd' AND NOT has_before THEN 'no_image' END AS line_error,
    CASE WHEN op = 'd' THEN j->'$.before' ELSE j->'$.after' END AS img
  FROM env0
)"""


def _changes_cte(name: str, db: str, table: str, schema: T.StructType) -> str:
    """CTE ``<name>_lines`` (every usable line, with bad count), ``<name>`` (distinct readable changes)."""
    fields = ",\n    ".join(f"{_typed('img', f.name, f.dataType)} AS {f.name}" for f in schema.fields)
    bad = " + ".join(_bad("img", f.name, f.dataType) for f in schema.fields
                     if not isinstance(f.dataType, T.StringType))
    return f"""
{name}_lines AS (
  SELECT feed_offset, op AS _op, file_no, pos, row_no,
    {fields},
    ({bad}) AS bad_fields
  FROM env
  WHERE line_error IS NULL AND source_db = '{db}' AND source_table = '{table}'
),
{name}_readable AS (SELECT * EXCLUDE (bad_fields) FROM {name}_lines WHERE bad_fields = 0),
{name} AS (
  SELECT * FROM {name}_readable
  QUALIFY row_number() OVER (PARTITION BY id, file_no, pos, row_no ORDER BY feed_offset) = 1
),
{name}_latest AS (
  SELECT * FROM {name}_readable
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_no DESC, pos DESC, row_no DESC, feed_offset) = 1
)"""


SETTLE = _changes_cte("settle", "shop", "settle_profit", SETTLE_PROFIT)
ACCT = _changes_cte("acct", "ledger", "acct_profit", ACCT_PROFIT)
BASE = "WITH " + ENVELOPES_CTE.strip() + "," + SETTLE + "," + ACCT

SETTLE_COLS = ", ".join(SETTLE_PROFIT.fieldNames())
ACCT_COLS = ", ".join(ACCT_PROFIT.fieldNames())
TARGET = ", ".join(PROFIT_RECORD.fieldNames())
KEY = "id, file_no, pos, row_no"


def _with(extra_ctes: str, select: str) -> str:
    return f"{BASE}{(',' + extra_ctes) if extra_ctes else ''}\n{select}"


ENVELOPE_SCAN_SQL = _with("", """SELECT feed_offset, op, source_db, source_table, file_no, pos, row_no, ts_ms,
  snapshot, has_before, has_after, row_id
FROM env WHERE line_error IS NULL OR line_error IN ('bad_op', 'no_image')""")

FEED_STORE_SQL = _with("", """SELECT feed_offset, op, source_db, source_table, file_no, pos, row_no, ts_ms,
  snapshot, has_before, has_after, row_id, line_error
FROM env
UNION ALL
SELECT feed_offset, NULL, NULL, NULL, NULL, NULL, NULL, NULL, false, false, false, NULL, 'unparseable'
FROM lines WHERE NOT is_obj""")

MALFORMED_RECORDS_SQL = _with("", """SELECT feed_offset, 'unparseable' AS reason FROM lines WHERE NOT is_obj
UNION ALL SELECT feed_offset, line_error FROM env WHERE line_error IS NOT NULL
UNION ALL SELECT feed_offset, 'bad_value' FROM settle_lines WHERE bad_fields > 0
UNION ALL SELECT feed_offset, 'bad_value' FROM acct_lines WHERE bad_fields > 0""")

OP_FILTER_SQL = _with("", """SELECT feed_offset, op FROM env
WHERE (line_error IS NULL OR line_error IN ('bad_op', 'no_image')) AND op IN ('r', 'c', 'u')""")

CAPTURE_FILTER_SQL = _with("", """SELECT feed_offset, source_db, source_table, op FROM env
WHERE (line_error IS NULL OR line_error IN ('bad_op', 'no_image'))
  AND source_db || '.' || source_table IN ('shop.settle_profit', 'ledger.acct_profit')""")

ROUTE_BY_TABLE_SQL = _with("", """SELECT feed_offset, source_db FROM env
WHERE (line_error IS NULL OR line_error IN ('bad_op', 'no_image')) AND source_table = 'settle_profit'""")

TABLE_FAN_OUT_SQL = _with("", """SELECT source_table AS table_name, feed_offset FROM env
WHERE (line_error IS NULL OR line_error IN ('bad_op', 'no_image'))
  AND source_table IN ('settle_profit', 'acct_profit')""")

AFTER_IMAGE_SQL = _with("", f"""SELECT feed_offset, {SETTLE_COLS} FROM settle_lines WHERE _op IN ('r', 'c', 'u')""")

JSON_TYPED_EXTRACT_SQL = _with("", f"""SELECT feed_offset, biz_type, amount, user_type,
  CAST(({_bad('img', 'biz_type', T.IntegerType())}) + ({_bad('img', 'amount', T.IntegerType())})
       + ({_bad('img', 'user_type', T.IntegerType())}) AS INTEGER) AS bad_fields
FROM (SELECT feed_offset, img,
        {_typed('img', 'biz_type', T.IntegerType())} AS biz_type,
        {_typed('img', 'amount', T.IntegerType())} AS amount,
        {_typed('img', 'user_type', T.IntegerType())} AS user_type
      FROM env WHERE line_error IS NULL AND source_db = 'shop' AND source_table = 'settle_profit'
        AND op IN ('r', 'c', 'u'))""")

EPOCH_TO_TIMESTAMP_SQL = _with("", """SELECT feed_offset, profit_time, add_time FROM acct_lines
WHERE _op IN ('r', 'c', 'u')""")

TIMESTAMP_GMT_SECONDS_SQL = _with("", """SELECT feed_offset, date_trunc('second', profit_time) AS profit_time_s,
  strftime(date_trunc('second', profit_time), '%Y-%m-%d %H:%M:%S') AS profit_time_text
FROM acct_lines WHERE _op IN ('r', 'c', 'u')""")

CHANGELOG_TABLE_SQL = _with("", f"SELECT {SETTLE_COLS}, _op, file_no, pos, row_no FROM settle")

SNAPSHOT_THEN_TAIL_SQL = _with("", """SELECT id,
  CAST(row_number() OVER (PARTITION BY id ORDER BY file_no, pos, row_no) AS INTEGER) AS step, _op,
  CASE WHEN _op = 'r' THEN 'snapshot' ELSE 'tail' END AS phase
FROM settle""")

LATEST_PER_KEY_SQL = _with("", "SELECT id, _op, file_no, pos, row_no FROM settle_latest")

SETTLE_PROFIT_CURRENT_SQL = _with("", f"SELECT {SETTLE_COLS} FROM settle_latest WHERE _op <> 'd'")
ACCT_PROFIT_CURRENT_SQL = _with("", f"SELECT {ACCT_COLS} FROM acct_latest WHERE _op <> 'd'")

SETTLEMENT_FILTER_SQL = _with("", f"""SELECT {KEY}, NOT {_blank('id')} AS api_ok FROM settle
WHERE _op IN ('r', 'c', 'u') AND biz_type = 9 AND id IS NOT NULL""")

CUSTOM_FILTER_SQL = _with("", f"""SELECT {KEY} FROM settle
WHERE _op IN ('r', 'c', 'u') AND biz_type = 9 AND NOT {_blank('id')}""")

CUSTOM_FLAT_MAP_SQL = _with("", """SELECT feed_offset, j->>'$.after.id' AS id, op FROM env
WHERE line_error IS NULL AND source_db = 'shop' AND source_table = 'settle_profit' AND op IN ('r', 'c', 'u')""")

ACCOUNT_FILTER_SQL = _with("", f"""SELECT {KEY} FROM acct
WHERE _op IN ('r', 'c', 'u') AND profit_state = 1 AND acct_circle = 'PG11111'""")

DIMENSION_FILTER_SQL = """SELECT 'virtual_order' AS dim, id FROM virtual_order WHERE order_type <> 2
UNION ALL SELECT 'pay_order', id FROM pay_order WHERE pay_cate = 200100"""

TIME_CUTOFF_SQL = _with("", f"""SELECT {KEY}, add_time FROM acct
WHERE _op IN ('r', 'c', 'u') AND add_time >= TIMESTAMP '2023-06-05 15:43:56'""")

RECORD_PROJECTION_SQL = _with("", f"SELECT {TARGET}, file_no, pos, row_no FROM settle WHERE _op IN ('r', 'c', 'u')")

_VO = "(SELECT id AS vo_id, order_type, company_id, brand_id FROM virtual_order WHERE order_type <> 2)"
_PO = "(SELECT DISTINCT id AS po_id FROM pay_order WHERE pay_cate = 200100)"
_OWNERS = """owners AS (
  SELECT company_id, arg_min_null(brand_owner_id, id) AS brand_owner_id FROM brand_partner
  WHERE company_id IS NOT NULL GROUP BY company_id
)"""

JOIN_VIRTUAL_ORDER_SQL = _with("", f"""SELECT a.id, a.file_no, a.pos, a.row_no, v.order_type, v.company_id, v.brand_id
FROM acct a JOIN {_VO} v ON a.out_no = v.vo_id WHERE a._op IN ('r', 'c', 'u')""")

JOIN_PAY_ORDER_SQL = _with("", f"""SELECT {KEY} FROM acct a
WHERE a._op IN ('r', 'c', 'u') AND NOT {_blank('a.pay_order_no')}
  AND a.pay_order_no IN (SELECT id FROM pay_order WHERE pay_cate = 200100)""")

LOOKUP_JOIN_SQL = _with("", f"""SELECT a.id, a.file_no, a.pos, a.row_no, v.vo_id IS NOT NULL AS matched,
  v.order_type, v.company_id, v.brand_id
FROM acct a LEFT JOIN {_VO} v ON a.out_no = v.vo_id WHERE a._op IN ('r', 'c', 'u')""")

_BRANCHED = f"""branched AS (
  SELECT a.*, v.vo_id, v.order_type AS vo_order_type, v.company_id AS vo_company_id, v.brand_id AS vo_brand_id,
    CASE WHEN v.vo_id IS NOT NULL THEN 'virtual'
         WHEN NOT {_blank('a.pay_order_no')} AND p.po_id IS NOT NULL THEN 'physical' END AS branch,
    o.brand_owner_id AS bp_owner
  FROM acct a LEFT JOIN {_VO} v ON a.out_no = v.vo_id
  LEFT JOIN {_PO} p ON a.pay_order_no = p.po_id
  LEFT JOIN owners o ON a.biz_company_id = o.company_id
  WHERE a._op IN ('r', 'c', 'u')
),
attributed AS (
  SELECT *,
    CASE WHEN branch = 'virtual' THEN CASE vo_order_type WHEN 6 THEN 10 WHEN 1 THEN 11 WHEN 5 THEN 12 END
         ELSE 20 END AS a_biz_type,
    CASE WHEN branch = 'virtual' THEN CASE WHEN vo_order_type IN (1, 5, 6) AND user_type = 92 THEN vo_company_id END
         ELSE CASE WHEN user_type = 92 AND NOT {_blank('biz_company_id')} THEN biz_company_id END END AS a_contributor,
    CASE WHEN branch = 'virtual' THEN CASE WHEN vo_order_type IN (1, 5, 6) AND user_type = 90 THEN vo_brand_id END
         ELSE CASE WHEN user_type = 90 AND NOT {_blank('biz_company_id')} THEN bp_owner END END AS a_owner,
    CASE WHEN branch = 'virtual' AND vo_order_type IN (1, 5) THEN title ELSE remark END AS a_remark
  FROM branched WHERE branch IS NOT NULL
)"""

FALLBACK_LOOKUP_SQL = _with(_OWNERS + "," + _BRANCHED, f"SELECT {KEY}, branch FROM attributed")

ROLE_ATTRIBUTION_SQL = _with(_OWNERS + "," + _BRANCHED, f"""SELECT {KEY}, branch,
  a_contributor AS contribute_user_id, a_owner AS relation_brand_owner_id FROM attributed""")

FIRST_MATCH_LOOKUP_SQL = "WITH " + _OWNERS + "\nSELECT company_id, brand_owner_id FROM owners"

SCALAR_SUBQUERY_LOOKUP_SQL = _with(_OWNERS, f"""SELECT a.id, a.file_no, a.pos, a.row_no,
  CASE WHEN a.user_type = 90 AND a.biz_company_id IS NOT NULL THEN
    (SELECT o.brand_owner_id FROM owners o WHERE o.company_id = a.biz_company_id) END AS relation_brand_owner_id
FROM acct a WHERE a._op IN ('r', 'c', 'u')""")

REMARK_CHOICE_SQL = _with("", f"""SELECT a.id, a.file_no, a.pos, a.row_no,
  CASE WHEN v.order_type IN (1, 5) THEN a.title ELSE a.remark END AS remark
FROM acct a JOIN {_VO} v ON a.out_no = v.vo_id WHERE a._op IN ('r', 'c', 'u')""")

CODE_MAPPING_SQL = """SELECT id, CAST(CASE order_type WHEN 6 THEN 10 WHEN 1 THEN 11 WHEN 5 THEN 12 END AS INTEGER) AS biz_type
FROM virtual_order"""

PREFIXED_ID_SQL = _with("", f"SELECT {KEY}, 'JSD' || id AS show_profit_id FROM acct WHERE _op IN ('r', 'c', 'u')")

BLANK_TEST_SQL = _with("", f"""SELECT {KEY}, {_blank('remark')} AS remark_blank, {_blank('acct_circle')} AS acct_circle_blank
FROM acct WHERE _op IN ('r', 'c', 'u')""")

BLANK_DEFAULT_SQL = _with("", f"""SELECT 'settle' AS src, {KEY},
  CASE WHEN {_blank('acct_circle')} THEN 'PG11111' ELSE acct_circle END AS value
FROM settle WHERE _op IN ('r', 'c', 'u')
UNION ALL
SELECT 'acct', {KEY}, CASE WHEN {_blank('remark')} THEN title ELSE remark END
FROM acct WHERE _op IN ('r', 'c', 'u')""")

BLANK_TO_NULL_SQL = _with("", f"""SELECT {KEY}, CASE WHEN {_blank('biz_company_id')} THEN NULL ELSE biz_company_id END AS biz_company_id
FROM acct WHERE _op IN ('r', 'c', 'u')""")

NULL_SEMANTICS_SQL = _with("", f"""SELECT {KEY}, coalesce(out_no, 'null') AS order_no_text,
  coalesce(from_user_id, 'null') AS from_user_id_text, coalesce(user_id, 'null') AS user_id_text,
  coalesce(remark, 'null') AS remark_text, CAST(NULL AS BOOLEAN) AS guard
FROM acct WHERE _op IN ('r', 'c', 'u')""")

REDELIVERY_AUDIT_SQL = _with("", """SELECT source_table, file_no, pos, row_no, row_id,
  CAST(count(*) AS INTEGER) AS copies, min(feed_offset) AS first_offset
FROM env
WHERE (line_error IS NULL OR line_error IN ('bad_op', 'no_image'))
  AND source_db || '.' || source_table IN ('shop.settle_profit', 'ledger.acct_profit') AND row_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1""")

LATE_CHANGE_AUDIT_SQL = _with("""firsts AS (
  SELECT 'settle_profit' AS source_table, id, file_no, pos, row_no, min(feed_offset) AS first_offset
  FROM settle_readable GROUP BY ALL
  UNION ALL
  SELECT 'acct_profit', id, file_no, pos, row_no, min(feed_offset) FROM acct_readable GROUP BY ALL
)""", """SELECT f.* FROM firsts f
WHERE EXISTS (SELECT 1 FROM firsts g WHERE g.source_table = f.source_table AND g.id = f.id
  AND (g.file_no, g.pos, g.row_no) > (f.file_no, f.pos, f.row_no) AND g.first_offset < f.first_offset)""")

SETTLEMENT_HISTORY_SQL = _with("", f"""SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY file_no, pos, row_no) AS INTEGER) AS version,
  valid_from, valid_to, {TARGET.removeprefix('id, ')}
FROM (
  SELECT s.*, make_timestamp(e.event_ms * 1000) AS valid_from,
    lead(make_timestamp(e.event_ms * 1000)) OVER (PARTITION BY s.id ORDER BY s.file_no, s.pos, s.row_no) AS valid_to
  FROM settle s JOIN env e USING (feed_offset) WHERE s.id IS NOT NULL
) WHERE _op <> 'd' AND biz_type = 9""")


def _lost_changes(name: str, schema: T.StructType) -> str:
    """Changes of CTE ``name`` whose before image is not the row that the change before left."""
    was = ", ".join(f"{_typed('before', f.name, f.dataType)} AS {f.name}" for f in schema.fields)
    bad = " + ".join(_bad("before", f.name, f.dataType) for f in schema.fields)
    now = ", ".join(f"{f.name} := {f.name}" for f in schema.fields)
    return f"""SELECT source_table, id, file_no, pos, row_no, _op, prev_file_no, prev_pos, prev_row_no FROM (
  SELECT c.*, b.was, b.bad, b.source_table,
    lag(file_no) OVER w AS prev_file_no, lag(pos) OVER w AS prev_pos, lag(row_no) OVER w AS prev_row_no,
    lag(CASE WHEN _op <> 'd' THEN struct_pack({now}) END) OVER w AS had
  FROM {name} c JOIN (
    SELECT feed_offset, source_table, CASE WHEN op IN ('u', 'd') AND has_before THEN struct_pack({now}) END AS was,
      op IN ('u', 'd') AND has_before AND bad > 0 AS bad
    FROM (SELECT feed_offset, source_table, op, has_before, {was}, ({bad}) AS bad
          FROM (SELECT *, j->'$.before' AS before FROM env))) b USING (feed_offset)
  WINDOW w AS (PARTITION BY id ORDER BY file_no, pos, row_no)
) WHERE bad OR had IS DISTINCT FROM was"""


LOST_CHANGE_AUDIT_SQL = _with("", f"{_lost_changes('settle', SETTLE_PROFIT)}\nUNION ALL\n{_lost_changes('acct', ACCT_PROFIT)}")

SETTLEMENT_AT_BOOKING_SQL = _with("", f"""SELECT id, file_no, pos, row_no, amount, settle_id,
  s.file_no AS settle_file_no, s.pos AS settle_pos, s.row_no AS settle_row_no,
  s.biz_type AS settle_biz_type, s.state AS settle_state, s.amount AS settle_amount
FROM (
  SELECT a.id, a.file_no, a.pos, a.row_no, a.amount, a.oc_profit_id AS settle_id,
    (SELECT arg_max_null(CASE WHEN s._op <> 'd' THEN s END, (s.file_no, s.pos, s.row_no)) FROM settle s
     WHERE s.id = a.oc_profit_id AND (s.file_no, s.pos, s.row_no) <= (a.file_no, a.pos, a.row_no)) AS s
  FROM acct a WHERE a._op IN ('r', 'c', 'u') AND NOT {_blank('a.oc_profit_id')})""")

# --- the four flows -------------------------------------------------------------------

SETTLEMENT_REPLACE_CTE = f"""settle_replace AS (
  SELECT id, show_profit_id, order_no, from_user_id, from_user_type, user_id, user_type, amount,
    date_trunc('second', profit_time) AS profit_time, state,
    CASE WHEN {_blank('acct_circle')} THEN 'PG11111' ELSE acct_circle END AS acct_circle,
    biz_type, contribute_user_id, relation_brand_owner_id, remark,
    date_trunc('second', add_time) AS add_time
  FROM settle_readable
  WHERE _op IN ('r', 'c', 'u') AND biz_type = 9 AND NOT {_blank('id')}
    AND from_user_type IS NOT NULL AND user_type IS NOT NULL AND amount IS NOT NULL
    AND state IS NOT NULL AND profit_time IS NOT NULL AND add_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_no DESC, pos DESC, row_no DESC, feed_offset) = 1
)"""

SETTLEMENT_MIRROR_CTE = f"""settle_mirror AS (
  SELECT {TARGET} FROM settle_latest WHERE _op <> 'd' AND id IS NOT NULL AND biz_type = 9
)"""

SETTLEMENT_REPLACE_SQL = _with(SETTLEMENT_REPLACE_CTE, f"SELECT {TARGET} FROM settle_replace")
SETTLEMENT_MIRROR_SQL = _with(SETTLEMENT_MIRROR_CTE, f"SELECT {TARGET} FROM settle_mirror")


def _account_replace_cte(corrected: bool) -> str:
    def text(x: str) -> str:
        return x if corrected else f"coalesce({x}, 'null')"
    add_time = "date_trunc('second', add_time)" if corrected else "date_trunc('second', profit_time)"
    extra = "AND add_time IS NOT NULL" if corrected else ""
    return f"""acct_replace AS (
  SELECT id, 'JSD' || id AS show_profit_id, {text('out_no')} AS order_no, {text('from_user_id')} AS from_user_id,
    from_user_type, {text('user_id')} AS user_id, user_type, amount,
    date_trunc('second', profit_time) AS profit_time, profit_state AS state, acct_circle,
    CAST(a_biz_type AS INTEGER) AS biz_type,
    CASE WHEN {_blank('a_contributor')} THEN NULL ELSE a_contributor END AS contribute_user_id,
    CASE WHEN {_blank('a_owner')} THEN NULL ELSE a_owner END AS relation_brand_owner_id,
    {text(f"CASE WHEN {_blank('a_remark')} THEN title ELSE a_remark END")} AS remark,
    {add_time} AS add_time
  FROM attributed
  WHERE profit_state = 1 AND acct_circle = 'PG11111'
    AND NOT (user_type IS NULL AND (branch = 'physical' OR vo_order_type IN (1, 5, 6)))
    AND profit_time IS NOT NULL {extra}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_no DESC, pos DESC, row_no DESC, feed_offset) = 1
)"""


def _account_mirror_cte(corrected: bool) -> str:
    if corrected:
        p_contrib = "CASE WHEN user_type = 92 AND biz_company_id IS NOT NULL THEN biz_company_id END"
        p_owner = "CASE WHEN user_type = 90 AND biz_company_id IS NOT NULL THEN o.brand_owner_id END"
    else:
        p_contrib = p_owner = "CAST(NULL AS VARCHAR)"
    return f"""mirror_current AS (
  SELECT * FROM acct_latest
  WHERE _op <> 'd' AND id IS NOT NULL AND profit_state = 1 AND acct_circle = 'PG11111'
    AND add_time >= TIMESTAMP '2023-06-05 15:43:56'
),
mirror_branches AS (
  SELECT c.id, 'JSD' || c.id AS show_profit_id, c.out_no AS order_no, c.from_user_id, c.from_user_type,
    c.user_id, c.user_type, c.amount, c.profit_time, c.profit_state AS state, c.acct_circle,
    CAST(CASE v.order_type WHEN 6 THEN 10 WHEN 1 THEN 11 WHEN 5 THEN 12 END AS INTEGER) AS biz_type,
    CASE WHEN v.order_type IN (1, 5, 6) AND c.user_type = 92 THEN v.company_id END AS contribute_user_id,
    CASE WHEN v.order_type IN (1, 5, 6) AND c.user_type = 90 THEN v.brand_id END AS relation_brand_owner_id,
    CASE WHEN v.order_type IN (1, 5) THEN c.title ELSE c.remark END AS remark,
    c.add_time, 'virtual' AS branch
  FROM mirror_current c JOIN {_VO} v ON c.out_no = v.vo_id
  UNION ALL
  SELECT c.id, 'JSD' || c.id, c.out_no, c.from_user_id, c.from_user_type, c.user_id, c.user_type, c.amount,
    c.profit_time, c.profit_state, c.acct_circle, 20,
    {p_contrib.replace('user_type', 'c.user_type').replace('biz_company_id', 'c.biz_company_id')},
    {p_owner.replace('user_type', 'c.user_type').replace('biz_company_id', 'c.biz_company_id')},
    c.remark, c.add_time, 'physical'
  FROM mirror_current c LEFT JOIN owners o ON c.biz_company_id = o.company_id
  WHERE NOT {_blank('c.pay_order_no')} AND c.pay_order_no IN (SELECT id FROM pay_order WHERE pay_cate = 200100)
),
acct_mirror AS (
  SELECT * EXCLUDE (branch) FROM mirror_branches
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY branch DESC) = 1
)"""


ACCOUNT_REPLACE_SQL = _with(_OWNERS + "," + _BRANCHED + "," + _account_replace_cte(False),
                            f"SELECT {TARGET} FROM acct_replace")
ACCOUNT_REPLACE_CORRECTED_SQL = _with(_OWNERS + "," + _BRANCHED + "," + _account_replace_cte(True),
                                      f"SELECT {TARGET} FROM acct_replace")
ACCOUNT_MIRROR_SQL = _with(_OWNERS + "," + _account_mirror_cte(False), f"SELECT {TARGET} FROM acct_mirror")
ACCOUNT_MIRROR_CORRECTED_SQL = _with(_OWNERS + "," + _account_mirror_cte(True), f"SELECT {TARGET} FROM acct_mirror")

UNION_ALL_BRANCHES_SQL = _with(_OWNERS + "," + _account_mirror_cte(False),
                               "SELECT id, branch, biz_type FROM mirror_branches")

INSERT_SELECT_SQL = _with(_OWNERS + "," + _account_mirror_cte(False),
                          f"SELECT {TARGET} FROM mirror_branches WHERE branch = 'physical'")

SINK_UPSERT_DELETE_SQL = _with(SETTLEMENT_MIRROR_CTE, f"""SELECT {TARGET} FROM settle_mirror
UNION ALL SELECT {TARGET} FROM profit_record_prior WHERE id NOT IN (SELECT id FROM settle WHERE id IS NOT NULL)""")

SINK_REPLACE_BY_KEY_SQL = _with(SETTLEMENT_REPLACE_CTE, f"""SELECT {TARGET} FROM settle_replace
UNION ALL SELECT {TARGET} FROM profit_record_prior WHERE id NOT IN (SELECT id FROM settle_replace)""")

SINK_FAN_IN_SQL = _with(SETTLEMENT_MIRROR_CTE + "," + _OWNERS + "," + _account_mirror_cte(False), f"""
SELECT {TARGET} FROM settle_mirror
UNION ALL SELECT {TARGET} FROM acct_mirror WHERE id NOT IN (SELECT id FROM settle_mirror)""")

REPLACE_VS_MIRROR_DIFF_SQL = _with(SETTLEMENT_REPLACE_CTE + "," + SETTLEMENT_MIRROR_CTE, """SELECT
  coalesce(r.id, m.id) AS id,
  CASE WHEN m.id IS NULL THEN 'only_replace' WHEN r.id IS NULL THEN 'only_mirror' ELSE 'amount_differs' END AS kind,
  r.amount AS replace_amount, m.amount AS mirror_amount
FROM settle_replace r FULL OUTER JOIN settle_mirror m ON r.id = m.id
WHERE r.id IS NULL OR m.id IS NULL OR r.amount IS DISTINCT FROM m.amount""")

ACCOUNT_REPLACE_VS_MIRROR_DIFF_SQL = _with(
    _OWNERS + "," + _BRANCHED + "," + _account_replace_cte(False) + "," + _account_mirror_cte(False), """SELECT
  coalesce(r.id, m.id) AS id,
  CASE WHEN m.id IS NULL THEN 'only_replace' WHEN r.id IS NULL THEN 'only_mirror' ELSE 'biz_type_differs' END AS kind,
  r.biz_type AS replace_biz_type, m.biz_type AS mirror_biz_type
FROM acct_replace r FULL OUTER JOIN acct_mirror m ON r.id = m.id
WHERE r.id IS NULL OR m.id IS NULL OR r.biz_type IS DISTINCT FROM m.biz_type""")

CHANGE_VOLUME_SQL = _with("", """SELECT source_table, op,
  make_timestamp((event_ms - ((event_ms % 3600000) + 3600000) % 3600000) * 1000) AS event_hour,
  count(DISTINCT (row_id, file_no, pos, row_no)) AS changes, count(*) AS lines
FROM env
WHERE line_error IS NULL AND source_db || '.' || source_table IN ('shop.settle_profit', 'ledger.acct_profit')
GROUP BY ALL""")

CAPTURE_LAG_SQL = _with("", """SELECT source_table,
  make_timestamp((event_ms - ((event_ms % 3600000) + 3600000) % 3600000) * 1000) AS event_hour,
  count(*) AS changes, avg(epoch_us(captured_at) // 1000 - event_ms) AS mean_lag_ms,
  max(epoch_us(captured_at) // 1000 - event_ms) AS max_lag_ms
FROM (
  SELECT * FROM env
  WHERE line_error IS NULL AND event_ms IS NOT NULL
    AND source_db || '.' || source_table IN ('shop.settle_profit', 'ledger.acct_profit')
  QUALIFY row_number() OVER (
    PARTITION BY source_table, event_ms // 3600000, row_id, file_no, pos, row_no ORDER BY feed_offset) = 1)
GROUP BY ALL""")

PAYEE_SETTLEMENT_TOTALS_SQL = f"""SELECT user_id, CAST(profit_time AS DATE) AS day, count(*) AS records,
  CAST(sum(coalesce(amount, 0)) AS BIGINT) AS amount
FROM ({SINK_FAN_IN_SQL}) WHERE state = 1 GROUP BY ALL"""

PAYEE_STATEMENT_SQL = f"""SELECT user_id, row_number() OVER w AS entry_no, id, profit_time, amount,
  CAST(sum(coalesce(amount, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance
FROM ({SINK_FAN_IN_SQL}) WHERE state = 1
WINDOW w AS (PARTITION BY user_id ORDER BY profit_time NULLS LAST, id)"""

ORDER_PAYOUT_AUDIT_SQL = _with("""orders AS (
  SELECT 'virtual' AS order_kind, id, pay_cash AS paid, refund_amount, pay_time FROM virtual_order
  UNION ALL SELECT 'pay', id, amount, refund_amount, pay_time FROM pay_order
),
shares AS (
  SELECT CASE WHEN out_no IN (SELECT id FROM virtual_order) THEN 'virtual' ELSE 'pay' END AS order_kind,
    CASE WHEN out_no IN (SELECT id FROM virtual_order) THEN out_no ELSE pay_order_no END AS id, coalesce(amount, 0) AS amount
  FROM acct_latest WHERE _op <> 'd' AND profit_state = 1 AND refund_time IS NULL
)""", """SELECT order_kind, o.id AS order_id, count(*) AS shares, CAST(sum(amount) AS BIGINT) AS payout,
  CAST(CASE WHEN pay_time IS NULL THEN 0 ELSE coalesce(paid, 0) - coalesce(refund_amount, 0) END AS BIGINT) AS cash
FROM shares s JOIN orders o USING (order_kind, id) GROUP BY ALL HAVING payout > cash""")

DOUBLE_COUNT_AUDIT_SQL = _with(SETTLEMENT_MIRROR_CTE + "," + _OWNERS + "," + _account_mirror_cte(False), f"""
SELECT m.id, s.id AS settle_id, m.biz_type, m.amount, s.amount AS settle_amount
FROM acct_mirror m JOIN acct_latest a ON a.id = m.id AND a._op <> 'd' JOIN settle_mirror s ON s.id = a.oc_profit_id
WHERE m.id NOT IN (SELECT id FROM settle_mirror) AND NOT {_blank('a.oc_profit_id')}""")

STALE_ROW_AUDIT_SQL = _with(f"""rejects AS ({MALFORMED_RECORDS_SQL.removeprefix(BASE)}),
readable AS (
  SELECT 'settle_profit' AS source_table, id, file_no, pos, row_no FROM settle
  UNION ALL SELECT 'acct_profit', id, file_no, pos, row_no FROM acct
),
shown AS (SELECT source_table, id, max((file_no, pos, row_no)) AS place FROM readable GROUP BY ALL)""", """
SELECT r.source_table, r.id, r.file_no, r.pos, r.row_no, r.reason,
  place[1] AS shown_file_no, place[2] AS shown_pos, place[3] AS shown_row_no
FROM (
  SELECT source_table, row_id AS id, file_no, pos, row_no, reason FROM env JOIN rejects USING (feed_offset)
  WHERE row_id IS NOT NULL AND has_source AND source_db || '.' || source_table IN ('shop.settle_profit', 'ledger.acct_profit')
  QUALIFY row_number() OVER (PARTITION BY source_table, row_id ORDER BY file_no DESC, pos DESC, row_no DESC, reason DESC) = 1
) r LEFT JOIN shown USING (source_table, id)
WHERE place IS NULL OR (r.file_no, r.pos, r.row_no) > place""")

TARGET_CHANGE_OUTPUT_SQL = _with(f"""arrived AS (
  SELECT feed_offset, id, (file_no, pos, row_no) AS place,
    CASE WHEN _op <> 'd' AND biz_type = 9 THEN struct_pack({', '.join(f'{c} := {c}' for c in PROFIT_RECORD.fieldNames())}) END AS shown
  FROM settle_readable WHERE id IS NOT NULL
),
applied AS (
  SELECT * FROM (SELECT *, max(place) OVER (PARTITION BY id ORDER BY feed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
                 FROM arrived) WHERE newest IS NULL OR place > newest
),
steps AS (
  SELECT feed_offset, shown AS after, lag(shown) OVER (PARTITION BY id ORDER BY feed_offset) AS before FROM applied
)""", """SELECT feed_offset, CASE WHEN before IS NULL THEN 'insert' ELSE 'update_after' END AS kind, unnest(after)
FROM steps WHERE after IS NOT NULL AND after IS DISTINCT FROM before
UNION ALL
SELECT feed_offset, CASE WHEN after IS NULL THEN 'delete' ELSE 'update_before' END, unnest(before)
FROM steps WHERE before IS NOT NULL AND after IS DISTINCT FROM before""")

MULTI_TABLE_SQL = _with(
    SETTLEMENT_REPLACE_CTE + "," + _OWNERS + "," + _BRANCHED + "," + _account_replace_cte(False),
    f"""SELECT 'settlement' AS target, {TARGET} FROM settle_replace
UNION ALL SELECT 'account', {TARGET} FROM acct_replace""")

_CHANGED = " OR ".join(f"p.{c} IS DISTINCT FROM n.{c}" for c in PROFIT_RECORD.fieldNames() if c != "id")

# The existing target after both mirror flows have written to it.
_SHARED_TARGET = SETTLEMENT_MIRROR_CTE + "," + _OWNERS + "," + _account_mirror_cte(False) + f""",
new_target AS (
  SELECT {TARGET} FROM settle_mirror
  UNION ALL SELECT {TARGET} FROM acct_mirror WHERE id NOT IN (SELECT id FROM settle_mirror)
  UNION ALL SELECT {TARGET} FROM profit_record_prior
  WHERE id NOT IN (SELECT id FROM settle WHERE id IS NOT NULL) AND id NOT IN (SELECT id FROM acct WHERE id IS NOT NULL)
)"""
SHARED_TARGET_SQL = _with(_SHARED_TARGET, f"SELECT {TARGET} FROM new_target")
TARGET_CHANGE_PREVIEW_SQL = _with(_SHARED_TARGET, f"""SELECT coalesce(p.id, n.id) AS id,
  CASE WHEN p.id IS NULL THEN 'inserted' WHEN n.id IS NULL THEN 'deleted' ELSE 'updated' END AS status
FROM profit_record_prior p FULL OUTER JOIN new_target n ON p.id = n.id
WHERE p.id IS NULL OR n.id IS NULL OR {_CHANGED}""")

JDBC_TABLE_SCAN_SQL = "SELECT id, order_type, company_id, brand_id, add_time FROM virtual_order"
JDBC_QUERY_SCAN_SQL = "SELECT id, order_type, company_id, brand_id FROM virtual_order WHERE order_type <> 2"
TABLE_DISCOVERY_SQL = """SELECT table_schema, table_name FROM source_catalog
WHERE table_schema || '.' || table_name IN ('shop.settle_profit', 'ledger.acct_profit', 'shop.settle_profit_hist')"""

# Walks up from every record, keeping the path, until there is no parent or it is on the path.
SHARE_TREE_TOTALS_SQL = _with(f"""links AS (
  SELECT c.id, c.amount, p.id AS parent FROM (SELECT * FROM settle_latest WHERE _op <> 'd') c
  LEFT JOIN (SELECT id FROM settle_latest WHERE _op <> 'd') p ON c.parent_id = p.id AND NOT {_blank('c.parent_id')}
),
walk AS (
  SELECT id, parent, [id] AS path FROM links
  UNION ALL
  SELECT w.id, l.parent, list_append(w.path, l.id) FROM walk w JOIN links l ON w.parent = l.id
  WHERE NOT list_contains(w.path, w.parent)
),
ends AS (
  SELECT id, parent IS NOT NULL AS looped, len(path) AS level,
    CASE WHEN parent IS NULL THEN path[-1] ELSE list_min(path[list_position(path, parent):]) END AS root_id
  FROM walk WHERE parent IS NULL OR list_contains(path, parent)
)""", """SELECT root_id, looped, count(*) AS records,
  CAST(CASE WHEN NOT looped THEN max(level) END AS INTEGER) AS levels, CAST(sum(coalesce(amount, 0)) AS BIGINT) AS amount
FROM ends JOIN links USING (id) GROUP BY root_id, looped""").replace("WITH", "WITH RECURSIVE", 1)

_DECLARED = ", ".join(f"('{db}', '{table}', '{name}')" for db, table, schema in (
    ("shop", "settle_profit", SETTLE_PROFIT), ("ledger", "acct_profit", ACCT_PROFIT)) for name in schema.fieldNames())
FIELD_DRIFT_AUDIT_SQL = _with(f"""images AS (
  SELECT source_db, source_table, feed_offset, CASE WHEN has_after THEN j->'$.after' ELSE j->'$.before' END AS image
  FROM env WHERE has_source AND (has_after OR has_before)
),
fields AS (SELECT source_db, source_table, feed_offset, image, unnest(json_keys(image)) AS field FROM images),
known AS (
  SELECT DISTINCT source_db, source_table, field FROM fields
  UNION
  SELECT * FROM (VALUES {_DECLARED}) d(source_db, source_table, field)
  WHERE EXISTS (SELECT 1 FROM images i WHERE i.source_db = d.source_db AND i.source_table = d.source_table)
),
typed AS (
  SELECT i.source_db, i.source_table, k.field, i.feed_offset, i.image->('$."' || k.field || '"') AS v
  FROM images i JOIN known k ON i.source_db IS NOT DISTINCT FROM k.source_db AND i.source_table IS NOT DISTINCT FROM k.source_table
)""", f"""SELECT source_db, source_table, field, CASE
    WHEN v IS NULL THEN 'missing' WHEN json_type(v) = 'VARCHAR' THEN 'string'
    WHEN json_type(v) IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(json_type(v))
    WHEN regexp_full_match(CAST(v AS VARCHAR), '{INT_RE}') THEN 'integer' ELSE 'number' END AS value_type,
  count(*) AS lines, min(feed_offset) AS first_offset, max(feed_offset) AS last_offset
FROM typed GROUP BY ALL""")


def oracle_queries() -> dict[str, str]:
    """Reference SQL by job name; stream forms share the SQL of their batch job."""
    return {
        "cdc_envelope_scan": ENVELOPE_SCAN_SQL,
        "malformed_records": MALFORMED_RECORDS_SQL,
        "feed_store": FEED_STORE_SQL,
        "cdc_op_filter": OP_FILTER_SQL,
        "cdc_capture_filter": CAPTURE_FILTER_SQL,
        "route_by_table": ROUTE_BY_TABLE_SQL,
        "table_fan_out": TABLE_FAN_OUT_SQL,
        "cdc_after_image": AFTER_IMAGE_SQL,
        "json_typed_extract": JSON_TYPED_EXTRACT_SQL,
        "epoch_to_timestamp": EPOCH_TO_TIMESTAMP_SQL,
        "timestamp_gmt_seconds": TIMESTAMP_GMT_SECONDS_SQL,
        "cdc_changelog_table": CHANGELOG_TABLE_SQL,
        "cdc_snapshot_then_tail": SNAPSHOT_THEN_TAIL_SQL,
        "latest_per_key": LATEST_PER_KEY_SQL,
        "settle_profit_current": SETTLE_PROFIT_CURRENT_SQL,
        "acct_profit_current": ACCT_PROFIT_CURRENT_SQL,
        "settlement_filter": SETTLEMENT_FILTER_SQL,
        "custom_filter": CUSTOM_FILTER_SQL,
        "custom_flat_map": CUSTOM_FLAT_MAP_SQL,
        "account_filter": ACCOUNT_FILTER_SQL,
        "dimension_filter": DIMENSION_FILTER_SQL,
        "time_cutoff": TIME_CUTOFF_SQL,
        "record_projection": RECORD_PROJECTION_SQL,
        "join_virtual_order": JOIN_VIRTUAL_ORDER_SQL,
        "join_pay_order": JOIN_PAY_ORDER_SQL,
        "lookup_join": LOOKUP_JOIN_SQL,
        "fallback_lookup": FALLBACK_LOOKUP_SQL,
        "role_attribution": ROLE_ATTRIBUTION_SQL,
        "first_match_lookup": FIRST_MATCH_LOOKUP_SQL,
        "scalar_subquery_lookup": SCALAR_SUBQUERY_LOOKUP_SQL,
        "remark_choice": REMARK_CHOICE_SQL,
        "code_mapping": CODE_MAPPING_SQL,
        "prefixed_id": PREFIXED_ID_SQL,
        "blank_test": BLANK_TEST_SQL,
        "blank_default": BLANK_DEFAULT_SQL,
        "blank_to_null": BLANK_TO_NULL_SQL,
        "null_semantics": NULL_SEMANTICS_SQL,
        "redelivery_audit": REDELIVERY_AUDIT_SQL,
        "late_change_audit": LATE_CHANGE_AUDIT_SQL,
        "settlement_replace": SETTLEMENT_REPLACE_SQL,
        "settlement_mirror": SETTLEMENT_MIRROR_SQL,
        "account_replace": ACCOUNT_REPLACE_SQL,
        "account_mirror": ACCOUNT_MIRROR_SQL,
        "account_replace_corrected": ACCOUNT_REPLACE_CORRECTED_SQL,
        "account_mirror_corrected": ACCOUNT_MIRROR_CORRECTED_SQL,
        "union_all_branches": UNION_ALL_BRANCHES_SQL,
        "insert_select": INSERT_SELECT_SQL,
        "sink_upsert_delete": SINK_UPSERT_DELETE_SQL,
        "sink_replace_by_key": SINK_REPLACE_BY_KEY_SQL,
        "sink_fan_in": SINK_FAN_IN_SQL,
        "custom_sink": SETTLEMENT_REPLACE_SQL,
        "replace_vs_mirror_diff": REPLACE_VS_MIRROR_DIFF_SQL,
        "account_replace_vs_mirror_diff": ACCOUNT_REPLACE_VS_MIRROR_DIFF_SQL,
        "change_volume": CHANGE_VOLUME_SQL,
        "capture_lag": CAPTURE_LAG_SQL,
        "target_change_preview": TARGET_CHANGE_PREVIEW_SQL,
        "jdbc_table_scan": JDBC_TABLE_SCAN_SQL,
        "jdbc_query_scan": JDBC_QUERY_SCAN_SQL,
        "table_discovery": TABLE_DISCOVERY_SQL,
        "settlement_replace_stream": SETTLEMENT_REPLACE_SQL,
        "settlement_mirror_stream": SETTLEMENT_MIRROR_SQL,
        "account_replace_stream": ACCOUNT_REPLACE_SQL,
        "account_mirror_stream": ACCOUNT_MIRROR_SQL,
        "stream_resume": SETTLEMENT_REPLACE_SQL,
        "stream_late_changes": SETTLEMENT_MIRROR_SQL,
        "stream_retraction": ACCOUNT_MIRROR_SQL,
        "stream_dimension_refresh": ACCOUNT_REPLACE_SQL,
        "target_compaction": SETTLEMENT_MIRROR_SQL,
        "target_compaction_live": SETTLEMENT_MIRROR_SQL,
        "shared_target_stream": SHARED_TARGET_SQL,
        "multi_table_stream": MULTI_TABLE_SQL,
        "settlement_history": SETTLEMENT_HISTORY_SQL,
        "lost_change_audit": LOST_CHANGE_AUDIT_SQL,
        "settlement_at_booking": SETTLEMENT_AT_BOOKING_SQL,
        "payee_statement": PAYEE_STATEMENT_SQL,
        "order_payout_audit": ORDER_PAYOUT_AUDIT_SQL,
        "double_count_audit": DOUBLE_COUNT_AUDIT_SQL,
        "stale_row_audit": STALE_ROW_AUDIT_SQL,
        "share_tree_totals": SHARE_TREE_TOTALS_SQL,
        "field_drift_audit": FIELD_DRIFT_AUDIT_SQL,
        "target_change_output": TARGET_CHANGE_OUTPUT_SQL,
        "divided_target": SINK_FAN_IN_SQL,
        "journal_delivery": SINK_FAN_IN_SQL,
        "settlement_mirror_stored": SETTLEMENT_MIRROR_SQL,
        "payee_settlement_totals": PAYEE_SETTLEMENT_TOTALS_SQL,
    }
