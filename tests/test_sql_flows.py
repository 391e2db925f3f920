import os

from ledgertide import jobs
from ledgertide.plans import account, settlement, sql_flows


def test_sql_mirror_flows_equal_the_dataframe_flows(spark, varied_dir):
    base = varied_dir
    decoded = jobs.decoded_feed(spark, base)
    vo, po, bp = jobs.dimensions(spark, base)
    sql_flows.register_current_views(spark, decoded, {"virtual_order": vo, "pay_order": po, "brand_partner": bp})
    cases = [
        (sql_flows.settlement_mirror_sql(spark), settlement.live(settlement.settlement_mirror(decoded).rows)),
        (sql_flows.account_mirror_sql(spark), settlement.live(account.account_mirror(decoded, vo, po, bp).rows)),
    ]
    for by_sql, by_frames in cases:
        assert by_sql.columns == by_frames.columns
        assert sorted(map(tuple, by_sql.collect())) == sorted(map(tuple, by_frames.collect()))
