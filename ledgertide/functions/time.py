"""Zone-free time helpers for TIMESTAMP_NTZ columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgertide.functions.decode import epoch_ntz


def truncate_to_second(ts: Column) -> Column:
    """Cut a TIMESTAMP_NTZ down to the whole second (also before 1970), NULL stays NULL.

    ``date_trunc`` returns a zoned timestamp and would move times in daylight-saving
    gaps, so the fraction is removed by zone-free arithmetic instead.
    """
    micros = F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(1_000_000)), ts)


def format_seconds(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a TIMESTAMP_NTZ cut to the second.

    Casting a zone-less timestamp to text never consults the session time zone, and
    a value without fraction prints without one.
    """
    return truncate_to_second(ts).cast("string")
