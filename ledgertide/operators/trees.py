"""Roots of parent links, at any depth and with loops, by pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roots(links: DataFrame, folder: str) -> DataFrame:
    """``id``, ``root_id``, ``looped`` and ``level`` (1 for a root, NULL at a loop) of every record.

    ``links`` has unique ``id`` and ``parent_id``, NULL for a root and else another row's id.
    Each round joins the records that have not met a root yet to the record their pointer
    leads to, and takes over its pointer. Pointers double their reach, so rounds grow with the
    logarithm of the depth. What never meets a root leads to a loop, whose smallest id names it.
    Every round is written below ``folder``, a new one, and the next starts from its files.
    """
    spark = links.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    # least: the smallest id among the ``steps`` records from ``id`` up to its pointer.
    at_root = F.col("parent_id").isNull()
    known = written(links.select(
        "id", F.coalesce("parent_id", "id").alias("up"), F.when(at_root, 0).otherwise(1).cast("long").alias("steps"),
        F.col("id").alias("least"), at_root.alias("ended")), "round-0")
    state, number = None, 0
    while True:
        open_ = known.filter("NOT ended")
        # Pointers that still lead to as many records after doubling lead to loops only, and
        # their smallest ids are final once another doubling leaves them as they are.
        new = open_.agg(F.count(F.lit(1)), F.count_distinct("up"), F.sum(F.xxhash64("id", "least").cast("decimal(38,0)"))).first()
        if new[0] == 0 or new == state:
            break
        state, number = new, number + 1
        above = known.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"),
                             F.col("least").alias("_least"), F.col("ended").alias("_ended"))
        moved = open_.join(above, "up").select(
            "id", F.col("_up").alias("up"), (F.col("steps") + F.col("_steps")).alias("steps"),
            F.least("least", "_least").alias("least"), F.col("_ended").alias("ended"))
        known = written(known.filter("ended").unionByName(moved), f"round-{number}")
    trees = known.filter("ended").select(
        "id", F.col("up").alias("root_id"), F.lit(False).alias("looped"), (F.col("steps") + 1).cast("int").alias("level"))
    on_loop = known.filter("NOT ended").select(F.col("id").alias("up"), F.col("least").alias("root_id"))
    return trees.unionByName(known.filter("NOT ended").join(on_loop, "up").select(
        "id", "root_id", F.lit(True).alias("looped"), F.lit(None).cast("int").alias("level")))
