"""Exact duplicates by a tree-merge of sorted digest runs.

Every input partition yields one run: its texts' digests in order, each with its smallest
row and the number of rows behind it. Rounds then merge ``fan_in`` neighbouring runs into
one until a single run is left, so a text that makes up a third of the corpus never sends
more than one row per run into a merge. A digest is a 64-bit hash; rows only merge when the
SHA-256 and the length of the whole text agree too.

Defined results: a null text counts as empty; a row with a null id stays only where its
text has no row with an id; of rows that repeat both id and text exactly one stays; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.storage import stored

KEY = ["digest", "text_sha256", "n_bytes"]


def normalised(text: str) -> F.Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def with_key(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with one struct column ``key`` that identifies the normalised text."""
    plain = docs.withColumn("key", normalised(text))
    return plain.withColumn(
        "key",
        F.struct(
            F.xxhash64("key").alias("digest"),
            F.sha2(F.col("key").cast("binary"), 256).alias("text_sha256"),
            F.octet_length("key").alias("n_bytes"),
        ),
    )


def merge_runs(rows: DataFrame, fan_in: int = 16) -> DataFrame:
    """One row per text: its smallest row (``keep``) and its number of rows.

    ``rows`` has the key columns, ``run`` (0, 1, ...) and ``keep``, an ordered struct. The
    minimum of a struct makes Spark aggregate over sorted keys, so each level reads sorted
    runs and leaves sorted runs.
    """
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    level = rows.select("run", *KEY, "keep", F.lit(1).cast("long").alias("group_size"))
    while True:
        level = level.groupBy(F.floor(F.col("run") / fan_in).alias("run"), *KEY).agg(
            F.min("keep").alias("keep"), F.sum("group_size").alias("group_size")
        )
        runs = -(-runs // fan_in)
        if runs == 1:
            return level.drop("run")


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", fan_in: int = 16) -> DataFrame:
    """One row per row of ``docs``: its id, the id that stays for its text, and whether it stays."""
    rows = stored(
        with_key(docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")), "text").select(
            "doc_id",
            "key.*",
            F.spark_partition_id().alias("run"),
            F.struct(F.col("doc_id").isNull(), "doc_id", F.monotonically_increasing_id().alias("row")).alias("keep"),
        ),
        "exact-dedup-digests",
    )
    merged = merge_runs(rows, fan_in).withColumnRenamed("keep", "first")
    return rows.join(merged, KEY).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keep.row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all its columns and one row per normalised text.

    Where an id has one row, the id alone says whether it goes, so the texts meet a table of
    bare ids, small enough to broadcast for long. Ids with rows that stay and rows that go are
    rare; theirs are told apart by text.
    """
    verdicts = exact_duplicates(docs, id, text)
    ids = verdicts.groupBy("doc_id").agg(F.bool_or("kept").alias("some"), F.bool_and("kept").alias("all"))
    ids = stored(ids.where("not all").select(F.col("doc_id").alias("gone"), "some"), "exact-dedup-ids")
    dropped, mixed = ids.where("not some"), ids.where("some")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(whole.alias("row"), F.col(id).alias("id"))
    left = rows.join(dropped, F.col("id").eqNullSafe(F.col("gone")), "left_anti")
    if mixed.isEmpty():  # no id has rows of both kinds, so no text is looked at again
        return left.select("row.*")
    single = left.join(mixed, F.col("id").eqNullSafe(F.col("gone")), "left_anti").select("row.*")
    stay = verdicts.where("kept").join(mixed, F.col("doc_id").eqNullSafe(F.col("gone")), "left_semi")
    keyed = with_key(docs.select(whole.alias("row"), F.col(id).alias("id"), F.col(text).alias("text")), "text")
    keyed = keyed.select("row", "id", F.col("key.text_sha256").alias("sha"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("sha") == F.col("text_sha256"))
    return single.unionByName(keyed.join(stay, same, "left_semi").dropDuplicates(["id", "sha"]).select("row.*"))
