"""Ranked lexical search for a set of items, by a dual-tree search.

Every term has a weight that falls with the number of documents that hold it, and an impact
in each document that grows with its occurrences there and falls with the document's length.
A score sums weight times impact over an item's terms.

Documents and items each form a tree whose nodes hold, for every term, the greatest impact or
weight below them. The product of two nodes' maxima bounds all scores between them, so where
it falls short of the weakest k-th score that the node's items have so far, the whole batch
of pairs is passed over. What is passed over could not have changed a result.

Items are searched in blocks of bounded size, each against all documents. Tasks send on their
k best documents per item.

Defined results: an item without terms, or with terms that no document has, finds nothing; a
null text has no terms; rows with a null id count in the statistics but are not found; rows
that repeat an id are found one by one, and repeated items each get their own ranking.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.llm.batches import in_parts
from ledgertide.llm.storage import stored
from ledgertide.session import ship_package

BLOCK_BYTES = 1 << 20  # item text searched at once
FAN_OUT = 8
CELLS = 1 << 22  # documents times terms in one document tree
UNIT = 1_000_000_000  # a term's impact before the document's length counts, times 1000

# Bytes as they count in terms: A-Z as a-z; ASCII other than letters and digits parts terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def terms(text: str | None) -> Counter:
    """The terms of ``text`` as bytes, with their occurrences."""
    return Counter((text or "").encode().translate(TERM_BYTES).split())


def term_rows(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and occurrences ``tf`` of the numbered ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(number)  # terms of one block of items

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for whole in batches:
            for batch in in_parts(whole, "text"):
                sizes, found, times, ends = [], [], [], [0]
                for text in batch["text"].to_pylist():
                    counted = terms(text)
                    sizes.append(counted.total())
                    for term in counted.keys() & known.keys():
                        found.append(known[term])
                        times.append(counted[term])
                    ends.append(len(found))
                ends = pa.array(ends, pa.int32())
                columns = [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())),
                ]
                yield pa.record_batch(columns, ["doc_id", "n", "terms", "tf"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<int>")


class ItemTree:
    """Items in order of their rarest term; a node covers up to FAN_OUT nodes of the level below.

    ``levels[h][i]`` holds the terms below a node and the greatest weight of each.
    """

    def __init__(self, items: list[dict[int, int]], k: int):
        self.order = sorted(range(len(items)), key=lambda i: max(((w, t) for t, w in items[i].items()), default=(0, 0)))
        level = [items[i] for i in self.order]
        self.levels = []
        while True:
            self.levels.append([(np.array(list(node), np.int64), np.array(list(node.values()), np.int64)) for node in level])
            if len(level) <= 1:
                break
            groups = [level[i : i + FAN_OUT] for i in range(0, len(level), FAN_OUT)]
            level = [{t: max(node.get(t, 0) for node in group) for t in set().union(*group)} for group in groups]
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * len(items)
        self.docs = [np.zeros(0, np.int64)] * len(items)
        self.weakest = np.ones(len(items), np.int64)  # a score must be above 0

    def keep(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        """Merge scored documents into an item's k best, equal scores by smaller id."""
        scores, docs = np.r_[self.scores[item], scores], np.r_[self.docs[item], docs]
        best = np.lexsort((docs, -scores))[: self.k]
        self.scores[item], self.docs[item] = scores[best], docs[best]
        if len(best) == self.k:
            self.weakest[item] = scores[best[-1]]


class DocumentTree:
    """Documents with the greatest impact of each term that occurs in them, level by level."""

    def __init__(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray, weight: np.ndarray):
        # Documents that share their heaviest term lie together, which keeps the bounds low.
        heaviest = np.full(len(ids), -1)
        by_weight = np.argsort(weight[term] * impact, kind="stable")
        heaviest[row[by_weight]] = term[by_weight]
        order = np.argsort(heaviest, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.ids = ids[order]
        self.terms, column = np.unique(term, return_inverse=True)
        level = np.zeros((len(ids), len(self.terms) + 1), np.int64)  # the last column is for terms that are absent
        level[place[row], column] = impact
        self.levels = [level]
        while len(level) > 1:
            level = np.maximum.reduceat(level, range(0, len(level), FAN_OUT))
            self.levels.append(level)

    def columns(self, terms: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        return np.where(self.terms[at] == terms, at, len(self.terms)) if len(self.terms) else np.zeros_like(terms)


def children(nodes: np.ndarray, number: int) -> np.ndarray:
    """The nodes one level down, of which there are ``number``."""
    below = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
    return below[below < number]


def search(items: ItemTree, docs: DocumentTree) -> None:
    """Bring the items' best up to date with ``docs``, both trees descended together."""
    todo = [(len(items.levels) - 1, 0, len(docs.levels) - 1, np.zeros(1, np.int64))]
    while todo:
        height, node, level, near = todo.pop()
        terms, weights = items.levels[height][node]
        bound = docs.levels[level][near[:, None], docs.columns(terms)] @ weights
        covered = slice(node * FAN_OUT**height, (node + 1) * FAN_OUT**height)
        hit = bound >= items.weakest[covered].min()
        if not hit.any():
            continue
        near = near[hit]
        if height == level == 0:
            items.keep(node, bound[hit], docs.ids[near])  # between leaves the bound is the score
            continue
        if level:
            level -= 1
            near = children(near, len(docs.levels[level]))
        below = children(np.array([node]), len(items.levels[height - 1])) if height else [node]
        todo += [(max(height - 1, 0), int(child), level, near) for child in below]


def search_block(texts: list[str], docs: DataFrame, k: int) -> DataFrame:
    """``item`` (a position in ``texts``), ``doc_id`` and ``score``: the k best of every task."""
    wanted = [terms(text) for text in texts]
    number = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    rows = stored(term_rows(docs, number), "search-terms")
    total = rows.agg(F.count(F.when(F.col("n") > 0, 1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = {r.term: r.n for r in rows.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    weight = np.array([int(1000 * math.log((2 * total.docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(number))], np.int64)
    items = [{number[t]: int(weight[number[t]]) * n for t, n in own.items() if number[t] in held} for own in wanted]
    shared = docs.sparkSession.sparkContext.broadcast((items, weight))
    at_once = max(1, min(FAN_OUT**3, CELLS // (len(number) + 1)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weight = shared.value
        tree = ItemTree(items, k)
        for whole in batches:
            for i in range(0, whole.num_rows, at_once):
                batch = whole.slice(i, at_once)
                n, sizes = batch["n"].to_numpy(), batch["terms"].value_lengths().to_numpy()
                row, term = np.repeat(np.arange(len(n)), sizes), batch["terms"].flatten().to_numpy()
                tf = batch["tf"].flatten().to_numpy().astype(np.int64)
                length = 75 + 25 * n * total.docs // max(total.terms, 1)
                impact = UNIT * tf // (1000 * tf + 12 * length[row])
                search(tree, DocumentTree(batch["doc_id"].to_numpy(), row, term, impact, weight))
        found = [len(scores) for scores in tree.scores]
        yield pa.record_batch(
            {
                "item": pa.array(np.repeat(tree.order, found).astype(np.int32)),
                "doc_id": pa.array(np.concatenate(tree.docs)),
                "score": pa.array(np.concatenate(tree.scores)),
            }
        )

    return rows.where("doc_id is not null").mapInArrow(best, "item int, doc_id long, score long")


def search_items(
    items: DataFrame, docs: DataFrame, k: int = 20, item_id: str = "item_id", id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id, rank, doc_id, score``, scores above 0.

    Equal scores rank by ascending document id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).where("text is not null")
    docs = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    distinct = items.select("text").distinct()
    blocks = (distinct.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    of_item = Window.partitionBy("key").orderBy(F.desc("score"), "doc_id")
    found = None
    for block in range(blocks):
        texts = [r.text for r in distinct.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        if not texts and found is not None:
            continue
        keys = spark.createDataFrame(list(enumerate(texts)), "item int, text string").select("item", F.sha2("text", 256).alias("key"))
        ranked = search_block(texts, docs, k).join(F.broadcast(keys), "item")
        ranked = ranked.withColumn("rank", F.row_number().over(of_item)).where(F.col("rank") <= k).drop("item")
        ranked = stored(ranked, "search-results") if blocks > 1 else ranked
        found = ranked if found is None else found.unionByName(ranked)
    return items.select("item_id", F.sha2("text", 256).alias("key")).join(found, "key").select("item_id", "rank", "doc_id", "score")
