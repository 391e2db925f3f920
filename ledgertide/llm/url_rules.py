"""URL filtering by written rules and by association rules mined from what those decide.

Written rules (host, path) allow or block a host with all its subdomains below a path. The
URLs they decide are the labels for the rest: FP-growth finds the combinations of URL tokens
that come with one verdict, and rules are pruned by support, by confidence and where a
shorter rule is as sure. An inverted index posts every rule under its rarest token, so a URL
meets only rules it shares a token with; the surest rule whose tokens all occur decides.

Defined results: a null URL or one without ``://`` has an empty host and path, fits no
written rule and has no tokens; where no mined rule fits, the more frequent label decides,
``allow`` if there is none. Repeated rows get equal results; an empty table an empty one.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.storage import stored

ALLOW, BLOCK = "allow", "block"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def written_rule(rules: list[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest of ``rules`` (verdict, ``host/path``) that fits, as struct(rule, verdict)."""
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)
        fit = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fit)
    return fit


def url_tokens(url: str) -> Column:
    """Distinct tokens of a URL: host labels, path parts and query keys, numbers as 0."""
    host, path = url_parts(url)
    query = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)\A[^?#]*\?([^#]*)", 1)

    def tagged(tag: str, text: Column, separator: str) -> Column:
        parts = F.filter(F.split(F.regexp_replace(text, r"\d+", "0"), separator), lambda part: part != "")
        return F.transform(parts, lambda part: F.concat(F.lit(tag), part))

    keys = F.regexp_replace(query, "=[^&]*", "")
    return F.array_sort(F.array_distinct(F.concat(tagged("host:", host, r"\."), tagged("path:", path, "/"), tagged("key:", keys, "&"))))


def merged_tokens(labelled: DataFrame, support: float) -> DataFrame:
    """Each frequent token of ``labelled`` and the ``item`` it is mined as.

    Tokens that always occur together make one item, named by the first of them; mined apart,
    n such tokens would give 2**n rules that all say the same. Rarer tokens are in no rule.
    At most (tokens of a URL / support) tokens are frequent, whatever the number of URLs.
    """
    row = F.xxhash64("tokens").cast("decimal(38,0)")
    seen = labelled.select(row.alias("row"), F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n"), F.sum("row").alias("rows")
    )
    seen = seen.where(F.col("n") >= support * labelled.count())
    return seen.groupBy("n", "rows").agg(F.sort_array(F.collect_list("token")).alias("own")).select(
        F.explode("own").alias("token"), F.col("own")[0].alias("item")
    )


def as_items(sets: DataFrame, merged: DataFrame) -> DataFrame:
    """Distinct ``tokens`` arrays with the ``items`` that their tokens stand for."""
    met = sets.select("tokens", F.explode("tokens").alias("token")).join(merged, "token")
    return met.groupBy("tokens").agg(F.array_sort(F.collect_set("item")).alias("items"))


def mine_rules(labelled: DataFrame, support: float = 0.005, confidence: float = 0.6) -> DataFrame:
    """Rules ``tokens -> verdict`` from ``tokens`` and ``verdict``, each with its index token.

    Columns: ``token`` (the rule's rarest), ``tokens``, ``verdict``, ``confidence``, ``support``.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where("consequent[0] like 'verdict:%'").select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"),
        "confidence",
        "support",
    )
    rules = stored(rules, "url-rules")
    # Without one of its tokens a rule is shorter; if that one is as sure, the longer adds nothing.
    shorter = rules.where("size(tokens) > 1").select("tokens", "verdict", "confidence", F.explode("tokens").alias("without"))
    shorter = shorter.select("tokens", "verdict", "confidence", F.array_remove("tokens", F.col("without")).alias("part"))
    known = rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("sure"))
    needless = shorter.join(known, ["part", "verdict"]).where("sure >= confidence").select("tokens", "verdict")
    kept = rules.join(needless, ["tokens", "verdict"], "left_anti")
    counts = labelled.select(F.explode("tokens").alias("token")).groupBy("token").count()
    posted = kept.withColumn("token", F.explode("tokens")).join(counts, "token")
    return posted.groupBy("tokens", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("count", "token")).alias("token"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", support: float = 0.005) -> DataFrame:
    """``pages`` with a struct column ``judged``: ``host, path, rule, verdict``.

    A column of that name is replaced.
    """
    host, path = url_parts(url)
    whole = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")
    parsed = pages.select(whole, host.alias("host"), path.alias("path"), url_tokens(url).alias("tokens"))
    parsed = parsed.withColumn("written", written_rule(rules, F.col("host"), F.col("path")))
    labelled = parsed.where("written is not null").select("tokens", "written.verdict")
    totals = {row.verdict: row["count"] for row in labelled.groupBy("verdict").count().collect()}
    fallback = BLOCK if totals.get(BLOCK, 0) > totals.get(ALLOW, 0) else ALLOW
    verdict = F.lit(fallback)
    if totals:
        merged = stored(merged_tokens(labelled, support), "url-items")
        known = labelled.join(as_items(labelled.select("tokens").distinct(), merged), "tokens", "left")
        known = known.select(F.coalesce("items", F.array().cast("array<string>")).alias("tokens"), "verdict")
        # URLs that share all tokens share their verdict, so each token set is matched once.
        sets = as_items(parsed.where("written is null").select("tokens").distinct(), merged)
        met = sets.select("tokens", "items", F.explode("items").alias("token")).join(
            mine_rules(known, support).withColumnRenamed("tokens", "needed"), "token"
        )
        fitting = met.where(F.size(F.array_except("needed", "items")) == 0)
        best = fitting.groupBy("tokens").agg(F.max_by("verdict", F.struct("confidence", "support", "needed", "verdict")).alias("mined"))
        parsed = parsed.join(stored(best, "url-verdicts"), "tokens", "left")
        verdict = F.coalesce("mined", F.lit(fallback))
    judged = F.struct("host", "path", "written.rule", F.coalesce("written.verdict", verdict).alias("verdict"))
    kept = [F.col(f"row.`{c}`") for c in pages.columns if c != "judged"]
    return parsed.select(*kept, judged.alias("judged"))
