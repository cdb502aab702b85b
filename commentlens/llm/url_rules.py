"""Allow and block lists for URLs, matched by the longest rule.

A rule names a host and a path prefix; it fits the host and every subdomain.
Rules are kept in a trie over reversed host labels whose nodes carry a second
trie over path segments, so one walk along the host and the path finds every
fitting rule. The trie is broadcast while the rule list is small; a longer list
is joined with the URLs by host suffix and folder instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_SCHEMA = "host string, path string, verdict string"
#: Rules and rule characters up to which the trie is broadcast (about 100 MB as Python objects).
MAX_TRIE_RULES = 200_000
MAX_TRIE_CHARS = 20_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def build_trie(rules: list[tuple[str, str, str]]) -> dict:
    """Nested dicts: host labels from the right, then under ``None`` the path segments.

    A path node keeps its rules under ``None`` as (remaining prefix, length, rule, verdict):
    the part of a rule's path after its last slash may end inside a URL's segment.
    """
    root: dict = {}
    for host, path, verdict in rules:
        node = root
        for label in reversed(host.split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(None, {})
        *folders, rest = path.split("/")
        for folder in folders:
            node = node.setdefault(folder, {})
        node.setdefault(None, []).append((rest, len(host) + len(path), host + path, verdict))
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """The longest fitting rule and its verdict; of equally long rules, block wins."""
    best = (0, "", None, None)
    node = trie
    segments = path.split("/")
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        below = node.get(None)
        for segment in segments:
            if below is None:
                break
            for rest, length, rule, verdict in below.get(None, ()):
                if segment.startswith(rest):
                    best = max(best, (length, verdict, rule, verdict))
            below = below.get(segment)
    return best[2], best[3]


def split_url(urls: DataFrame, url: str) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both empty for a null or relative URL."""
    text = F.coalesce(F.col(url), F.lit(""))
    part = lambda k: F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    return urls.withColumn("host", F.translate(part(1), UPPER, LOWER)).withColumn("path", part(2))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow", max_trie_rules: int = MAX_TRIE_RULES) -> DataFrame:
    """One row per row of ``pages``: key, host, path, rule (host + path, or null) and verdict.

    ``rules`` has the columns of ``RULE_SCHEMA``; verdicts are ``allow`` or ``block``. URLs that
    no rule fits get ``default``. Null and relative URLs have no host and fit no rule. Repeated
    rows are judged one by one; other columns are ignored; an empty table gives an empty result.
    """
    rules = rules.select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict").dropna()
    rules = rules.where("host != ''")
    parsed = split_url(pages.select(F.col(key).alias("_key"), F.col(url).alias("_url")), "_url")
    size = rules.agg(F.count("*"), F.sum(F.length("host") + F.length("path"))).first()
    if size[0] <= max_trie_rules and (size[1] or 0) <= MAX_TRIE_CHARS:
        judged = _by_trie(parsed, rules)
    else:
        judged = _by_join(parsed, rules)
    return judged.select(F.col("_key").alias(key), "host", "path", "rule",
                         F.coalesce("verdict", F.lit(default)).alias("verdict"))


def _by_trie(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    trie = parsed.sparkSession.sparkContext.broadcast(build_trie([tuple(r) for r in rules.collect()]))

    @F.pandas_udf("rule string, verdict string")
    def match(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tree = trie.value
        for hosts, paths in batches:
            yield pd.DataFrame([longest_match(tree, h, p) for h, p in zip(hosts, paths)],
                               columns=["rule", "verdict"], dtype=object)

    return parsed.withColumn("_hit", match("host", "path")).select("_key", "host", "path", "_hit.*")


def _by_join(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct (host, path) meets the rules of its host suffixes and folders in one equi-join."""
    labels, slashes = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.transform(F.sequence(F.lit(0), F.size(slashes) - 1),
                          lambda i: F.concat(F.array_join(F.slice(slashes, 1, i), "/"),
                                             F.when(i > 0, "/").otherwise("")))
    urls = parsed.select("host", "path").distinct()
    keys = (urls.withColumn("_host", F.explode(suffixes)).withColumn("_folder", F.explode(folders)))
    listed = rules.select(F.col("host").alias("_host"), F.col("path").alias("_prefix"), "verdict",
                          F.regexp_extract("path", r"(?s)^(.*/)?", 0).alias("_folder"))
    length = F.length("_host") + F.length("_prefix")
    best = (keys.join(listed, ["_host", "_folder"]).where(F.col("path").startswith(F.col("_prefix")))
            .groupBy("host", "path")
            .agg(F.max(F.struct(length.alias("n"), "verdict",
                                F.concat("_host", "_prefix").alias("rule"))).alias("_best")))
    return (parsed.join(best, ["host", "path"], "left")
            .select("_key", "host", "path", "_best.rule", "_best.verdict"))
