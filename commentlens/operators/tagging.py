"""Keyword tagging: every dictionary term found in a message's lower-cased text.

A term matches when its lower-cased text occurs anywhere in the searched text (no
word boundaries, once however often it occurs). Matches are ordered by the
dictionary's ``ord`` and then the term's position; a text without matches gets the
single fallback pair (General, general).

The dictionary's terms are packed into one row that is joined to every message,
so dictionaries of any size take the same path in batch and streaming plans, and
messages are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.operators import dictionary as D

GENERAL_CATEGORY = "General"
GENERAL_KEYWORD = "general"

# A match names the dictionary term (ord, term_pos) and its category and keyword;
# the fallback pair has no term.
MATCH_TYPE = "array<struct<ord:int,term_pos:int,category:string,keyword:string>>"


def _match(ord_: Column, term_pos: Column, category: Column, keyword: Column) -> Column:
    return F.struct(ord_.cast("int").alias("ord"), term_pos.cast("int").alias("term_pos"),
                    category.alias("category"), keyword.alias("keyword"))


def fallback() -> Column:
    return F.array(_match(F.lit(None), F.lit(None), F.lit(GENERAL_CATEGORY), F.lit(GENERAL_KEYWORD)))


def real_matches(matches: Column) -> Column:
    """The matches without the fallback pair."""
    return F.filter(matches, lambda m: m["ord"].isNotNull())


def with_fallback(matches: Column) -> Column:
    """The matches, or the single (General, general) pair when there are none."""
    return F.when(F.size(matches) == 0, fallback()).otherwise(matches)


def prepared_terms(dictionary: DataFrame) -> DataFrame:
    """Match terms with their lower-cased needle, in match order."""
    return (D.terms(dictionary)
            .select("ord", "term_pos", "category", F.col("term").alias("keyword"),
                    F.lower("term").alias("needle")))


class Tagger:
    """A dictionary packed for tagging."""

    def __init__(self, dictionary: DataFrame):
        terms = prepared_terms(dictionary)
        self._packed = terms.agg(F.array_sort(F.collect_list(F.struct(*terms.columns))).alias("_terms"))

    def tag(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``matches`` over column ``text`` (fallback included) to every row of ``df``."""
        found = F.transform(F.filter("_terms", lambda t: F.contains(F.col(text), t["needle"])),
                            lambda t: _match(t["ord"], t["term_pos"], t["category"], t["keyword"]))
        # The found terms are a column of their own, so that the fallback test and the
        # result share one evaluation.
        return (df.crossJoin(self._packed).select(*df.columns, found.alias("_matched"))
                .select(*df.columns, with_fallback(F.col("_matched")).alias("matches")))
