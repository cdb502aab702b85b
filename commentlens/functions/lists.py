"""Comma-separated lists as the tag store keeps them, and their re-pairing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_all(text: Column) -> Column:
    """Split at every comma, keeping every item: '' gives [''] and 'a,' gives ['a', '']."""
    return F.split(text, ",", -1)


def split_dropping_trailing(text: Column) -> Column:
    """Split at commas, dropping trailing empty items only (',,' gives no items)."""
    stripped = F.regexp_replace(text, r",+\z", "")  # unlike $, \z stays behind a final line end
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, ",", -1))


def repair_pairs(categories: Column, keywords: Column) -> Column:
    """Re-pair a stored category list and keyword list into (category, keyword) pairs.

    No pairs when either list is ''. Otherwise item i of each list is paired for i
    up to the longer length, the shorter padded with ''.
    """
    zipped = F.arrays_zip(split_dropping_trailing(categories).alias("category"),
                          split_dropping_trailing(keywords).alias("keyword"))
    padded = F.transform(zipped, lambda p: F.struct(
        F.coalesce(p["category"], F.lit("")).alias("category"),
        F.coalesce(p["keyword"], F.lit("")).alias("keyword")))
    empty = F.array().cast("array<struct<category:string,keyword:string>>")
    return F.when((categories == "") | (keywords == ""), empty).otherwise(padded)


def joined(pairs: Column, field: str) -> Column:
    """One field of every pair, joined with ','."""
    return F.array_join(F.transform(pairs, lambda p: p[field]), ",")
