"""Phrases of two words that many comments of a day share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions import timefmt
from commentlens.session import stored

WORD = r"[\p{L}\p{Nd}]+"
#: Words that only white space of any kind parts. It never goes back in the text, so long texts take no longer per word.
RUN = rf"(?U){WORD}+(?:\s++{WORD}+)*+"


def word_pairs(body: Column) -> Column:
    """The different pairs of successive words in a text, in lower case."""
    runs = F.transform(F.regexp_extract_all(body, F.lit(RUN), 0), lambda run: F.regexp_extract_all(F.lower(run), F.lit(r"(?U)\S+"), 0))
    part = lambda words, start: F.slice(words, start, F.size(words) - 1)
    # Spark finds repeated strings by hash, but compares every two structs.
    pairs = F.array_distinct(F.flatten(F.transform(runs, lambda words: F.zip_with(
        part(words, 1), part(words, 2), lambda a, b: F.concat_ws(" ", a, b)))))
    return F.transform(pairs, lambda pair: F.struct(F.substring_index(pair, " ", 1).alias("first"), F.substring_index(pair, " ", -1).alias("second")))


def emerging_phrases(state: DataFrame, min_share: float = 0.005, days: int = 7) -> DataFrame:
    """Phrases in at least ``min_share`` of a day's comments, and the rise of that share over the ``days`` before.

    A phrase is as frequent as that only if both its words are. Words are counted first, and phrases only
    where both words were frequent on some day, so rare phrases, by far the most, are never shuffled.
    """
    comments = stored(state.select(timefmt.utc_date_of(F.col("created_utc")).alias("day"), word_pairs(F.col("body")).alias("pairs")), "phrases")
    totals = stored(comments.groupBy("day").agg(F.count(F.lit(1)).alias("total")), "phrases")
    words = F.array_distinct(F.concat(F.col("pairs.first"), F.col("pairs.second")))
    frequent = stored(comments.select("day", F.explode(words).alias("word")).groupBy("day", "word").count()
                      .join(totals, "day").where(F.col("count") >= min_share * F.col("total")).select("word").distinct(), "phrases")
    counts = (comments.select("day", F.explode("pairs").alias("pair")).select("day", "pair.*")
              .join(frequent.withColumnRenamed("word", "first"), "first", "left_semi")
              .join(frequent.withColumnRenamed("word", "second"), "second", "left_semi")
              .groupBy("day", F.concat_ws(" ", "first", "second").alias("phrase")).count())
    earlier = (totals.select(F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day"), "total")
               .groupBy("day").agg(F.sum("total").alias("earlier_total")))
    week = Window.partitionBy("phrase").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    return (counts.withColumn("earlier", F.sum("count").over(week)).join(totals, "day").join(earlier, "day", "left")
            .withColumn("share", F.col("count") / F.col("total")).where(F.col("share") >= min_share)
            .select("day", "phrase", "share", (F.col("share") - F.coalesce(F.col("earlier") / F.col("earlier_total"), F.lit(0.0))).alias("rise")))
