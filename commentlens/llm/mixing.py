"""Mixes sources to target amounts of words by entropy balancing.

Every document gets a rate, the number of copies it should contribute. Of all
rates that give a source its target, those nearest to one copy each (in relative
entropy) are exponential in the balanced moments. Two moments are balanced per
source, words and documents, so that a mix does not favour long or short
documents. The convex dual is solved by Newton's method: each step sums the
moments in Spark over a table of distinct sizes and updates two multipliers per
source. Rates are then rounded to whole copies in a fixed pseudo-random order
with one cut per source, which keeps each source within about one document of
its target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Bins of the two histograms that find each source's cut.
COARSE, FINE = 1024, 65536
TOLERANCE = 1e-9


def document_sizes(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``key``, ``source`` and ``size``, the number of words; null and empty texts have none."""
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"))


def source_targets(sizes: DataFrame, share: float, weights: Sequence[float], cap: float) -> DataFrame:
    """One row per source: ``source_size``, ``documents`` and ``target``.

    Sources in code-point order, null last, take the weights in turn and share ``share`` times all
    words. No target exceeds ``cap`` times its source; what is cut off goes to the others by weight.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((place - 1) % len(weights) + 1).cast("int"))
    limited = per.withColumn("weight", weight).withColumn("limit", cap * F.col("source_size"))
    # With the k tightest sources at their limits the others get (budget - limits) / weights for each
    # unit of weight; the right k is the one for which that level is highest.
    everything = Window.partitionBy()
    upto = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, 0)
    budget = share * F.sum("source_size").over(everything)
    left = F.sum("weight").over(everything) - F.sum("weight").over(upto)
    level = F.greatest(budget / F.sum("weight").over(everything),
                       F.when(left > 1e-9, (budget - F.sum("limit").over(upto)) / left))
    return (limited.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "documents",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null is a source of its own."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def solve_rates(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the multipliers ``a`` and ``b``: a document's rate is exp(a + b * size / mean)."""
    wanted = targets.where("source_size > 0").withColumn("mean", F.col("source_size") / F.col("documents"))
    moments = stored(
        _same_source(sizes.groupBy("source", "size").agg(F.count("*").cast("double").alias("n")),
                     wanted.select("source", "mean")).withColumn("x", F.col("size") / F.col("mean")), "mixing")
    state = stored(wanted.withColumn("a", F.lit(0.0)).withColumn("b", F.lit(0.0)), "mixing")
    share = F.col("target") / F.col("source_size") * F.col("documents")
    while True:
        r = F.col("n") * F.exp(F.col("a") + F.col("b") * F.col("x"))
        sums = (_same_source(moments.drop("mean"), state.select("source", "a", "b")).groupBy("source")
                .agg(F.sum(r).alias("r0"), F.sum(r * F.col("x")).alias("r1"),
                     F.sum(r * F.col("x") * F.col("x")).alias("r2")))
        step = (_same_source(state, sums)
                .withColumn("g0", share - F.col("r0")).withColumn("g1", share - F.col("r1"))
                # A little added to the diagonal keeps sources whose documents are all of one size solvable.
                .withColumn("h0", F.col("r0") * (1 + 1e-9)).withColumn("h2", F.col("r2") + 1e-9 * F.col("r0")))
        det = F.col("h0") * F.col("h2") - F.col("r1") * F.col("r1")
        off = F.greatest(F.abs("g0"), F.abs("g1")) / F.col("documents")
        state = stored(step.select(
            *state.columns[:-2],
            (F.col("a") + (F.col("h2") * F.col("g0") - F.col("r1") * F.col("g1")) / det).alias("a"),
            (F.col("b") + (F.col("h0") * F.col("g1") - F.col("r1") * F.col("g0")) / det).alias("b"),
            off.alias("off")), "mixing")
        worst = state.agg(F.max("off")).first()[0]
        state = state.drop("off")
        if worst is None or worst < TOLERANCE:
            return state
        if math.isnan(worst):
            raise ArithmeticError("no rates meet the targets")


def _cut(rows: DataFrame, bin_: str, need: str, whole: bool) -> DataFrame:
    """Per source the first bin past ``need`` words (``whole``), or past its middle, and the words before it."""
    bins = rows.groupBy("source", bin_).agg(F.sum("size").alias("words"), F.max(need).alias("need"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy(bin_)) - F.col("words")
    reach = F.col("words") if whole else F.col("words") / 2
    return (bins.withColumn("before", before).where(F.col("before") + reach > F.col("need"))
            .groupBy("source").agg(F.min(F.struct(bin_, "before")).alias("cut"))
            .select("source", f"cut.{bin_}", "cut.before"))


def mix_sources(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1), cap: float = 2.0,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: key, ``size``, ``source_size``, ``target``, ``rate``, ``copies``, ``taken``.

    ``taken`` is copies times size; no document gives more than ``cap`` times its words. A null source
    is a source like any other; documents without words are copied at no cost. Keys decide the order
    of rounding, so reruns agree and repeated rows are treated alike. Other columns are ignored.
    """
    sizes = stored(document_sizes(docs, key, text, source), "mixing")
    targets = stored(source_targets(sizes, share, weights, cap), "mixing")
    solved = solve_rates(sizes, targets)
    rated = _same_source(_same_source(sizes, targets.drop("documents")), solved.select("source", "mean", "a", "b"), "left")
    rate = F.coalesce(F.least(F.lit(float(cap)), F.exp(F.col("a") + F.col("b") * F.col("size") / F.col("mean"))), F.lit(1.0))
    even = F.pmod(F.xxhash64("key"), F.lit(1 << 40)) / float(1 << 40)
    part = F.col("rate") - F.col("base")
    rated = (rated.withColumn("rate", rate).withColumn("base", F.floor(F.col("rate") + 1e-6))
             # The further copy goes to documents whose place in the order is below the cut, near 1.
             .withColumn("order", F.when(part > 1e-6, even / part) * COARSE)
             .withColumn("coarse", F.floor("order")).drop("a", "b", "mean"))
    rated = stored(rated, "mixing")
    # Tables with a row per source are stored, so that the planner knows that they are small.
    need = stored(rated.groupBy("source").agg(
        (F.max("target") - F.sum(F.col("base") * F.col("size"))).alias("need")), "mixing")
    open_ = _same_source(rated.where(F.col("order") < 4 * COARSE), need)
    coarse = stored(_cut(open_, "coarse", "need", whole=True), "mixing")
    edge = (_same_source(open_.withColumnRenamed("coarse", "_coarse"), coarse).where("_coarse = coarse")
            .withColumn("fine", F.floor((F.col("order") - F.col("coarse")) * FINE))
            .withColumn("rest", F.col("need") - F.col("before")).drop("before"))
    cuts = _same_source(coarse.select("source", F.col("coarse").alias("_coarse")),
                        _cut(edge, "fine", "rest", whole=False).drop("before"), "left")
    cuts = stored(cuts.select(
        "source", (F.col("_coarse") + F.coalesce(F.col("fine") / FINE, F.lit(1.0))).alias("cut")), "mixing")
    # Without a cut, all documents below the range that was searched are needed.
    more = F.coalesce(F.col("order") < F.coalesce("cut", F.lit(4.0 * COARSE)), F.lit(False)).cast("long")
    return (_same_source(rated, cuts, "left").withColumn("copies", F.col("base") + more)
            .select(F.col("key").alias(key), "size", "source_size", "target", "rate", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
