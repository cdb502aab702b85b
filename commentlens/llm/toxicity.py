"""Toxicity scores from a weighted finite-state grammar.

The words of a clause are first read as symbols (insult, threat, target,
negation, report, other). A cascade of transducers then rewrites an insult or a
threat by what stands around it: aimed at a person, denied, or quoted from
somebody else. What a matched clause weighs is learnt: insult words are those
that labelled toxic documents hold far more often than clean ones, and a
logistic regression over the rewritten clauses turns their weights into a score.
How much evidence a word needs depends on how many labels there are, so it is
chosen by validation: words learnt from some labels must tell the others apart.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.session import stored

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "-"

#: Starting vocabulary of the grammar; labels add insults of any language.
VOCABULARY = {
    INSULT: "idiot moron stupid dumb loser scum trash clown pathetic worthless disgusting",
    THREAT: "kill hurt punch stab destroy shoot burn beat",
    TARGET: "you your youre he she they them him her these those du sie ihr tu vous tú usted ustedes",
    NEGATION: "not never no isnt arent wasnt nobody nicht kein keine pas jamais nunca",
    REPORT: "said says wrote called claimed quoted allegedly sagte schrieb dit écrit dijo escribió",
}
#: Log-odds given to the starting insults and threats where labels say nothing about them.
START_WEIGHT = 4.0

#: What a clause's insult or threat ends up as, in the order of the regression's weights.
OUTCOMES = ("insult", "aimed insult", "reported insult", "denied insult",
            "threat", "aimed threat", "reported threat", "denied threat")

#: Labelled documents the model is fitted on at most, half of them toxic where there are enough.
SAMPLE_DOCS = 20_000
#: Learnt insults kept at most, and the log-odds each must reach.
MAX_LEARNT, MIN_LOG_ODDS = 5_000, 2.5
#: Log-likelihood ratios that learnt insults may have to reach; validation chooses one.
EVIDENCE_LIMITS = (25.0, 16.0, 12.0, 8.0)
#: Parts of the labelled sample. Each is judged with words learnt from the others.
PARTS = 4
THRESHOLD = 0.7

CLAUSE_END = re.compile(r"[.!?;:|\n]+")
WORD = re.compile(r"[^\W_]+")


class Transducer:
    """Marks a ``subject`` symbol that follows a ``trigger`` by at most ``reach`` words.

    States count the words left in the trigger's reach; ``arcs`` maps (state, symbol kind) to the
    next state and whether the symbol is rewritten.
    """

    def __init__(self, mark: str, trigger: str, subjects: tuple[str, ...], reach: int):
        self.mark, self.arcs = mark, {}
        for state in range(reach + 1):
            for kind in (*VOCABULARY, OTHER):
                after = reach if kind == trigger else max(0, state - 1)
                self.arcs[state, kind] = after, state > 0 and kind in subjects

    def __call__(self, tape: list[tuple[str, str, float]]) -> list[tuple[str, str, float]]:
        """``tape`` holds (kind, mark, weight); a mark set by an earlier transducer stays."""
        state, out = 0, []
        for kind, mark, weight in tape:
            state, rewrite = self.arcs[state, kind]
            out.append((kind, mark or self.mark * rewrite, weight))
        return out


SUBJECTS = (INSULT, THREAT)
DENIED = Transducer("denied ", NEGATION, SUBJECTS, 3)
REPORTED = Transducer("reported ", REPORT, SUBJECTS, 8)
AIMED = Transducer("aimed ", TARGET, SUBJECTS, 4)


def read_clause(tape: list[tuple[str, str, float]]) -> list[tuple[str, str, float]]:
    """The composed grammar: denial before report before aim; a target may also follow."""
    return AIMED(AIMED(REPORTED(DENIED(tape)))[::-1])[::-1]


@dataclass
class ToxicityModel:
    """Symbol and weight of each known word, and the regression over outcomes."""

    words: dict[str, tuple[str, float]]
    bias: float = -3.0
    weights: tuple[float, ...] = (1.5,) * len(OUTCOMES)
    _loaded: frozenset = field(init=False, repr=False)

    def __post_init__(self):
        self._loaded = frozenset(w for w, (kind, _) in self.words.items() if kind in SUBJECTS)

    def outcomes(self, text: str | None) -> list[float]:
        """For each outcome the damped sum of its clauses' weights."""
        total = dict.fromkeys(OUTCOMES, 0.0)
        text = (text or "").lower()
        if not self._loaded.isdisjoint(WORD.findall(text)):
            for clause in CLAUSE_END.split(text):
                words = WORD.findall(clause)
                if self._loaded.isdisjoint(words):
                    continue
                tape = [(kind, "", weight) for kind, weight in
                        (self.words.get(w, (OTHER, 0.0)) for w in words)]
                for kind, mark, weight in read_clause(tape):
                    if kind in SUBJECTS:
                        total[mark + kind] += weight
        return [math.log1p(v) for v in total.values()]

    def score(self, text: str | None) -> float:
        z = self.bias + sum(w * x for w, x in zip(self.weights, self.outcomes(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def start_words() -> dict[str, tuple[str, float]]:
    return {w: (kind, START_WEIGHT if kind in SUBJECTS else 0.0)
            for kind, words in VOCABULARY.items() for w in words.split()}


def _fit_logistic(x: np.ndarray, y: np.ndarray, start: np.ndarray, ridge: float = 1.0,
                  steps: int = 50) -> np.ndarray:
    """Newton's method, with a pull towards ``start`` for outcomes that the sample hardly shows."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w = start.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + ridge * (w - start)
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), gradient)
        w -= np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-6:
            break
    return w


def _labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                     sample_docs: int) -> DataFrame:
    marks = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    share = {k: min(1.0, sample_docs / 2 / counts.get(k, 1)) for k in (0, 1)}
    pick = F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) / float(1 << 30)
    marks = marks.where(pick < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    # At most about sample_docs keys are broadcast.
    sample = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(marks), "_key")
    return stored(sample.where("text is not null").groupBy("text").agg(F.max("toxic").alias("toxic"))
                  .withColumn("part", F.pmod(F.xxhash64("text"), F.lit(PARTS)).cast("int")), "toxicity")


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, toxic, part in zip(*(batch.column(c) for c in ("text", "toxic", "part"))):
            words = list(set(WORD.findall(text.as_py().lower())))
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()),
                                              "toxic": pa.array([toxic.as_py()] * len(words), pa.int32()),
                                              "part": pa.array([part.as_py()] * len(words), pa.int32())})


def _contexts(words: frozenset[str]):
    """The words before and after each of ``words`` in toxic texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column("text"):
                own = ["", *WORD.findall(text.as_py().lower()), ""]
                found.update((w, f"{own[k]} {own[k + 2]}") for k, w in enumerate(own[1:-1]) if w in words)
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)],
                                             names=["word", "context"])

    return find


def learn_insults(sample: DataFrame, max_learnt: int = MAX_LEARNT) -> dict[int, list[tuple[str, float, float]]]:
    """Words that mark toxic documents, with their log-odds and evidence (log-likelihood ratio).

    ``sample`` has one row per distinct text. For each part there are the words learnt without it, and
    under ``PARTS`` those learnt from all. Near copies of a toxic text repeat all of its words, so a
    word must also stand between different words in at least half of the toxic texts that hold it.
    """
    n = {(r["part"], r["toxic"]): r["count"] for r in sample.groupBy("part", "toxic").count().collect()}
    size = lambda toxic, without: float(sum(c for (p, t), c in n.items() if t == toxic and p != without))
    sets = [k for k in range(PARTS + 1) if size(0, k) and size(1, k)]
    if PARTS not in sets:
        return {}
    own = lambda k, value: F.sum(F.when(F.col("part") != k, value).otherwise(0))
    toxic = F.col("toxic")
    counted = (sample.mapInArrow(_distinct_words, "word string, toxic int, part int").groupBy("word")
               .agg(F.sum("toxic").alias("all"), *[own(k, toxic).alias(f"a{k}") for k in sets],
                    *[own(k, 1 - toxic).alias(f"b{k}") for k in sets]).where("all > 2"))
    each = counted.select("word", "all", F.inline(F.array(*[
        F.struct(F.lit(k).alias("without"), F.col(f"a{k}").cast("double").alias("a"), F.col(f"b{k}").cast("double").alias("b"),
                 F.lit(size(1, k)).alias("n1"), F.lit(size(0, k)).alias("n0")) for k in sets])))
    a, b, n1, n0 = map(F.col, ("a", "b", "n1", "n0"))
    part = lambda seen, size: F.when(seen > 0, seen * F.log(seen * (n1 + n0) / ((a + b) * size))).otherwise(0.0)
    odds = F.log((a + 0.5) / (n1 + 1)) - F.log((b + 0.5) / (n0 + 1))
    place = F.row_number().over(Window.partitionBy("without").orderBy(F.desc("evidence"), "word"))
    rows = (each.where("a > 2")
            .select("word", "all", "without", odds.alias("odds"), (2 * (part(a, n1) + part(b, n0))).alias("evidence"))
            .where((F.col("odds") >= MIN_LOG_ODDS) & (F.col("evidence") >= min(EVIDENCE_LIMITS)))
            .withColumn("place", place).where(F.col("place") <= max_learnt)).collect()
    contexts = dict(sample.where("toxic = 1").mapInArrow(_contexts(frozenset(r["word"] for r in rows)),
                                                         "word string, context string")
                    .groupBy("word").agg(F.count_distinct("context")).collect())
    learnt: dict[int, list[tuple[str, float, float]]] = {k: [] for k in sets}
    for r in rows:
        if 2 * contexts[r["word"]] >= r["all"]:
            learnt[r["without"]].append((r["word"], r["odds"], r["evidence"]))
    return learnt


def _with_learnt(learnt: list[tuple[str, float, float]], limit: float) -> ToxicityModel:
    """The grammar with the starting words and those of ``learnt`` whose evidence reaches ``limit``."""
    words = start_words()
    for word, weight, evidence in learnt:
        if evidence >= limit and words.get(word, (INSULT,))[0] in SUBJECTS:
            words[word] = words.get(word, (INSULT,))[0], weight
    return ToxicityModel(words)


def _loss(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    """The log-loss of a logistic regression."""
    z = weights[0] + x @ weights[1:]
    return float(np.logaddexp(0, np.where(y == 1, -z, z)).sum())


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit on at most about ``sample_docs`` documents that ``labels`` marks 0 or 1.

    Without labels of both kinds the starting vocabulary and weights are used as they are.
    """
    sample = _labelled_sample(docs, labels, key, text, label, sample_docs)
    learnt = learn_insults(sample)
    if not learnt:
        return _with_learnt([], 0.0)
    judges = [[_with_learnt(learnt.get(part, []), limit) for limit in EVIDENCE_LIMITS] for part in range(PARTS)]
    shared = docs.sparkSession.sparkContext.broadcast(judges)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[m.outcomes(t.as_py()) for m in shared.value[p.as_py()]]
                    for t, p in zip(batch.column("text"), batch.column("part"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(rows, pa.list_(pa.list_(pa.float64())))], names=["toxic", "x"])

    rows = sample.mapInArrow(features, "toxic int, x array<array<double>>").collect()
    x, y = np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows], float)
    start = np.array([ToxicityModel.bias, *ToxicityModel.weights])
    fits = [_fit_logistic(x[:, k], y, start) for k in range(len(EVIDENCE_LIMITS))]
    # Of equally good limits the strictest is taken.
    best = min(range(len(fits)), key=lambda k: _loss(x[:, k], y, fits[k]))
    model = _with_learnt(learnt[PARTS], EVIDENCE_LIMITS[best])
    model.bias, model.weights = float(fits[best][0]), tuple(fits[best][1:].tolist())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: key, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored; null and empty texts get the score of a text without any match.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["_key", "score"])

    kind = source.schema["_key"].dataType.simpleString()
    return (source.mapInArrow(judge, f"_key {kind}, score double")
            .select(F.col("_key").alias(key), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
