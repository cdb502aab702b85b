"""Language identification by compression.

Text compresses best against a dictionary of its own language. A raw-content
dictionary per language is cut from a bounded sample of labelled documents; a
text is compressed in blocks against each, and the language with the fewest
bytes wins. A narrow margin over the runner-up marks the answer as unreliable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of sample text per language, and taken from one document at most.
DICTIONARY_CHARS = 30_000
PASSAGE_CHARS = 2_000
#: Bytes compressed at a time, so that a long text does not become its own dictionary.
BLOCK_BYTES = 16_384
#: Share of the smallest size by which the runner-up must exceed it.
MIN_MARGIN = 0.02
#: Short matches count, as words and endings tell languages apart.
PARAMETERS = {"strategy": zstandard.STRATEGY_GREEDY, "min_match": 4, "search_log": 4, "window_log": 18,
              "hash_log": 17, "chain_log": 17, "write_content_size": False}

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNDETERMINED = "und"


def letters(text: str | None) -> bytes:
    """Lower-cased letters of ``text`` with one space between words."""
    found = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return found.encode() if any(map(str.isalpha, found)) else b""  # signs such as a raised 2 are no letters


class LanguageModel:
    """Compression dictionaries by language, the most common language first."""

    def __init__(self, samples: dict[str, bytes], min_margin: float = MIN_MARGIN):
        self.samples, self.min_margin = samples, min_margin
        self._compressors: dict | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None}

    def sizes(self, text: bytes) -> dict[str, int]:
        """Compressed bytes of ``text`` against each language's dictionary."""
        if self._compressors is None:
            how = zstandard.ZstdCompressionParameters(**PARAMETERS)
            self._compressors = {}
            for lang, sample in self.samples.items():
                d = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                d.precompute_compress(compression_params=how)
                self._compressors[lang] = zstandard.ZstdCompressor(dict_data=d, compression_params=how)
        blocks = [text[k:k + BLOCK_BYTES] for k in range(0, len(text), BLOCK_BYTES)]
        return {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in self._compressors.items()}

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1 and whether the margin is wide enough to rely on it.

        The score is 0.5 when two languages compress equally well and nears 1 as the runner-up
        needs more bytes. Text without letters is ``und`` with score 0; ties go to the language
        that is more common.
        """
        data = letters(text)
        if not data or not self.samples:
            return UNDETERMINED, 0.0, False
        ranked = sorted(((size, lang) for lang, size in self.sizes(data).items()), key=lambda r: r[0])
        if len(ranked) == 1:
            return ranked[0][1], 1.0, True
        margin = (ranked[1][0] - ranked[0][0]) / ranked[0][0]
        return ranked[0][1], 1 - 0.5 / (1 + 10 * margin), margin >= self.min_margin


def train_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text",
                         lang: str = "lang", dictionary_chars: int = DICTIONARY_CHARS) -> LanguageModel:
    """Fit on rows with a language: passages of at most ``PASSAGE_CHARS`` characters from documents
    picked by the hash of their key, ``dictionary_chars`` characters per language, reach the driver.

    Rows with a null language or no text teach nothing.
    """
    rows = (labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"),
                            F.xxhash64(F.col(key)).alias("hash"))
            .where(F.col("lang").isNotNull() & (F.length("text") > 0)))
    sizes = (rows.groupBy("lang").agg(F.sum(F.least(F.length("text"), F.lit(PASSAGE_CHARS))).alias("n"))
             .orderBy(F.desc("n"), "lang"))
    shares = {r["lang"]: min(1.0, 1.5 * dictionary_chars / r["n"]) for r in sizes.collect()}
    if not shares:
        return LanguageModel({})
    share = F.element_at(F.create_map(*[F.lit(x) for kv in shares.items() for x in kv]), F.col("lang"))
    pick = F.pmod("hash", F.lit(1 << 30)) / float(1 << 30)
    # The passage starts where the hash says, so that beginnings are not over-represented.
    start = 1 + F.floor(F.pmod(F.hash("hash"), F.lit(1000)) / 1000
                        * F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)))
    picked = (rows.where(pick < share)
              .select("lang", F.substring("text", start.cast("int"), F.lit(PASSAGE_CHARS)).alias("text"),
                      pick.alias("pick")))
    samples: dict[str, list[bytes]] = {lang: [] for lang in shares}
    for row in sorted(picked.collect(), key=lambda r: (r["lang"], r["pick"], r["text"])):
        samples[row["lang"]].append(letters(row["text"]))
    return LanguageModel({k: b" ".join(v)[:dictionary_chars] for k, v in samples.items() if any(v)})


def predict_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row per document: key, ``lang_pred``, ``score`` and ``reliable``.

    Whole texts are judged; null, empty and letterless texts are ``und``. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            lang, score, reliable = zip(*said) if said else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(reliable, pa.bool_())], names=["_key", "lang_pred", "score", "reliable"])

    kind = source.schema["_key"].dataType.simpleString()
    return (source.mapInArrow(judge, f"_key {kind}, lang_pred string, score double, reliable boolean")
            .withColumnRenamed("_key", key))
