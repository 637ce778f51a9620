"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled texts: one of ordinary text, and one
that also holds the words that mark toxic text, those met after many more different words there
than in ordinary text. (Copies of a text repeat a word after the same word, so they
add nothing.) A text is cut into windows of whole words, and each window is compressed
with either dictionary. What the toxic one saves, at most and on average, gives the
score. A logistic curve fitted on labelled texts that the dictionaries didn't see turns it into
0 to 1, placed so that 0.7 is the threshold that told the two kinds apart best.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.common import read

THRESHOLD = 0.7
WINDOW = re.compile(rb"\S(?:[\s\S]{0,46}\S)?(?=\s|$)|\S{1,48}")
ORDINARY_BYTES = 4096
#: Characters of a word that are looked at; None: all. Inflected words share their beginning.
BEGINNINGS = (6, None)
#: Candidates for how far above chance, in standard deviations, a word's share of toxic text must lie.
MARKED = (4.0, 6.0, 9.0, 13.0, 18.0)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=15,
        hash_log=13, chain_log=14, search_log=5, write_content_size=False, write_checksum=False, write_dict_id=False)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=words)


def _ordinary_dictionary(texts: list[str]) -> bytes:
    samples = [t.lower().encode("utf-8", "replace") for t in texts if t]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples).as_bytes()[-ORDINARY_BYTES:]
    except zstandard.ZstdError:  # too little text to choose from
        return b" ".join(samples)[-ORDINARY_BYTES:].ljust(8)


def _marks(toxic: list[str], ordinary: list[str]) -> pd.Series:
    """For each word and word beginning, how far its number of different predecessors in
    toxic text lies above chance, in standard deviations."""
    words = [[sys.intern(w) for t in texts for w in ("", *t.lower().split())] for texts in (toxic, ordinary)]
    codes, names = pd.factorize(np.array(words[0] + words[1], dtype=object))
    pairs = [np.unique(part[:-1].astype(np.int64) * len(names) + part[1:])
             for part in (codes[:len(words[0])], codes[len(words[0]):])]
    found = []
    for length in BEGINNINGS:
        starts, begin = pd.factorize(pd.Index(names).str[:length])
        seen = [np.bincount(starts[p % len(names)], minlength=len(begin)) for p in pairs]
        share = len(pairs[0]) / max(1, len(pairs[0]) + len(pairs[1]))
        expected = np.maximum((seen[0] + seen[1]) * share, 1e-9)
        marks = pd.Series((seen[0] - expected) / np.sqrt(expected), begin)
        # a beginning must be as rare in ordinary text as a whole word that marks
        found.append(marks[(seen[0] >= 3) & (seen[0] > 0.5 * (seen[0] + seen[1])) & (begin.str.len() >= 4)])
    marks = pd.concat(found)
    return marks.groupby(level=0).max().sort_values()


@dataclass
class ToxicityModel:
    """The two dictionaries and the curve; a few KB, whatever it was fitted on."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()

    def features(self, texts: Iterator[str | None]) -> np.ndarray:
        """For each text: the most that a window saves, and the mean and sum of savings."""
        plain, marked = _compressor(self.ordinary).compress, _compressor(self.toxic).compress
        rows = []
        for text in texts:
            windows = WINDOW.findall((text or "").lower().encode("utf-8", "replace")) or [b""]
            saved = np.array([len(plain(w)) - len(marked(w)) for w in windows])
            rows.append((1.0, saved.max(), saved.mean(), np.log1p(np.maximum(saved - 2, 0).sum())))
        return np.array(rows, dtype=float).reshape(-1, 4)

    def score(self, texts: Iterator[str | None]) -> np.ndarray:
        if not self.weights:
            return np.zeros(len(list(texts)))
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.weights), -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def _best_cut(margin: np.ndarray, y: np.ndarray, odds: float) -> float:
    """The threshold on ``margin`` with the largest F1, in the middle of its gap, if there
    are ``odds`` ordinary texts for each toxic one."""
    order = np.argsort(-margin, kind="stable")
    hits, wrong = np.cumsum(y[order]), np.cumsum(1 - y[order])
    n = hits + wrong * odds * y.sum() / (len(y) - y.sum())
    f1 = 2 * hits / (n + y.sum())
    f1[:-1][np.diff(margin[order]) == 0] = 0  # equal margins fall on one side
    at = int(np.argmax(f1))
    below = margin[order][at + 1] if at + 1 < len(y) else margin[order][at] - 1
    return float((margin[order][at] + below) / 2)


def fit(texts: list[str], toxic: list[int], odds: float | None = None) -> ToxicityModel:
    """Dictionaries from three quarters of the texts, threshold and curve from the rest.
    ``odds`` tells how many ordinary texts there are for each toxic one, if not as many as here.

    Without at least four texts of either kind nothing can be told apart: every score is 0."""
    kinds = [[t for t, k in zip(texts, toxic) if k == kind] for kind in (1, 0)]
    if min(map(len, kinds)) < 4:
        return ToxicityModel(b" " * 8, b" " * 8)
    base = _ordinary_dictionary(kinds[1][len(kinds[1]) // 4:])
    marks = _marks(*[k[len(k) // 4:] for k in kinds])
    rest = [k[:len(k) // 4] for k in kinds]
    y, best = np.repeat([1.0, 0.0], [len(rest[0]), len(rest[1])]), None
    for least in MARKED:
        words = " ".join(marks.index[marks > least]).encode("utf-8", "replace")
        model = ToxicityModel(base, words + b" " + base)
        x = model.features([*rest[0], *rest[1]])
        weights = _logistic(x, y)
        margin = x @ weights
        loss = np.logaddexp(0, np.where(y == 1, -margin, margin)).mean()
        if best is None or loss < best[0]:
            weights[0] += np.log(THRESHOLD / (1 - THRESHOLD)) - _best_cut(margin, y, odds or len(kinds[1]) / len(kinds[0]))
            best = loss, ToxicityModel(base, model.toxic, tuple(weights.tolist()))
    return best[1]


def held_out(key: Column) -> Column:
    """True for the third of all documents that no model is fitted on."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_texts: int = 2000, ordinary_texts: int = 4000,
                 longest: int = 50_000) -> ToxicityModel:
    """A model fitted on the driver from a bounded sample of the labelled documents that aren't held out.

    ``toxic_texts``, ``ordinary_texts`` and ``longest`` (characters) bound the sample: the
    first documents by hash of their id. Documents without a label or text take no part."""
    order = F.xxhash64(F.lit("fit"), "doc_id")
    known = labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(toxic_texts).union(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(ordinary_texts))
    sample = docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id").orderBy(
        "doc_id").collect()
    counts = dict(known.groupBy("toxic").count().collect())
    return fit([r["text"] for r in sample], [r["toxic"] for r in sample], counts.get(0, 0) / max(1, counts.get(1, 0)) or None)


def scored(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, 0 to 1, in the column ``score``.

    NULL and empty texts are scored like a text that shows no toxicity. A column named
    ``score`` is replaced; the others and the number of rows stay."""
    run = F.pandas_udf(lambda texts: pd.Series(model.score(texts.tolist()), dtype="float64"), "double")
    return docs.withColumn(score, run(F.col(text)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = scored(docs, fit_toxicity(docs, read(spark, data_dir, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
