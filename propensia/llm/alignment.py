"""How the tokens of two tokenizers lie over each other in whole texts.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the
text is cut into groups; within a group, every two tokens whose bytes overlap are linked.
Such links let a model trained with one vocabulary teach one with another.

All texts of a batch are walked in lockstep. One NumPy state holds, for each text, its
current token of either kind; a step emits a link for every text, and a cut where both
tokens end, then moves on past the token that ends first. Finished texts are taken out of
the state. Texts are first split between words, where tokens of both kinds always end, so
a long text takes several places in the state and holds nobody up.

How many texts hold a link tells dependable links from chance ones. These counts cover the
whole corpus; the most frequent of them, a table of fixed size, are sent to all tasks, and
links beyond it are looked up by a join.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensia.llm.bpe import byte_characters
from propensia.llm.common import read, stored

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of text whose tokens are held at a time.
BATCH_CHARS = 2_000_000
#: Words that share one place in the state.
LANE_WORDS = 400
#: Words that a Python worker remembers before it starts afresh, and their greatest length.
REMEMBERED, SHORT_WORD = 200_000, 64
#: Linked pairs of ids whose counts are sent to all tasks: 17 MB.
SENT_PAIRS = 1_000_000

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
_COUNTED = "a int, b int, n long"
_FIELDS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a: np.ndarray, b: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links and cuts as columns (token A, token B) of two arrays.

    ``a_ends`` and ``b_ends`` are the bytes where tokens end. Each text goes from tokens
    ``a`` and ``b`` on to before token A ``stop``; tokens of both kinds end there.
    """
    state, links, cuts = np.stack([a, b, stop]), [np.empty((2, 0), np.int64)], [np.empty((2, 0), np.int64)]
    while state.size:
        a_end, b_end = a_ends[state[0]], b_ends[state[1]]
        links.append(state[:2])
        cuts.append(state[:2, a_end == b_end])
        state = state + np.stack([a_end <= b_end, b_end <= a_end, np.zeros(len(a_end), bool)])
        state = state[:, state[0] < state[2]]
    return np.concatenate(links, axis=1), np.concatenate(cuts, axis=1)


class Aligned:
    """The tokens of a batch of texts, with their links and cuts."""

    def __init__(self, texts: int, lanes: list[tuple[int, bytes, bytes]], a_lengths: np.ndarray, b_lengths: np.ndarray):
        self.texts = texts
        owner = np.array([text for text, _, _ in lanes], np.int64)
        self.a = np.frombuffer(b"".join([a for _, a, _ in lanes]), np.uint32).astype(np.int64)
        self.b = np.frombuffer(b"".join([b for _, _, b in lanes]), np.uint32).astype(np.int64)
        a_counts = np.array([len(a) // 4 for _, a, _ in lanes], np.int64)
        b_counts = np.array([len(b) // 4 for _, _, b in lanes], np.int64)
        a_to = np.cumsum(a_counts)
        self.links, self.cuts = lockstep(np.cumsum(a_lengths[self.a]), np.cumsum(b_lengths[self.b]),
                                         a_to - a_counts, np.cumsum(b_counts) - b_counts, a_to)
        self.a_text = np.repeat(owner, a_counts)
        self.n_a, self.n_b = self.summed(owner, a_counts), self.summed(owner, b_counts)
        self.link_text = self.a_text[self.links[0]]

    def summed(self, text: np.ndarray, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.texts, np.int64)
        np.add.at(sums, text, values)
        return sums

    def pairs(self, b_size: int) -> np.ndarray:
        """The two token ids of each link, as one number."""
        return self.a[self.links[0]] * b_size + self.b[self.links[1]]

    def groups(self, names: list[str]) -> list[str]:
        """Each text's groups: ids separated by commas, ``|`` between the two tokenizers, ``;`` between groups."""
        a_last, b_last = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_last[self.cuts[0]] = b_last[self.cuts[1]] = 1
        a_before = np.append(np.flatnonzero(a_last) + 1, 0)
        b_before = np.append(0, np.flatnonzero(b_last) + 1)
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + b_before[np.cumsum(a_last) - a_last]] = self.a * 3 + a_last
        order[np.arange(len(self.b)) + a_before[np.cumsum(b_last) - b_last]] = self.b * 3 + 2 * b_last
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(map(names.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip([0, *ends], ends)]


#: How texts are split before byte-level merges.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _packed(ids: list[int], lengths: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The ids as bytes, cut where the text's words end."""
    packed = np.array(ids, np.uint32)
    cuts = (4 * np.searchsorted(np.cumsum(lengths[packed]), ends) + 4).tolist()
    packed = packed.tobytes()
    return [packed[i:j] for i, j in zip([0, *cuts], cuts)]


class TokenAligner:
    """A byte-level BPE vocabulary of the ``tokenizers`` format (A), its ids in the order of merges, beside
    a ``sentencepiece`` model with byte fallback (B), which has no piece that goes on after a space."""

    def __init__(self, byte_level: str, pieces: bytes):
        byte = {c: b for b, c in enumerate(byte_characters())}
        named = {bytes(map(byte.__getitem__, t)): i for t, i in json.loads(byte_level)["model"]["vocab"].items()}
        self.a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=named, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(len(self.b)))]
        self.a_lengths = np.zeros(max(named.values()) + 1, np.int64)
        self.a_lengths[list(named.values())] = list(map(len, named))
        self.b_lengths = np.array(list(map(len, self.b_bytes)), np.int64)
        self.names = [f"{i}{sign}" for i in range(max(len(self.a_lengths), len(self.b_bytes))) for sign in ",|;"]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def _learn(self, words: set[str]) -> list[str]:
        """Packed ids of words not met before; many are encoded as one text, which takes less time."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = [w for w in words if w not in self.known]
        plain = [w for w in fresh if not w[-1:].isspace()]
        self._encode([plain[i:i + LANE_WORDS] for i in range(0, len(plain), LANE_WORDS)] + [[w] for w in fresh if w[-1:].isspace()])
        return fresh

    def _encode(self, groups: list[list[str]]) -> None:
        """None is kept for a word that the pieces don't spell. Byte-level tokens spell all."""
        texts = [" ".join(group) for group in groups]
        for group, text, b in zip(groups, texts, self.b.encode(texts, num_threads=1)):
            if b"".join(map(self.b_bytes.__getitem__, b)) == (" " + text).encode():
                ends = np.cumsum([len(w.encode()) + 1 for w in group])
                self.known.update(zip(group, zip(_packed(self.a.encode_ordinary(" " + text), self.a_lengths, ends),
                                                 _packed(b, self.b_lengths, ends))))
            elif len(group) > 1:
                self._encode([[w] for w in group])
            else:
                self.known[text] = None

    def align(self, texts: list[str | None]) -> Aligned:
        words = [_BETWEEN_WORDS.split(t) if t else [] for t in texts]
        fresh = self._learn(set(chain.from_iterable(words)))
        lanes = []
        for text, own in enumerate(words):
            found = list(map(self.known.__getitem__, own))
            if None not in found:
                for i in range(0, len(found), LANE_WORDS):
                    lanes.append((text, b"".join([a for a, _ in found[i:i + LANE_WORDS]]), b"".join([b for _, b in found[i:i + LANE_WORDS]])))
        for word in fresh:
            if len(word) > SHORT_WORD:
                del self.known[word]
        return Aligned(len(texts), lanes, self.a_lengths, self.b_lengths)


def _batches(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Parts of the batches with about ``BATCH_CHARS`` of text, and their texts."""
    for batch in batches:
        texts, start, held = batch.column(text).to_pylist(), 0, 0
        for i, t in enumerate(texts, 1):
            held += len(t or "")
            if held >= BATCH_CHARS or i == len(texts):
                yield batch.slice(start, i - start), texts[start:i]
                start, held = i, 0


def _sent(spark: SparkSession, byte_level: str, pieces: str) -> Callable[[], TokenAligner]:
    """The aligner on a Python worker. Vocabularies, a few MB of fixed size, are read here and sent
    along; a worker keeps them, and the words met so far, from task to task."""
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        sent = spark.sparkContext.broadcast({"files": (a.read(), b.read())})

    def aligner() -> TokenAligner:
        held = sent.value
        if "aligner" not in held:
            held["aligner"] = TokenAligner(*held["files"])
        return held["aligner"]

    return aligner


def linked_pairs(docs: DataFrame, aligner: Callable[[], TokenAligner], text: str = "text") -> DataFrame:
    """(a, b, n, best): each pair of linked ids, the number of texts that hold it linked, and whether none
    of the other pairs of ``a`` is in more texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner()
        for _, texts in _batches(batches, text):
            found, size = own.align(texts), len(own.b_bytes)
            every = len(own.a_lengths) * size
            pairs, n = np.unique(np.unique(found.link_text * every + found.pairs(size)) % every, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((pairs // size).astype(np.int32)), pa.array((pairs % size).astype(np.int32)),
                                              pa.array(n)], ["a", "b", "n"])

    counts = docs.select(text).mapInArrow(count, _COUNTED).groupBy("a", "b").agg(F.sum("n").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))


def aligned(docs: DataFrame, byte_level: str, pieces: str, text: str = "text", sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """``docs`` with, instead of their text, how the tokens of the two vocabulary files lie over each other.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups and ``n_links`` the links.
    ``count_sum`` adds up over all links in how many texts the two ids are linked;
    ``n_best`` counts the links that are their A id's most widespread. ``groups`` spells the
    groups as ``a1,a2|b1;a3|b2,b3``.

    Texts are encoded with a space before them and without special tokens; their strings
    are plain text. Texts that are NULL or empty, or that one of the tokenizers doesn't
    spell out byte by byte, have no tokens. Every row counts as a text of its own, copies
    included. Columns that are named like a result are replaced. An empty table gives an
    empty result.
    """
    spark, results = docs.sparkSession, [f.split()[0] for f in _FIELDS.split(", ")]
    kept = [f"`{c}`" for c in docs.columns if c != text and c not in results]
    aligner = _sent(spark, byte_level, pieces)
    counts = stored(linked_pairs(docs, aligner, text), "linked-pairs")
    top = counts.orderBy(F.desc("n")).limit(sent_pairs + 1).toArrow()
    a, b, n, best = (top.column(c).to_numpy() for c in ("a", "b", "n", "best"))
    rare = int(n.min()) if len(n) > sent_pairs else 0
    common = n > rare
    sent = spark.sparkContext.broadcast((a[common], b[common], n[common], best[common]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (a, b, n, best) = aligner(), sent.value
        size = len(own.b_bytes)
        keys = a.astype(np.int64) * size + b
        order = np.argsort(keys)
        keys, n, best = np.append(keys[order], -1), np.append(n[order], 0), np.append(best[order], False)
        for batch, texts in _batches(batches, text):
            found = own.align(texts)
            pairs = found.pairs(size)
            at = np.searchsorted(keys[:-1], pairs)
            held = keys[at] == pairs
            at[~held] = len(n) - 1
            missing = [[] for _ in texts]
            if not held.all():
                every = len(own.a_lengths) * size
                for key, times in zip(*(x.tolist() for x in np.unique(found.link_text[~held] * every + pairs[~held], return_counts=True))):
                    missing[key // every].append({"a": key % every // size, "b": key % size, "times": times})
            columns = [found.n_a, found.n_b, np.bincount(found.a_text[found.cuts[0]], minlength=len(texts)),
                       np.bincount(found.link_text, minlength=len(texts)), found.summed(found.link_text, best[at]),
                       found.summed(found.link_text, n[at]), found.groups(own.names)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i, c in enumerate(batch.schema.names[:-1])] + [pa.array(c) for c in columns]
                + [pa.array(missing, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())])))],
                [*batch.schema.names[:-1], *results, "_rare"])

    source = docs.select(*kept, F.col(text))
    own_fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    rows = source.mapInArrow(align, ", ".join(filter(None, [own_fields, _FIELDS, "_rare array<struct<a:int,b:int,times:long>>"])))
    if not rare:
        return rows.drop("_rare")
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    more = rows.select("_row", F.inline("_rare")).join(counts.where(F.col("n") <= rare), ["a", "b"]).groupBy("_row").agg(
        F.sum(F.col("times") * F.col("n")).alias("_count"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"))
    return rows.join(more, "_row", "left").withColumns({
        "count_sum": F.col("count_sum") + F.coalesce("_count", F.lit(0)),
        "n_best": F.col("n_best") + F.coalesce("_best", F.lit(0))}).drop("_row", "_rare", "_count", "_best")


def document_alignments(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's alignment of a byte-level and a piece vocabulary, with a digest of its groups."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = aligned(read(spark, data_dir, "documents").select("doc_id", "text"),
                    os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
