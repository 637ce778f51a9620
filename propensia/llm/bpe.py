"""Byte-pair encoding of whole texts, and back, with a published vocabulary file.

Reads vocabularies of the ``tokenizers`` format that mark word ends by a suffix. A
text is cut at the strings of special tokens, brought to NFC and lower case, and split
into words. A word's symbols are merged on a contiguous array of ranks: part boundaries
and the rank of each adjacent pair are held in two lists, the smallest rank is found
by a scan, its boundary goes, and the ranks beside it are looked up anew. A scan for each
merge is fastest on short words; long ones take the same merges from a heap.

Ids are packed as little-endian unsigned 32-bit integers, the form in which token
files are memory-mapped for training.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.common import read

VOCABULARY = "word_bpe_49k.json"
SHORT_WORD = 64
#: Spark's own 10,000 rows a batch would take workers hundreds of MB, as texts are long.
BATCH_TEXTS = 1000
#: Words, and as many texts between spaces, that a Python worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Stands for the word-end suffix within a symbol, so that each symbol is a slice of its word.
_END = "\n"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself where printable, else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Remembered(dict):
    """Results of a function, kept for short texts until there are too many."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, text: str) -> bytes:
        found = self.find(text)
        if len(text) <= SHORT_WORD:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = found
        return found


class WordBpe:
    """Encoder and decoder for one vocabulary file, given as its text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        inner = lambda token: token[: -len(suffix)] + _END if token.endswith(suffix) else token
        self.packed = {inner(t): i.to_bytes(4, "little") for t, i in model["vocab"].items()}
        #: For each length of a pair's first part, the rank by the pair's joint text.
        self.ranks: dict[int, dict[str, int]] = defaultdict(dict)
        for n, (a, b) in enumerate(model["merges"]):
            self.ranks[len(inner(a))][inner(a) + inner(b)] = n
        self.ranks = dict(self.ranks)
        self.none = len(model["merges"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        named = {i: t.encode() for t, i in (model["vocab"] | special).items()}
        self.tokens = [named.get(i, b"") for i in range(max(named) + 1)]
        self.special = special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split)
        self.bytes = byte_characters()
        self.pieces = Remembered(self._piece)
        self.known = Remembered(self._word)

    def merge(self, word: str) -> list[str]:
        """The symbols of a word whose last character is the end mark."""
        if len(word) > SHORT_WORD:
            return self._merge_long(word)
        none, nothing, ranks_after, first = self.none, {}, self.ranks, self.ranks[1]
        bounds = [*range(len(word) - 1), len(word)]
        ranks = [first.get(word[a:b], none) for a, b in zip(bounds, bounds[2:])]
        while ranks and (least := min(ranks)) < none:
            at = ranks.index(least)
            del bounds[at + 1], ranks[at]
            start, end = bounds[at], bounds[at + 1]
            if at:
                before = bounds[at - 1]
                ranks[at - 1] = ranks_after.get(start - before, nothing).get(word[before:end], none)
            if at < len(ranks):
                ranks[at] = ranks_after.get(end - start, nothing).get(word[start:bounds[at + 2]], none)
        return [word[a:b] for a, b in zip(bounds, bounds[1:])]

    def _merge_long(self, word: str) -> list[str]:
        """The same merges, smallest rank and leftmost first, with the ranks in a heap."""
        end = [*range(1, len(word) - 1), len(word)]  # of the part that starts here; 0: merged away
        before = [*range(-1, len(end) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and (b := end[a]) < len(end):
                if (r := self.ranks.get(b - a, {}).get(word[a:end[b]])) is not None:
                    heapq.heappush(heap, (r, a, b, end[b]))

        for i in range(len(end)):
            offer(i)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if end[a] == b and b < len(end) and end[b] == c:
                end[a], end[b] = c, 0
                if c < len(end):
                    before[c] = a
                offer(before[a])
                offer(a)
        parts, a = [], 0
        while a < len(end):
            parts.append(word[a:end[a]])
            a = end[a]
        return parts

    def _word(self, word: str) -> bytes:
        """The packed ids of a word."""
        if not (word.isascii() and word.isalpha()):  # those letters stand for themselves
            word = "".join([self.bytes[b] for b in word.encode("utf-8", "replace")])
        return b"".join([self.packed.get(s, b"") for s in self.merge(word + _END)])

    def _piece(self, piece: str) -> bytes:
        """The packed ids of text between two spaces."""
        return self.known[piece] if piece.isalpha() else b"".join([self.known[w] for w in self.words.findall(piece)])

    def encode(self, text: str) -> bytes:
        packed = []
        for part in self.cut.split(text):
            if part in self.special:
                packed.append(self.special[part].to_bytes(4, "little"))
                continue
            # lower() alone would turn a capital sigma at a word's end into another letter
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            packed += map(self.pieces.__getitem__, plain.replace("\n", " ").split(" "))  # no word holds white space
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        """The tokens as the vocabulary spells them, a space between each two."""
        return b" ".join(map(self.tokens.__getitem__, memoryview(packed).cast("I"))).decode()


def _codec(spark: SparkSession, vocabulary: str, kind: str, run: Callable[[WordBpe, object], object]) -> Callable[[Column], Column]:
    """A column function. The vocabulary, a few MB of fixed size, is read here and sent
    along, so executors need no copy; their workers keep it, and the words met so far, between tasks."""
    with open(vocabulary, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast({"vocabulary": file.read()})
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_TEXTS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)

    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held = sent.value  # a worker's own copy, which it keeps from task to task
        if "bpe" not in held:
            held["bpe"] = WordBpe(held["vocabulary"])
        for batch in batches:
            yield pd.Series([run(held["bpe"], x) for x in batch], dtype=object)

    convert.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(convert, kind)


def encoded(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of each whole text in the binary column ``ids``.

    NULL and empty texts have no tokens. A column named ``ids`` is replaced; the others
    and the number of rows stay. Texts of any length are encoded whole.
    """
    run = _codec(docs.sparkSession, vocabulary, "binary", lambda bpe, t: bpe.encode(t or ""))
    return docs.withColumn(ids, run(F.col(text)))


def decoded(docs: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that its packed ids stand for; NULL ids give the empty text."""
    run = _codec(docs.sparkSession, vocabulary, "string", lambda bpe, p: bpe.decode(p or b""))
    return docs.withColumn(text, run(F.col(ids)))


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of the text decoded from them."""
    vocabulary = vocabulary or vocabulary_path()
    tokens = encoded(read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return decoded(tokens, vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
