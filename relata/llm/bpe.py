"""Byte-pair encoding and decoding with word-end vocabularies, exact for every text.

The vocabulary file is a ``tokenizers`` JSON of the lower-casing kind: text is
normalised to NFC, white space is dropped, words are split into letters,
single digits and other characters, and each piece is merged byte by byte
with a word-end mark. The words most frequent in the corpus are encoded once
and compiled into a transducer that all workers memory-map; any other word is
merged where it occurs. The lexicon changes speed only, never the result.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.lexicon import compile_lexicon, ranks
from relata.llm.shared_arrays import arrays_of, publish
from relata.session import checkpointed

LEXICON_WORDS = 200_000
WORD_END = "</w>"
# White space in Unicode's sense; str.split also cuts at the four separators U+001C to U+001F.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACES = regex.compile(r"\p{White_Space}+")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# The library knows Unicode 16's letters and digits and Unicode 17's capitals; Python 3.13 knows Unicode 15.1.
# Letters and digits new in Unicode 16, as ranges:
_NEW_LETTERS = regex.compile(
    "[\u1c89-\u1c8a\ua7cb-\ua7cd\ua7da-\ua7dc\U000105c0-\U000105f3\U00010d40-\U00010d65\U00010d6f-\U00010d85"
    "\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e\U00011390-\U000113b5\U000113b7\U000113d1\U000113d3"
    "\U000116d0-\U000116e3\U00011bc0-\U00011be0\U00011bf0-\U00011bf9\U00013460-\U000143fa\U00016100-\U0001611d"
    "\U00016130-\U00016139\U00016d40-\U00016d6c\U00016d70-\U00016d79\U00018cff\U0001ccf0-\U0001ccf9"
    "\U0001e5d0-\U0001e5ed\U0001e5f0-\U0001e5fa]")
# Capitals new in Unicode 16 and 17, with their small letters:
_NEW_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB,
                 0xA7DC: 0x19B, **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}
_TOKEN = (1 << 20) - 1
NO_MERGE = 1 << 62
_CHARS = 1 << 18
# Distinct words that a task counts before it passes the counts on.
_COUNTED = 200_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: printable Latin-1 for itself, others from U+0100 on."""
    spare = count(256)
    return [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of one vocabulary file's text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        tokens = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (tokens | self.special).items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        letters = _byte_letters()
        self.inner = [tokens[c] for c in letters]
        self.final = [tokens[c + WORD_END] for c in letters]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {(tokens[a], tokens[b]): rank << 20 | tokens[a + b] for rank, (a, b) in enumerate(pairs)}
        self.inner_ids, self.final_ids = np.array(self.inner), np.array(self.final)
        order = sorted((a << 20 | b, merge) for (a, b), merge in self.merges.items())
        self.pair_keys, self.pair_merges = np.array(order, dtype=np.int64).reshape(-1, 2).T.copy()

    def merge(self, piece: str) -> list[int]:
        """Token ids of one piece: the merge of lowest rank first, and of equal ones the leftmost."""
        data = piece.encode()
        ids = [self.inner[b] for b in data[:-1]] + [self.final[data[-1]]]
        # Merges wait in a heap and tokens are linked to their neighbours, so long pieces take no longer per byte.
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        waiting = [(merge, i) for i, pair in enumerate(zip(ids, ids[1:])) if (merge := self.merges.get(pair))]
        heapify(waiting)
        while waiting:
            merge, i = heappop(waiting)
            j = after[i]
            if j == len(ids) or self.merges.get((ids[i], ids[j])) != merge:
                continue  # one of the two has been merged since
            ids[i], ids[j] = merge & _TOKEN, -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids) and (found := self.merges.get((ids[left], ids[right]))):
                    heappush(waiting, (found, left))
        return [token for token in ids if token >= 0]

    def _joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge of each pair of tokens: its rank above the bits of the new token."""
        wanted = a.astype(np.int64) << 20 | b
        at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == wanted, self.pair_merges[at], NO_MERGE)

    def merge_all(self, pieces: list[str]) -> list[list[int]]:
        """``merge`` of every piece. Short ones are merged side by side, one row of a table each."""
        data = [p.encode() for p in pieces]
        out: list = [None] * len(data)
        for width in (8, 16, 32):
            rows = np.array([i for i, d in enumerate(data) if width // 2 < len(d) <= width or len(d) <= width == 8],
                            dtype=np.int64)
            if len(rows):
                self._merge_rows([data[i] for i in rows], rows, width, out)
        for i, d in enumerate(data):
            if len(d) > 32:
                out[i] = self.merge(pieces[i])
        return out

    def _merge_rows(self, data: list[bytes], rows: np.ndarray, width: int, out: list) -> None:
        table = np.frombuffer(b"".join(d.ljust(width + 1, b"\0") for d in data), np.uint8).reshape(-1, width + 1)
        length = np.array([len(d) for d in data])
        each, column = np.arange(len(data)), np.arange(width + 1)
        ids = np.where(column < length[:, None], self.inner_ids[table], -1)
        ids[each, length - 1] = self.final_ids[table[each, length - 1]]
        merges = self._joined(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = merges.argmin(axis=1)
            best = merges[np.arange(len(at)), at]
            ended = best == NO_MERGE
            for i, own, n in zip(rows[ended].tolist(), ids[ended].tolist(), length[ended].tolist()):
                out[i] = own[:n]
            rows, ids, merges, length, at, best = (x[~ended] for x in (rows, ids, merges, length, at, best))
            if not len(rows):
                return
            each, length = np.arange(len(rows)), length - 1
            # Close the gap behind the merged pair, then look up the pairs on either side of the new token.
            ids = np.take_along_axis(ids, np.minimum(column + (column > at[:, None]), width), axis=1)
            ids[:, -1] = -1
            ids[each, at] = best & _TOKEN
            merges = np.take_along_axis(merges, np.minimum(column[:-1] + (column[:-1] >= at[:, None]), width - 1), axis=1)
            merges[:, -1] = NO_MERGE
            merges[each, at] = self._joined(ids[each, at], ids[each, at + 1])
            left = np.flatnonzero(at)
            merges[left, at[left] - 1] = self._joined(ids[left, at[left] - 1], ids[left, at[left]])

    def pieces(self, word: str) -> list[str]:
        """The pieces of a run of characters without white space that are merged by themselves."""
        # Each character is lowered by itself, so a final sigma gets no form of its own.
        low = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        if low.isalpha():
            return [low]
        if low.isascii():
            return _PIECES.findall(low)
        # ``regex`` knows still newer letters, which the library takes for neither letters nor numbers.
        low = low.translate(_NEW_CAPITALS)
        known = "".join("?" if unicodedata.category(c) == "Cn" and not _NEW_LETTERS.match(c) else c for c in low)
        return [low[slice(*found.span())] for found in _PIECES.finditer(known)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of runs of characters without white space; special tokens give their own id."""
        parts = [[] if w in self.special else self.pieces(w) for w in words]
        merged = iter(self.merge_all([p for own in parts for p in own]))
        return [[self.special[w]] if w in self.special else [i for _ in own for i in next(merged)]
                for w, own in zip(words, parts)]

    def words(self, text: str) -> list[str]:
        """The runs between white space; special tokens stand alone."""
        if self.split_special and "<" in text:
            parts = self.split_special.split(text)
            if len(parts) > 1:
                return [w for p in parts for w in ([p] if p in self.special else self.words(p))]
        if _SEPARATORS.search(text):
            return [w for w in _SPACES.split(text) if w]
        return text.split()


class Encoder:
    """Encodes and decodes batches inside a task."""

    def __init__(self, vocabulary: Vocabulary, lexicon: dict[str, np.ndarray]):
        self.vocabulary, self.lexicon = vocabulary, lexicon

    def _outputs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of distinct words: start and length of each word's ids, and the ids."""
        rank = ranks(self.lexicon, [w.encode() for w in words])
        starts, values = self.lexicon["starts"], self.lexicon["values"]
        first, length = starts[rank], starts[np.minimum(rank + 1, len(starts) - 1)] - starts[rank]
        unseen = np.flatnonzero(rank < 0)
        merged = self.vocabulary.encode_words([words[i] for i in unseen.tolist()])
        length[unseen] = [len(ids) for ids in merged]
        first[unseen] = len(values) + np.cumsum(length[unseen]) - length[unseen]
        extra = [i for ids in merged for i in ids]
        return first, length, np.concatenate((values, np.array(extra, dtype=np.int32)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts after one another, and the number of each text's."""
        number = defaultdict(count().__next__)
        counts, codes = [], []
        for text in texts:
            found = self.vocabulary.words(text)
            counts.append(len(found))
            codes.append(np.fromiter(map(number.__getitem__, found), dtype=np.int64, count=len(found)))
        code = np.concatenate(codes) if codes else np.zeros(0, dtype=np.int64)
        first, length, values = self._outputs(list(number))
        lengths = length[code]
        ends = np.cumsum(lengths)
        where = np.repeat(first[code] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        bounds = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(counts)))]
        return values[where], np.diff(bounds)


def _runs(texts: Iterable[str]) -> Iterator[list[str]]:
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size > _CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            total.update((text.as_py() or "").split())
            if len(total) > _COUNTED:
                yield pa.RecordBatch.from_arrays([pa.array(total.keys()), pa.array(total.values())], ["word", "n"])
                total = Counter()
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())],
                                     ["word", "n"])


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS, text_col: str = "text") -> list[str]:
    """About ``limit`` of the most frequent words of all texts.

    Words are taken down to the lowest count of which all fit, then a share of those
    with the next count, chosen by hash. So no task has to order the words.
    """
    counts = docs.select(text_col).mapInArrow(_count_words, "word string, n long")
    counts = checkpointed(counts.groupBy("word").agg(F.sum("n").alias("n")))
    sizes = counts.groupBy("n").agg(F.count("*").alias("words"))
    reached = sizes.withColumn("reached", F.sum("words").over(Window.orderBy(F.desc("n"))))
    last = reached.filter(F.col("reached") > limit).orderBy(F.desc("n")).first()
    if last:
        share = (limit - last.reached + last.words) / last.words
        chosen = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))
        counts = counts.filter((F.col("n") > last.n) | ((F.col("n") == last.n) & chosen))
    return counts.select("word").toArrow()["word"].to_pylist()


class BpeCodec:
    """Encoding and decoding columns with one vocabulary and the frequent words of one corpus.

    Null texts count as empty and have no tokens. Decoding joins the tokens'
    own names with single spaces; null gives null.
    """

    def __init__(self, spark: SparkSession, vocabulary_path: str, corpus: DataFrame,
                 lexicon_words: int = LEXICON_WORDS, text_col: str = "text"):
        with open(vocabulary_path, encoding="utf-8") as f:
            text = f.read()
        vocabulary = Vocabulary(text)
        words = frequent_words(corpus, lexicon_words, text_col)
        arrays = compile_lexicon(dict(zip([w.encode() for w in words], vocabulary.encode_words(words))))
        arrays["vocabulary"] = np.frombuffer(text.encode(), dtype=np.uint8)
        self.name = publish(spark, arrays)

    def encode(self, text: Column) -> Column:
        """Token ids of a text column, as an array of integers."""
        name = self.name

        @F.arrow_udf("array<int>")
        def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in columns:
                yield from _encoded(_encoder(name), column)

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The text that a column of token ids stands for."""
        name = self.name

        @F.arrow_udf("string")
        def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in columns:
                yield _decoded(_encoder(name), column)

        return texts(ids)

    def round_trip(self, text: Column) -> Column:
        """Token ids of a text column and the text decoded from them, as a struct (ids, decoded).

        Both steps share one Python worker per task, where ``decode(encode(text))`` needs two.
        """
        name = self.name

        @F.arrow_udf("ids array<int>, decoded string")
        def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in columns:
                for ids in _encoded(_encoder(name), column):
                    yield pa.StructArray.from_arrays([ids, _decoded(_encoder(name), ids)], ["ids", "decoded"])

        return both(text)


def _encoded(encoder: Encoder, texts: pa.Array) -> Iterator[pa.Array]:
    """Token ids of ``texts``, a run of texts at a time, so that no more than a run is held in Python."""
    for run in _runs(t.as_py() or "" for t in texts):
        values, counts = encoder.encode(run)
        offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
        yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))


def _decoded(encoder: Encoder, ids: pa.Array) -> pa.Array:
    names = encoder.vocabulary.names
    return pa.array([" ".join(map(names.__getitem__, own.values.to_numpy().tolist())) if own.is_valid else None for own in ids],
                    pa.string())


_encoders: dict[str, Encoder] = {}


def _encoder(name: str) -> Encoder:
    if name not in _encoders:
        arrays = arrays_of(name)
        _encoders.clear()
        _encoders[name] = Encoder(Vocabulary(arrays["vocabulary"].tobytes().decode()), arrays)
    return _encoders[name]
