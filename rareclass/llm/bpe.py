"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary file.

Words are encoded many at a time.  Each holds its parts and the ranks of
adjacent pairs in one contiguous row.  A scan finds the smallest rank of every
row, the boundary there goes, and only the two ranks beside it are looked up
again, until no row has a pair that the vocabulary merges.  Long words, where
scanning again and again would cost the square of their length, keep their
pairs in a heap; both orders of merging are the same.

The vocabulary file is a JSON file of the ``tokenizers`` library.  Its own
normaliser and word splitter prepare each distinct piece of text; merging and
decoding are done here.  Null texts count as empty: no ids, empty decoded text.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rareclass.llm import corpus

VOCABULARY = "word_bpe_49k.json"
#: Words of more symbols than this are merged with a heap.
SHORT = 48
#: White space is what splits pieces; the last four ASCII separators belong to words.
SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]+")
NOT_SPACE = re.compile(r"[\x1c-\x1f]")
#: One line per piece: common letters and then marks, which need no normaliser, or anything else.
PLAIN_OR_OTHER = re.compile(r"^(?:([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)|(.+))$", re.MULTILINE)
#: Memory that a task's remembered pieces may take, and what one takes about: so much, and more for each character.
REMEMBERED_BYTES, PIECE_BYTES, CHARACTER_BYTES = 100_000_000, 150, 8
NO_RANK = np.iinfo(np.int32).max


def vocabulary_path() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Ids of words, given as UTF-8 bytes, each as little-endian unsigned 32-bit numbers."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.letters = byte_letters()
        self.inner, self.final = (np.array([vocab[x + end] for x in self.letters]) for end in ("", suffix))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([vocab[p[i]] for p in pairs], dtype=np.int64) for i in (0, 1))
        self.base = max(vocab.values()) + 1
        self.keys, first = np.unique(left * self.base + right, return_index=True)
        self.ranks = first.astype(np.int32)
        self.merged = np.array([vocab["".join(p)] for p in pairs], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_RANK if it doesn't merge."""
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def _short(self, parts: np.ndarray, rows: np.ndarray, out: list[bytes]) -> None:
        """Encode words of equally many symbols side by side; ``rows`` are their places in ``out``."""
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            width = parts.shape[1]
            at = ranks.argmin(1) if width > 1 else np.zeros(len(rows), dtype=np.int64)
            best = ranks[np.arange(len(rows)), at] if width > 1 else np.full(len(rows), NO_RANK)
            merges = best != NO_RANK
            if not merges.all():
                done = parts[~merges].astype("<u4").tobytes()
                for k, row in enumerate(rows[~merges].tolist()):
                    out[row] = done[4 * width * k:4 * width * (k + 1)]
                rows, parts, ranks, at, best = (x[merges] for x in (rows, parts, ranks, at, best))
            line, columns = np.arange(len(rows)), np.arange(width - 1)
            parts[line, at] = self.merged[best]
            parts = np.where(columns > at[:, None], parts[:, 1:], parts[:, :-1])
            ranks = np.where(columns[:-1] >= at[:, None], ranks[:, 1:], ranks[:, :-1])
            for beside in (at - 1, at):
                fits = (beside >= 0) & (beside < width - 2)
                r, b = line[fits], beside[fits]
                ranks[r, b] = self.rank(parts[r, b], parts[r, b + 1])

    def _long(self, parts: list[int]) -> list[int]:
        """Encode one long word: the smallest rank first, the leftmost of equal ones."""
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        ranks = self.rank(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank != NO_RANK]
        heapq.heapify(heap)
        ranks.append(NO_RANK)
        while heap:
            rank, i = heapq.heappop(heap)
            if ranks[i] != rank:
                continue
            gone = after[i]
            parts[i], ranks[gone], after[i] = int(self.merged[rank]), NO_RANK, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            parts[gone] = -1
            for k in (before[i], i):
                if k >= 0:
                    ranks[k] = NO_RANK
                    if after[k] >= 0:
                        ranks[k] = int(self.rank(np.array([parts[k]]), np.array([parts[after[k]]]))[0])
                        if ranks[k] != NO_RANK:
                            heapq.heappush(heap, (ranks[k], k))
        return [x for x in parts if x >= 0]

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, none of them empty."""
        out = [b""] * len(words)
        sizes = np.array([*map(len, words)], dtype=np.int64)
        ends = np.cumsum(sizes)
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols = self.inner[text]
        symbols[ends - 1] = self.final[text[ends - 1]]
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            parts = symbols[(ends[rows] - size)[:, None] + np.arange(size)]
            if size <= SHORT:
                self._short(parts, rows, out)
            else:
                for row, word in zip(rows.tolist(), parts.tolist()):
                    out[row] = np.array(self._long(word), dtype="<u4").tobytes()
        return out


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """What a vocabulary file says: how text is split into words, and which tokens there are."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.words = WordEncoder(spec)
        self.bytes = {letter: b for b, letter in enumerate(self.words.letters)}
        library = Tokenizer.from_file(path)
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {i: t for t, i in self.special.items()}

    def words_of(self, piece: str) -> Iterator[bytes | int]:
        """Words of any piece; special tokens as their ids."""
        for part in self.special_split.split(piece):
            if part in self.special:
                yield self.special[part]
            elif part:
                for word, _ in self.split(self.normalise(part)):
                    yield bytes([self.bytes[x] for x in word])


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The loaded vocabulary file, kept by the worker process for later tasks."""
    return Vocabulary(path)


class TextEncoder(dict):
    """Maps pieces of text between white space to their ids.

    It remembers pieces up to a number of bytes.  Each task makes its own
    encoder, so that a worker process keeps only the vocabulary between tasks.
    """

    def __init__(self, path: str):
        super().__init__()
        self.vocabulary, self.held = vocabulary(path), 0

    def pieces(self, text: str | None) -> list[str]:
        text = text or ""
        return [x for x in SPACE.split(text) if x] if NOT_SPACE.search(text) else text.split()

    def learn(self, found: set[str]) -> None:
        """Encode the pieces that aren't known yet, all of them together."""
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        new = list(found.difference(self))
        lines = "\n".join(new)
        self.held += PIECE_BYTES * len(new) + CHARACTER_BYTES * len(lines)
        split: list[list[bytes | int]] = []
        for letters, marks, other in PLAIN_OR_OTHER.findall(lines):
            if not letters:
                split.append([*self.vocabulary.words_of(other)])
            elif marks:
                split.append([letters.lower().encode(), marks.encode()])
            else:
                split.append([letters.lower().encode()])
        distinct = [w for w in set(chain.from_iterable(split)) if isinstance(w, bytes)]
        ids = dict(zip(distinct, self.vocabulary.words.encode(distinct))) if distinct else {}
        ids |= {i: i.to_bytes(4, "little") for i in self.vocabulary.special.values()}
        self.update(zip(new, [b"".join([ids[w] for w in words]) for words in split]))

    def encoded(self, texts: list[str | None], at_once: int = 1000) -> Iterator[bytes]:
        """Ids of each whole text, as little-endian unsigned 32-bit numbers."""
        for start in range(0, len(texts), at_once):
            block = [self.pieces(text) for text in texts[start:start + at_once]]
            self.learn(set().union(*block))
            for pieces in block:
                yield b"".join(map(self.__getitem__, pieces))


def encode(text: Column | str, path: str) -> Column:
    """Ids of each whole text, as ``array<int>``."""
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(path)
        for batch in batches:
            yield pa.array([np.frombuffer(x, dtype="<i4") for x in encoder.encoded(batch.to_pylist())],
                           pa.list_(pa.int32()))

    return ids(text)


def decode(ids: Column | str, path: str) -> Column:
    """The text of each array of ids: tokens, end-of-word marks included, joined by spaces."""
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = vocabulary(path).tokens
        for batch in batches:
            yield pa.array([" ".join([tokens[i] for i in x or ()]) for x in batch.to_pylist()], pa.string())

    return text(ids)


def round_trip_digests(text: Column | str, path: str) -> Column:
    """Number of ids of each whole text, and SHA-256 of its ids and of the text decoded from them."""
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, tokens = TextEncoder(path), vocabulary(path).tokens
        numbers = {i: str(i) for i in tokens}
        for batch in batches:
            sizes, *hashes = [], [], []
            for ids in encoder.encoded(batch.to_pylist()):
                ids = np.frombuffer(ids, dtype="<u4").tolist()
                sizes.append(len(ids))
                for names, found in zip((numbers, tokens), hashes):
                    found.append(hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), *(pa.array(x, pa.string()) for x in hashes)],
                names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    found = round_trip_digests("text", vocabulary_path()).alias("found")
    return corpus.documents(spark, tables_dir).select("doc_id", found).select("doc_id", "found.*")
