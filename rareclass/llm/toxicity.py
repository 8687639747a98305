"""Toxicity scores that see through obfuscated spelling.

A token such as ``1d10t``, ``stuuupid`` or ``i.d.i.o.t`` is read as the noisy
form of a word.  Its characters open into a lattice (look-alike symbols stand
for letters, repeated letters may be one, separators may be nothing) and a
Viterbi search finds the likeliest spelling under a character trigram model
of the corpus.  The restored words are scored by the letter sequences that
toxic documents use far more often than others.

Empty and null texts have no evidence and get the score of such documents.
Texts are read whole.  Repeated rows get equal scores.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import mul

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.llm import corpus
from rareclass.sources.tables import read_table

#: Labelled documents of each class that the classifier is fitted on.
SAMPLE_PER_CLASS = 2500
#: A document is toxic from this score on.
THRESHOLD = 0.3
#: Letter sequences of these lengths, with a space on either side of a word.
GRAMS = (4, 5, 6)
#: Standard errors taken off a sequence's log-odds, and the least log-odds kept.
CAUTION, LEAST_WEIGHT = 1.5, 1.0
CACHED_TOKENS = 200_000
#: Tokens without evidence that every text is given, so that very short ones need clearer evidence.
HARMLESS_TOKENS = 10

#: Letters that a symbol may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
LOOK_ALIKE_COST, DROPPED_COST, REPEAT_COST = 1.0, 1.5, 1.0

#: Letters a to z are 1 to 26, with or without accents; 27 is any other letter, 0 anything else.
SYMBOLS, OTHER_LETTER = 28, 27


def _symbol(char: str) -> int:
    base = unicodedata.normalize("NFD", char.lower())[:1]
    if "a" <= base <= "z":
        return ord(base) - 96
    return OTHER_LETTER if char.isalpha() else 0


SYMBOL_OF = np.array([_symbol(chr(i)) if not 0xD800 <= i < 0xE000 else 0 for i in range(0x10000)], dtype=np.int64)

EDGE = re.compile(r"^(?:([^\w\s])\1\1+|[^\w$@(|+€£])+|(?:([^\w\s])\2\2+|[^\w$@+€£])+$")
TRIPLE = re.compile(r"(.)\1\1")
#: One line per token: a plain word, perhaps with marks behind it, or anything else.
PLAIN_OR_OTHER = re.compile(r"^(?:(?!.*(?:(.)\1\1))([^\W\d_]+)[.,;:?]?|(.+))$", re.MULTILINE)
#: Three or more single characters with single separators between them, like ``i d i o t``.
SPACED = re.compile(r"(?<!\S)(?:[^\W_][ .\-_*]){2,}[^\W_](?![^\W_])")


@dataclass
class ToxicityModel:
    """What scoring needs: trigram costs, weights of letter sequences, and the calibration.

    ``learned`` is false if the labels didn't show what sets toxic documents apart from clean ones.
    """

    costs: np.ndarray
    weights: dict[str, float]
    intercept: float
    slope: float
    learned: bool


def trigram_counts(texts: DataFrame) -> DataFrame:
    """How often each three symbols follow one another in the column ``text``, over all rows: ``(cell, n)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(SYMBOLS ** 3, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype="<u4")
                    s = SYMBOL_OF[np.minimum(points, 0xFFFF)]
                    cells += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(cells))
        found = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(cells[found])], names=["cell", "n"])

    return texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))


def trigram_costs(counts: dict[int, int]) -> np.ndarray:
    """Negative log-probability of a symbol after two others, smoothed by the shorter context."""
    n = np.zeros(SYMBOLS ** 3)
    n[list(counts)] = list(counts.values())
    n = n.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = n.sum(0)
    by_last = (pairs + 0.5) / (pairs.sum(1, keepdims=True) + 0.5 * SYMBOLS)
    return -np.log((n + 5 * by_last) / (n.sum(2, keepdims=True) + 5))


def _spellings(char: str, repeats: int) -> list[tuple[str, float]]:
    """What a run of one character may stand for, and at what cost."""
    if char.isalpha():
        if repeats == 1:
            return [(char, 0.0)]
        return [(char, REPEAT_COST), (char * 2, 0.0 if repeats == 2 else REPEAT_COST)]
    letters = [(x, LOOK_ALIKE_COST) for x in LOOK_ALIKES.get(char, "")]
    if repeats > 1:
        letters += [(x * 2, cost) for x, cost in letters]
    return letters if char.isdigit() and letters else [*letters, ("", DROPPED_COST)]


def restore(token: str, costs: np.ndarray) -> str:
    """The likeliest spelling behind a lower-case token, by Viterbi search over its lattice.

    A state is the last two symbols; each keeps its cheapest path only.
    """
    states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for run in re.finditer(r"(.)\1*", token, re.DOTALL):
        ahead: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for letters, price in _spellings(run[1], len(run[0])):
            symbols = [_symbol(x) for x in letters]
            for (a, b), (cost, path) in states.items():
                cost += price
                for s in symbols:
                    cost += costs[a, b, s]
                    a, b = b, s
                if (a, b) not in ahead or cost < ahead[a, b][0]:
                    ahead[a, b] = (cost, (path, letters) if letters else path)
        states = ahead
    _, path = min(((cost + costs[a, b, 0], path) for (a, b), (cost, path) in states.items()), key=lambda x: x[0])
    parts = []
    while path:
        path, letters = path
        parts.append(letters)
    return "".join(reversed(parts))


def restored_word(token: str, costs: np.ndarray) -> str:
    """The word that a token stands for; empty if it holds no letter."""
    token = token.lower()
    if not token.isalpha():
        token = EDGE.sub("", token)
        if not any(map(str.isalpha, token)):
            return ""
        if not token.isalpha():
            return restore(token, costs)
    return restore(token, costs) if TRIPLE.search(token) else token


def tokens(text: str | None) -> Counter[str]:
    """How often each token occurs in a whole text; letters that stand apart also count joined."""
    found = Counter((text or "").split())
    if text:
        found.update("".join(filter(str.isalnum, run)) for run in SPACED.findall(text))
    return found


def grams(word: str) -> Iterator[str]:
    padded = f" {word} "
    for n in GRAMS:
        for i in range(len(padded) - n + 1):
            yield padded[i:i + n]


class _Evidence(dict):
    """Evidence of toxicity in each token, worked out once while it is remembered."""

    def __init__(self, costs: np.ndarray, weights: dict[str, float]):
        super().__init__()
        self.costs, self.telling = costs, ahocorasick.Automaton()
        for gram, weight in weights.items():
            self.telling.add_word(gram, weight)
        self.telling.make_automaton()

    def learn(self, found: set[str]) -> None:
        """Look at the tokens that aren't known yet, all of them in one pass of the automaton."""
        if len(self) > CACHED_TOKENS:
            self.clear()
        new = list(found.difference(self))
        words = [plain or restored_word(other, self.costs)
                 for _, plain, other in PLAIN_OR_OTHER.findall("\n".join(new).lower())]
        evidence = np.zeros(len(new))
        if self.telling:
            starts = np.cumsum([0] + [len(word) + 1 for word in words])
            hits = list(self.telling.iter(f" {' '.join(words)} "))
            if hits:
                ends, weights = np.array(hits).T
                np.add.at(evidence, np.searchsorted(starts, ends - 1, side="right") - 1, weights)
        self.update(zip(new, evidence.tolist()))

    def of(self, texts: list[str | None], at_once: int = 500) -> Iterator[float]:
        """Of each text: the mean over its tokens on a log scale, with a few harmless tokens added."""
        for start in range(0, len(texts), at_once):
            block = [tokens(text) for text in texts[start:start + at_once]]
            self.learn(set().union(*block))
            for found in block:
                total = sum(map(mul, map(self.__getitem__, found), found.values()))
                yield math.log1p(100 * total / (found.total() + HARMLESS_TOKENS))


def _evidence_udf(costs: np.ndarray, weights: dict[str, float]) -> Callable[[Column | str], Column]:
    """A UDF that gives the evidence of toxicity in each whole text."""
    @F.arrow_udf("double")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Evidence(costs, weights)
        for batch in batches:
            yield pa.array(list(known.of(batch.to_pylist())), pa.float64())

    return evidence


def _gram_weights(sample: DataFrame, costs: np.ndarray) -> dict[str, float]:
    """Cautious log-odds of the letter sequences that toxic documents of the sample use more than others.

    A document adds the share of its tokens that hold the sequence, in per
    cent and at most 1, so that neither long nor repetitive ones dominate.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, defaultdict] = {0: defaultdict(float), 1: defaultdict(float)}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = tokens(text)
                shares: defaultdict[str, float] = defaultdict(float)
                for token, n in counts.items():
                    for g in set(grams(restored_word(token, costs))):
                        shares[g] += 100 * n / counts.total()
                for g, share in shares.items():
                    found[toxic][g] += min(share, 1.0)
        for toxic, sums in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.string()), pa.array([toxic] * len(sums), pa.int32()),
                 pa.array(list(sums.values()), pa.float64())], names=["gram", "toxic", "use"])

    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = (F.coalesce(F.sum(F.when(F.col("toxic") == k, F.col("use"))), F.lit(0)) + 0.5 for k in (1, 0))
    odds = (F.log(toxic / (sizes.get(1, 0) + 1)) - F.log(clean / (sizes.get(0, 0) + 1))
            - CAUTION * F.sqrt(1 / toxic + 1 / clean))
    rows = (sample.select("text", "toxic").mapInArrow(count, "gram string, toxic int, use double")
            .groupBy("gram").agg(odds.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT))
    return {r.gram: r.weight for r in rows.collect()}


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly penalised one-variable logistic regression, by damped Newton steps."""
    design, b, penalty = np.column_stack([np.ones(len(x)), x]), np.zeros(2), np.diag([1e-3, 1e-2])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ b, -30, 30)))
        slope = design.T @ (weight * (y - p)) - penalty @ b
        curve = (design * (weight * p * (1 - p) + 1e-9)[:, None]).T @ design + penalty
        step = np.linalg.solve(curve, slope)
        b += step * min(1.0, 2 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return float(b[0]), float(b[1])


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from all texts of ``docs`` and from ``labels`` (``doc_id``, ``toxic``) outside the held-out quarter.

    Trigrams are counted over every document.  The classifier sees at most
    ``per_class`` labelled documents of each class: three quarters of them
    weigh letter sequences, the rest calibrate the score (all of them do if the
    rest lacks toxic or clean ones).  A document with several labels
    counts as toxic if one says so; null labels don't count.  With no labelled
    document, every score is 0.5.
    """
    costs = trigram_costs({r.cell: r.n for r in trigram_counts(docs).collect()})
    marked = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~corpus.held_out())
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    chosen = corpus.sample_per_class(marked, "toxic", per_class)
    part = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)).alias("part")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", "toxic", "class_weight", part)
    weights = _gram_weights(sample.where("part > 0"), costs)
    for part_of_sample in (sample.where("part = 0"), sample):
        rest = part_of_sample.select(_evidence_udf(costs, weights)("text"), "toxic", "class_weight").collect()
        x, y, weight = np.array([tuple(r) for r in rest], dtype=float).reshape(-1, 3).T
        both_classes = len(set(y)) == 2
        if both_classes:
            break
    intercept, slope = _logistic(x, y, weight)
    return ToxicityModel(costs, weights, intercept, slope, both_classes and bool(weights) and slope > 0)


def score(text: Column | str, model: ToxicityModel) -> Column:
    """Toxicity of each whole text, 0 to 1."""
    evidence = _evidence_udf(model.costs, model.weights)(text)
    return 1 / (1 + F.exp(-(F.lit(model.intercept) + F.lit(model.slope) * evidence)))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = corpus.documents(spark, tables_dir)
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", corpus.held_out().alias("held_out"), score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose toxicity score stays below the threshold, with all their columns.

    All documents stay if the labels don't show what toxic ones are like, as without any label.
    """
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(score("text", model) < THRESHOLD) if model.learned else docs
