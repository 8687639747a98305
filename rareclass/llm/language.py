"""Language identification by a sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams.  Weights are trained
by follow-the-regularised-leader steps with elastic-net penalties, which leave
most of them at zero, and a temperature makes the probabilities honest.

A text that is null or holds no letter is ``und`` with score 0.  Texts are read
whole.  Repeated rows get equal predictions; ties go to the alphabetically
first language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.llm import corpus

#: Labelled documents of each language that the classifier is fitted on.
SAMPLE_PER_LANGUAGE = 1500
#: Longest n-gram, and how many buckets n-grams are hashed into.
LONGEST, BUCKET_BITS = 3, 15
BUCKETS = 1 << BUCKET_BITS
#: Frequencies are per cent, so that weights stay near 1.
TF_SCALE = 100.0
#: Step size and elastic-net penalties of the training, and its passes over the sample.
ALPHA, BETA, L1, L2, PASSES = 0.3, 1.0, 0.05, 0.1, 3
#: Documents below this confidence aren't in a language the model knows.
LEAST_CONFIDENCE = 0.5
UNKNOWN = "und"

IS_LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])
MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], dtype=np.uint32)


@dataclass
class LanguageModel:
    """Languages, one column of weights for each (IDF and scale included), intercepts and temperature."""

    languages: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float


def gram_buckets(text: str | None) -> np.ndarray | None:
    """Buckets of all n-grams of a whole text; None if it has no letter.

    Letters count in lower case, and everything between words is one space.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4")
    letter = IS_LETTER[points]
    if not letter.any():
        return None
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    chars = np.concatenate([[32], np.where(letter, points, 32)[keep], [32]]).astype(np.uint32)
    found = []
    for n in range(1, LONGEST + 1):
        if len(chars) < n:
            break
        h = np.full(len(chars) - n + 1, n, dtype=np.uint32)
        for k in range(n):
            h = (h ^ chars[k:len(chars) - n + 1 + k]) * MIX[k]
            h ^= h >> np.uint32(15)
        found.append((h * MIX[3]) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each n-gram bucket occurs, over all rows; the last entry counts the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                buckets = gram_buckets(text)
                if buckets is not None:
                    seen = np.zeros(BUCKETS + 1, dtype=bool)
                    seen[buckets] = seen[BUCKETS] = True
                    df += seen
        found = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(df[found])], names=["bucket", "n"])

    total = np.zeros(BUCKETS + 1)
    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in counted.collect():
        total[bucket] = n
    return total


def _frequencies(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used] * (TF_SCALE / len(buckets))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int) -> np.ndarray:
    """Weights of each bucket and class; the last row holds intercepts.

    Per-coordinate follow-the-regularised-leader: ``z`` gathers gradients and
    ``n`` their squares, and a weight is zero until ``z`` exceeds the L1 penalty.
    """
    z, n = (np.zeros((BUCKETS + 1, n_classes)) for _ in range(2))
    l1 = np.full((BUCKETS + 1, 1), L1)
    l1[-1] = 0.0

    def weights(rows: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[rows]) * np.maximum(np.abs(z[rows]) - l1[rows], 0.0)
        return -shrunk / ((BETA + np.sqrt(n[rows])) / ALPHA + L2)

    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(examples)):
            used, x, label = examples[i]
            rows, values = np.append(used, BUCKETS), np.append(x, 1.0)
            w = weights(rows)
            error = _softmax(values @ w)
            error[label] -= 1.0
            gradient = np.outer(values, error)
            squares = n[rows] + gradient ** 2
            z[rows] += gradient - (np.sqrt(squares) - np.sqrt(n[rows])) / ALPHA * w
            n[rows] = squares
    return weights(slice(None))


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the logits explain held-back labels best."""
    if not len(labels):
        return 1.0
    grid = np.exp(np.linspace(np.log(0.05), np.log(20), 121))
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of documents outside the held-out quarter.

    Document frequencies cover all of those documents.  The classifier is
    fitted in one task on at most ``per_language`` of each language; a quarter
    of them sets the temperature instead.  Without any labelled text, every
    prediction is ``und``.
    """
    learning = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL").where(~corpus.held_out())
    df = document_frequencies(learning)
    idf = np.log((df[BUCKETS] + 1) / (df[:BUCKETS] + 1)) + 1
    chosen = corpus.sample_per_class(learning.select("doc_id", "lang").distinct(), "lang", per_language)

    def train_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for doc_id, text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                buckets = gram_buckets(text)
                if buckets is not None:
                    used, x = _frequencies(buckets)
                    rows.append((doc_id or 0, lang, used.astype(np.int32), (x * idf[used]).astype(np.float32)))
        if not rows:
            return
        rows.sort(key=lambda r: (r[0], r[1]))
        languages = sorted({r[1] for r in rows})
        number = {x: i for i, x in enumerate(languages)}
        held_back = [i % 4 == 3 for i in range(len(rows))]
        w = train([(r[2], r[3], number[r[1]]) for r, back in zip(rows, held_back) if not back], len(languages))
        checks = [r for r, back in zip(rows, held_back) if back]
        logits = np.array([r[3] @ w[r[2]] + w[-1] for r in checks]).reshape(-1, len(languages))
        t = _temperature(logits, np.array([number[r[1]] for r in checks], dtype=int))
        yield pa.RecordBatch.from_arrays(
            [pa.array([languages], pa.list_(pa.string())), pa.array([w.astype("<f4").tobytes()], pa.binary()),
             pa.array([t])], names=["languages", "weights", "temperature"])

    sample = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"])
    row = sample.select("doc_id", "text", "lang").repartition(1).mapInArrow(
        train_once, "languages array<string>, weights binary, temperature double").first()
    if row is None:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    w = np.frombuffer(row.weights, dtype="<f4").reshape(BUCKETS + 1, -1)
    return LanguageModel(row.languages, w[:-1] * idf[:, None].astype("f4"), w[-1], row.temperature)


def predict(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text."""
    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], []
            for text in batch:
                buckets = gram_buckets(text.as_py()) if model.languages else None
                if buckets is None:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                used, x = _frequencies(buckets)
                p = _softmax((x @ model.weights[used] + model.intercepts) / model.temperature)
                best = int(p.argmax())
                names.append(model.languages[best])
                scores.append(float(p[best]))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    return identify(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language and confidence of every document."""
    docs = corpus.documents(spark, tables_dir)
    model = fit(docs)
    return docs.select("doc_id", corpus.held_out().alias("held_out"), predict("text", model).alias("found")).select(
        "doc_id", "held_out", "found.*")


def drop_unidentified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in a language that the model recognises with enough confidence, with all their columns.

    All documents stay if none that the model may learn from names its language.
    """
    model = fit(docs)
    return docs.where(predict("text", model)["score"] >= LEAST_CONFIDENCE) if model.languages else docs
