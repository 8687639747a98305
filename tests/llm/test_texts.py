"""Toxicity, language, encoding and digests, against references and on odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rareclass.llm import bpe, corpus, digests, language, toxicity

SCHEMA = "doc_id long, text string, lang string, score string"
ODD = [(None, None), (1, None), (2, ""), (3, " \n\t"), (4, "12 34!"), (5, "a"), (5, "a"), (6, "word " * 60_000),
       (7, "x" * 50_000)]


def frame(spark, rows):
    """Documents with an extra column that clashes with a result's name."""
    return spark.createDataFrame([(i, t, "en", "extra") for i, t in rows], SCHEMA)


def save(df, folder):
    df.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


# Words made up for the test, in two "languages" and with made-up insults.
WORDS = {"aa": ["bado", "kimo", "rudal", "tofin", "seba", "lomi"], "bb": ["xerth", "wyrst", "quong", "zharp", "vlyx", "ghent"]}
INSULTS = ["stinker", "blockhead"]


def made_up(n, seed=1):
    draw = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        lang = draw.choice(sorted(WORDS))
        words = draw.choices(WORDS[lang], k=draw.randint(8, 60))
        toxic = int(draw.random() < 0.3)
        if toxic:
            for _ in range(1 + len(words) // 20):
                words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        rows.append((i, " ".join(words), lang, "extra"))
        labels.append((i, toxic))
    return rows, labels


def test_toxicity_on_held_out_and_obfuscated_texts(spark):
    rows, labels = made_up(600)
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, marks)
    scored = docs.where(corpus.held_out()).select("doc_id", toxicity.score("text", model).alias("p")).collect()
    wrong = sum((r.p >= toxicity.THRESHOLD) != bool(labels[r.doc_id][1]) for r in scored)
    assert len(scored) > 100 and wrong <= len(scored) * 0.02
    hidden = ["bado kimo bl0ckh3ad rudal", "you s t i n k e r", "st1nkeeeer tofin", "b.l.o.c.k.h.e.a.d"]
    fine = ["bado kimo rudal tofin", "", None, "b a d o kimo"]
    odd = frame(spark, [*enumerate(hidden + fine), *ODD])
    got = [r[0] for r in odd.select(toxicity.score("text", model)).collect()]
    assert min(got[:4]) >= toxicity.THRESHOLD > max(got[4:])


def test_toxicity_without_labels(spark):
    docs = frame(spark, ODD)
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {round(r[0], 6) for r in docs.select(toxicity.score("text", model)).collect()} == {0.5}
    assert docs.limit(0).select(toxicity.score("text", model)).count() == 0


def test_filters_that_learned_nothing_keep_all_documents(spark, tmp_path):
    rows, labels = made_up(80)
    docs = spark.createDataFrame([(i, t, None, s) for i, t, _, s in rows], SCHEMA)
    assert language.drop_unidentified(spark, docs, str(tmp_path)).count() == len(rows)
    for name, marks in (("none", []), ("null", [(i, None) for i, _ in labels]), ("toxic", [(i, 1) for i, _ in labels])):
        spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert toxicity.drop_toxic(spark, docs, f"{tmp_path}/{name}").count() == len(rows), name


def test_language_on_held_out_and_odd_texts(spark):
    docs = spark.createDataFrame(made_up(600)[0], SCHEMA)
    model = language.fit(docs)
    found = docs.where(corpus.held_out()).select("lang", language.predict("text", model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found]) >= 0.98
    odd = frame(spark, ODD).select("doc_id", language.predict("text", model).alias("p")).collect()
    assert {r.doc_id: r.p.lang_pred for r in odd if r.doc_id in (None, 1, 2, 3, 4)} == dict.fromkeys((None, 1, 2, 3, 4), "und")
    assert all(0 <= r.p.score <= 1 for r in odd)
    nothing = language.fit(docs.limit(0))
    assert docs.limit(1).select(language.predict("text", nothing).alias("p")).first().p.lang_pred == "und"


def test_letters_of_every_script_count():
    for text in ("\U0001E900\U0001E901", "\U00010330\U00010331", "\U0001D400"):   # Adlam, Gothic, mathematical
        assert language.gram_buckets(text) is not None
    assert language.gram_buckets("\U0001F600 \U0010FFFF 12") is None


def test_encoding_equals_the_tokenizers_library(spark):
    path = bpe.vocabulary_path()
    library, draw = Tokenizer.from_file(path), random.Random(3)
    alphabet = "abcABC'streé İΣσςß́  \x1c\x1f\x85\t\n中文12٣.,!<>😀ﬁ½Ǆ_-"
    texts = [t for _, t in ODD] + ["It's <|endoftext|>here's<|startoftext|>", "ab" * 3000, "ΑΣ ΑΣΑ"] + [
        "".join(draw.choices(alphabet, k=draw.randint(1, 60))) for _ in range(500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(
        "doc_id", bpe.encode("text", path).alias("ids"), bpe.round_trip_digests("text", path).alias("d")).withColumn(
        "back", bpe.decode("ids", path)).collect()
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        back = library.decode(want, skip_special_tokens=False)
        assert r.ids == want and r.back == back
        assert tuple(r.d) == (len(want), hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest(),
                              hashlib.sha256(back.encode()).hexdigest())


def test_digests_equal_a_count_byte_by_byte():
    draw = random.Random(21)
    texts = [b"", b"a", b"abcd", "né à 5 h".encode(), bytes(draw.choice(b"etaoin shr") for _ in range(3000))]
    for text in texts:
        counts, window = [0] * 1024, [0] * 5
        for byte in text:
            window = window[1:] + [byte]
            for k, places in enumerate(digests.TRIPLETS):
                h = (sum(window[p] << 8 * i for i, p in enumerate(places)) + (k << 24)) * 0x9E3779B1 % 2 ** 32
                counts[(h ^ h >> 15) * 0x85EBCA6B % 2 ** 32 >> 22] += 1
        ordered = sorted(counts)
        codes = [sum(n > ordered[q * 256] for q in (1, 2, 3)) for n in counts]
        got = digests.digest(text)
        assert [byte >> shift & 3 for byte in got[1:] for shift in (0, 2, 4, 6)] == codes
        assert got[0] == round(8 * math.log2(len(text) + 1)) and digests.likeness(got, got) == 1
    whole = texts[-1]
    near, far = whole[:-100] + whole[:100], bytes(draw.choice(b"qwxyz,.;jk") for _ in range(3000))
    assert digests.likeness(*map(digests.digest, (whole, near))) > 0.8 > 0.6 > digests.likeness(*map(digests.digest, (whole, far)))


def test_digests_follow_documents_in_order(spark, tmp_path):
    rows, _ = made_up(120)
    texts = {r[0]: r[1] for r in rows} | {200: None, 201: "", 202: "word " * 30_000, 203: rows[0][1]}
    tables = save(frame(spark, texts.items()).repartition(7), tmp_path / "t")
    got = {r.doc_id: r for r in digests.document_digests(spark, tables).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(got, reverse=True) == order
    for i, doc_id in enumerate(order):
        text, after = texts[doc_id] or "", texts[order[(i + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        r = got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    assert got[203].fingerprint == got[0].fingerprint
    assert np.mean([r.near_edited > r.near_next for r in got.values() if r.n_chars > 50]) > 0.9
    one = digests.document_digests(spark, save(frame(spark, [(1, "only one")]), tmp_path / "one")).collect()
    assert len(one) == 1 and one[0].near_next == 1.0
    assert digests.document_digests(spark, save(frame(spark, []), tmp_path / "none")).count() == 0


def test_text_queries_on_odd_tables(spark, odd_dir):
    n = corpus.documents(spark, odd_dir).count()
    for query in (toxicity.toxicity_scores, language.document_languages, bpe.document_tokens, digests.document_digests):
        assert query(spark, odd_dir).count() == n


def test_class_samples_are_those_with_the_smallest_hashes(spark):
    rows = spark.range(60000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 20 == 0, "rare").when(
        F.col("id") == 7, "single").otherwise("common").alias("lang"))
    got = corpus.sample_per_class(rows, "lang", 100).collect()
    hashes = rows.withColumn("h", F.xxhash64("doc_id")).collect()
    for lang, size in (("rare", 3000), ("common", 56999), ("single", 1)):
        want = sorted((r.h, r.doc_id) for r in hashes if r.lang == lang)[:100]
        assert {r.doc_id for r in got if r.lang == lang} == {i for _, i in want}
        assert {r.class_weight for r in got if r.lang == lang} == {size / min(size, 100)}
    assert corpus.sample_per_class(rows.where("false"), "lang", 100).count() == 0
