from __future__ import annotations

import os
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, SCHEMA, documents
from windward.llm import jobs, language, toxicity


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")
    part = F.pmod(F.xxhash64("text"), F.lit(4))  # copies of a text fall on the same side
    return docs.join(labels, "doc_id", "left").withColumn("held_out", part == 0).cache()


def test_language_of_held_out_documents(labelled):
    model = language.fit(labelled.where("not held_out"))
    held = labelled.where("held_out").withColumn("language", F.lit("clash"))
    found = language.identify(held, model, F.col("text"), F.lit(None).cast("string"), F.col("source"))
    right, kept, rows = found.select(F.avg((F.col("lang") == F.col("language")).cast("int")), F.avg(F.col("identified").cast("int")), F.count("*")).first()
    assert right > 0.98 and kept > 0.995 and rows == held.count()


def test_texts_in_no_known_language_are_not_identified(spark, labelled):
    # Sentences and random letters made up for the test.
    strange = [
        "Сегодня утром мы пошли на рынок, чтобы купить свежие овощи и хлеб",
        "Dzisiaj rano poszliśmy na targ, żeby kupić świeże warzywa i chleb dla całej rodziny",
        "今朝、私たちは新鮮な野菜とパンを買うために市場に行きました",
        "Tänä aamuna menimme torille ostamaan tuoreita vihanneksia ja leipää koko perheelle",
    ]
    draw = random.Random(5)
    strange += [" ".join("".join(draw.choices(string.ascii_lowercase, k=draw.randrange(3, 9))) for _ in range(20)) for _ in range(20)]
    known = {
        "de": "Heute Morgen sind wir auf den Markt gegangen, um frisches Gemüse und Brot zu kaufen",
        "en": "This morning we walked to the market because my sister wanted fresh vegetables and some bread",
        "es": "Esta mañana fuimos al mercado para comprar verduras frescas y pan para toda la familia",
        "fr": "Ce matin nous sommes allés au marché pour acheter des légumes frais et du pain",
    }
    docs = documents(spark, [*strange, *known.values()])
    model = language.fit(labelled)
    for declared in (F.lit(None).cast("string"), F.lit("en")):
        found = language.identify(docs, model, F.col("text"), declared, F.col("source")).orderBy("doc_id").collect()
        assert not any(r.identified or r.language for r in found[: len(strange)])
        assert [r.language for r in found[len(strange) :] if r.identified] == list(known)


def test_declared_language_and_host_decide_where_the_text_says_little(spark):
    model = language.Trigrams([("de", "der hund und die katze " * 20), ("en", "the dog and the cat " * 20)])
    rows = [(1, "ok", "de-AT", "a.example.at"), (2, "ok", "en", "a.example.at"), (3, "ok", None, "b.example.at")]
    rows += [(i, "der hund und die katze", None, "b.example.at") for i in range(10, 60)]
    rows += [(i, "the dog and the cat", "xx", "c.example.com") for i in range(60, 110)]
    rows += [(4, "ok", None, "c.example.com"), (5, "ok", None, "new.example.com"), (6, "the dog and the cat", "de", "b.example.at")]
    docs = spark.createDataFrame(rows, "id long, text string, tag string, site string")
    found = language.identify(docs, model, F.col("text"), F.col("tag"), F.col("site")).collect()
    languages = {r.id: r.language for r in found}
    assert [languages[i] for i in (1, 3, 4, 5, 6)] == ["de", "de", "en", "en", "en"]


def test_odd_texts_have_a_defined_language(spark):
    model = language.Trigrams([("de", "der hund"), ("en", "the dog")])
    docs = documents(spark, ODD_TEXTS)
    found = {r.doc_id: r for r in language.identify(docs, model, F.col("text"), F.col("lang"), F.col("source")).collect()}
    assert len(found) == len(ODD_TEXTS)
    assert all(found[i].language is None and not found[i].identified for i in (0, 1, 2, 11))
    none = documents(spark, [])
    assert language.identify(none, model, F.col("text"), F.col("lang"), F.col("source")).count() == 0
    assert language.identify(docs, language.fit(none), F.col("text"), F.col("lang"), F.col("source")).where("identified").count() == 0
    nulls = spark.createDataFrame([(None, "the dog", None, None, None)], SCHEMA)
    assert language.identify(nulls, model, F.col("text"), F.col("lang"), F.col("source")).first().language == "en"


def test_page_markup(spark):
    html = """<!DOCTYPE html><HTML class="x" lang='fr-CA'><style>p{}</style><p>Un <b>mot</b>&amp;<!-- no --> <script>let a="</p>"</script></p>"""
    row = spark.createDataFrame([(html,), (None,)], "html string").select(language.page_text(F.col("html")), language.page_language(F.col("html"))).collect()
    assert row[0][0].split() == ["Un", "mot"] and row[0][1] == "fr-CA" and tuple(row[1]) == (None, None)


def test_toxicity_of_held_out_documents(labelled):
    known = labelled.where("toxic is not null")
    model = toxicity.fit(known.where("not held_out").drop("toxic"), known.where("not held_out"))
    scored = known.where("held_out").select("toxic", toxicity.severity(F.col("text"), model).alias("s"))
    rows = np.array([(r.toxic, r.s.toxic_chance, r.s.severity) for r in scored.collect()])
    toxic = rows[:, 0] == 1
    assert (rows[toxic, 1] >= jobs.TOXIC_FROM).mean() > 0.85
    assert (rows[~toxic, 1] >= jobs.TOXIC_FROM).mean() < 0.03
    assert (np.diff(model.cuts) > 0).all() and rows[toxic, 2].mean() > 1


def test_severity_follows_the_grades():
    # Made-up words that stand for ever stronger ones.
    texts = [f"plain words here {i}" + " zork" * g * 2 for i in range(100) for g in range(4)]
    model = toxicity.Severity(texts, [g for _ in range(100) for g in range(4)])
    expected = [model.chances("plain words here" + " zork" * 2 * g).sum() for g in range(4)]
    assert expected == sorted(expected) and expected[0] < 0.6 and expected[3] > 2


def test_long_texts_are_scored_as_fitted():
    # Made-up words: "calm" stands for harmless ones, "zork" for toxic ones.
    texts = [f"calm words here {i}" for i in range(100)] + [f"words here {i} zork zork" for i in range(100)]
    model = toxicity.Severity(texts, [0] * 100 + [2] * 100)
    calm, zork = ["calm"] * 10_000, ["zork"] * 5
    mixed = calm + zork + calm
    # Repeated words weigh by the logarithm of their number.
    weights = [model.weight[list(toxicity._cells(w))].sum() for w in ("calm", "zork")]
    odds = np.log2([20_001, 6]) @ weights / len(mixed) ** 0.35 - model.cuts
    assert np.allclose(model.chances(" ".join(mixed)), 1 / (1 + np.exp(-odds)), atol=1e-4)
    assert model.chances(" ".join(mixed))[0] > 0.1
    assert model.chances(" ".join(calm + zork * 20))[0] > model.chances(" ".join(calm + zork + ["here"] * 95))[0]


def test_odd_texts_have_a_severity(spark):
    none = documents(spark, []).withColumn("toxic", F.lit(1))
    model = toxicity.fit(none, none)
    docs = documents(spark, ODD_TEXTS)
    assert docs.select(toxicity.severity(F.col("text"), model).alias("s")).where("s.severity between 0 and 3").count() == len(ODD_TEXTS)
    assert none.select(toxicity.severity(F.col("text"), model)).count() == 0
