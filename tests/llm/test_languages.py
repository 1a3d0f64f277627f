import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from aurum.llm.languages import BUCKETS, codewords, document_languages, fit, held_out, identify_languages, letter_grams

WORDS = {"aa": "tala mora lani sova", "bb": "krst vlk prst zmrz", "cc": "queue eau oiseau aieul", "dd": "дом лес вода снег",
         "ee": "thing which this with", "ff": "schnur strasse licht nacht", "gg": "ahora nino que calle"}  # invented languages


def made_up(rng, lang, n=30):
    return " ".join(rng.choices(WORDS[lang].split(), k=n))


def test_codewords_differ():
    assert codewords(1).shape == (1, 0) and codewords(0).shape == (0, 0)
    for n in (2, 3, 4, 5, 6, 40):
        code = codewords(n)
        assert set(np.unique(code)) == {-1, 1} and all(len(set(column)) == 2 for column in code.T)
        differ = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
        assert min(differ) >= code.shape[1] / 4


def test_grams_stay_within_their_text():
    texts = pa.array(["Ab", None, "12", "ab ab", "ÉÉ"])
    grams = letter_grams(texts)
    alone = [letter_grams(texts.slice(i, 1)).buckets for i in range(5)]
    assert [grams.buckets[a:b].tolist() for a, b in zip(grams.starts[:-1], grams.starts[1:], strict=True)] == [a.tolist() for a in alone]
    assert grams.has_letter.tolist() == [True, False, False, True, True] and grams.buckets.max() == BUCKETS


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, lang), lang, 1) for i, lang in enumerate(rng.choices(list(WORDS), weights=[50, 1, 5, 5, 5, 5, 5], k=2000))]
    odd = [(5000, None, "aa", 1), (5001, "", None, 1), (5002, "12 %", "bb", 1), (5003, "tala mora lani", None, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, id int")
    model = fit(docs.where(~held_out()))
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert len(got) == 2004 and all(got[i].lang_pred == lang for i, _, lang, _ in rows)
    assert [got[i].lang_pred for i in range(5000, 5004)] == ["und", "und", "und", "aa"] and got[5000].score == 0
    mixed = spark.createDataFrame([(1, f"{made_up(rng, 'dd', 60)} {made_up(rng, 'bb', 60)}")], "doc_id long, text string")
    assert identify_languages(mixed, model).first().lang_pred in ("bb", "dd")
    for few, name in ((docs.limit(0), "und"), (docs.where("lang = 'cc'"), "cc")):
        assert identify_languages(docs.where("doc_id = 0"), fit(few)).first().lang_pred == name


def test_supplied_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    known = document_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right = known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97
