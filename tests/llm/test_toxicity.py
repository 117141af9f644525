import random

import numpy as np
from pyspark.sql import functions as F

from shopstar.llm import toxicity

# Made-up insults and made-up texts for the test.
INSULTS = ("grubbler", "snorkface", "blitherwit")
SYLLABLES = ("ka", "lo", "mi", "ten", "ra", "su", "vel", "or", "an", "pi")


def some_text(rng, words, insult=None):
    text = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    if insult:
        text[rng.randrange(words)] = insult
    return " ".join(text)


def labelled(spark, n=600, seed=1):
    rng = random.Random(seed)
    rows = [(i, some_text(rng, rng.randint(5, 200), rng.choice(INSULTS) if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_texts_and_misspelt_insults(spark):
    rows = labelled(spark)
    model = toxicity.fit(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), F.col("doc_id") % 3 != 0)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(rows, model).collect()}
    held = [i for i in scores if i % 3 == 0]
    assert np.mean([(scores[i] >= 0.3) == (i % 4 == 0) for i in held]) > 0.97
    rng = random.Random(5)
    for misspelt in ("grubblerr", "grubler", "snorkfaces", "blitherwiit"):
        assert toxicity.score_texts([some_text(rng, 300, misspelt)], model)[0] > 0.3, misspelt


def test_odd_rows(spark):
    rows = labelled(spark, 80)
    odd = spark.createDataFrame([(None, "a b", 1), (5, None, 0), (6, "", None), (7, " \n", 5)], rows.schema)
    documents, labels = rows.unionByName(odd).select("doc_id", "text"), rows.unionByName(odd).select("doc_id", "toxic")
    model = toxicity.fit(documents, labels)
    scored = toxicity.score(odd.unionByName(odd).withColumn("score", F.lit("other")), model).collect()
    assert len(scored) == 8 and all(0 <= r["score"] <= 1 for r in scored)
    assert len({r["score"] for r in scored if r["doc_id"] is not None}) == 1  # all have no words
    assert toxicity.score(documents.limit(0), model).collect() == []
    # Nothing to learn from: no text is toxic.
    untaught = toxicity.fit(documents, labels.limit(0))
    assert max(toxicity.score_texts(["grubbler", None], untaught)) < 0.01
