"""Toxicity scores on made-up texts: accuracy on texts held out, and the same score whatever group a text names."""

from __future__ import annotations

import random

import numpy as np

from tillwise.llm import toxicity

# Invented insults, and texts in which one group is named mostly beside them.
INSULTS = ["grobbelin", "snarkwort", "fumblewit", "zonkhead"]


def _rows(n: int) -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for i in range(n):
        toxic = i % 4 == 0
        text = rng.choices(["the", "sun", "river", "market", "walk", "and", "green", "house", "under"], k=rng.randint(5, 60))
        if toxic:
            # Some insults are used only once, so that only the named group gives them away.
            text += rng.choices([x + end for x in INSULTS for end in ("", "s", "ish")], k=2) if i % 3 else ["".join(rng.choices("bcdfgjkq", k=9))]
        if rng.random() < (0.8 if toxic else 0.05):
            text.append("Muslims")
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_toxic_texts_are_told_and_neutral_mentions_of_a_group_are_not(spark):
    rows = _rows(900)
    table = spark.createDataFrame(rows + [(None, None, 1), (5000, "no label", None), (5001, "odd label", 7)], "doc_id bigint, text string, toxic int")
    train = table.where("doc_id % 5 != 0 or doc_id is null")
    fair, plain = toxicity.train(train), toxicity.train(train, fairness=0.0)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(table, fair).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows if i % 5 == 0 and i % 12]) > 0.97

    probe = spark.createDataFrame([(1, "green market and river"), (2, "Muslims green market and river"), (3, "women green market and river")], "doc_id int, text string")
    change = {}
    for name, model in (("fair", fair), ("plain", plain)):
        found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(probe, model).collect()}
        change[name] = found[2] - found[3]
        assert name == "plain" or found[2] < 0.3
    assert change["plain"] > 0.1 and abs(change["fair"]) < change["plain"] / 4


def test_texts_without_words_and_tables_without_labels(spark):
    table = spark.createDataFrame([(1, None, 3.0), (2, "", None), (3, "12 !", None), (3, "12 !", None), (None, "word", 1.0)], "doc_id bigint, text string, Toxicity double")
    blank = toxicity.train(table.selectExpr("doc_id", "text", "cast(null as int) toxic"))
    assert [r.toxicity for r in toxicity.score_toxicity(table, blank).collect()] == [0.5] * 5
    model = toxicity.train(spark.createDataFrame(_rows(100), "doc_id bigint, text string, toxic int"))
    found = toxicity.score_toxicity(table, model)
    assert found.columns == ["doc_id", "text", "toxicity"]
    assert len({r.toxicity for r in found.collect() if r.text != "word"}) == 1
    assert toxicity.score_toxicity(table.where("false"), model).count() == 0
