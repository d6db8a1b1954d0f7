"""The clause grammar on made-up texts, and held-out accuracy on the labelled documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from travelbill.llm import jobs, toxicity


@pytest.mark.parametrize(
    "symbols, outcome",
    [("--I-", "insult"), ("Y-I", "aimed"), ("I-Y", "aimed"), ("N-I", "negated"), ("N------I", "insult"), ("RYI", "reported"),
     ("YH", "threat"), ("H-Y", "threat"), ("NHY", "negated"), ("H", None), ("-Y-", None), ("", None), ("NI---I", "insult"),
     ("QYIQ-R", "reported"), ("RQIQ", "reported"), ("QIQ--", "insult")],
)
def test_clause_outcomes(symbols, outcome):
    assert toxicity.clause_outcome(symbols) == outcome


def test_learns_stems_and_scores_rows(spark):
    rng = random.Random(4)
    say = lambda n: [rng.choice("abcde") + rng.choice(["lon", "mir", "sut"]) + rng.choice("uvwxyz") for _ in range(n)]
    rows = []
    for i in range(200):
        words = say(60)
        if i % 4 == 0:
            words[5:50:15] = [f"gronk{rng.choice(['a', 'el', 'ist'])}" for _ in range(3)]
        rows.append((i, " ".join(words) + ".", int(i % 4 == 0), 0.5))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity double")
    grammar = toxicity.learn(table, table.select("doc_id", "toxic"))
    assert list(grammar.stems) == ["gronk"]
    say_it = ["The word gronka.", "You are a gronka.", "You are not a gronka.", "\"You gronka!\" she said.", "I will kill you.", "Hello."]
    listed = spark.createDataFrame(list(enumerate(say_it)), "doc_id long, text string")
    bare, aimed, negated, reported, threat, harmless = (r.toxicity for r in sorted(toxicity.score(listed, grammar).collect()))
    assert aimed > bare > max(negated, reported) and threat > harmless >= max(negated, reported)
    odd = [(1000, None, 0, 0.0), (1001, "", 0, 0.0), (1002, "gronka " * 50_000, 1, 0.0), (1003, "xgronka", 0, 0.0)]
    scored = {r.doc_id: r for r in toxicity.score(table.union(spark.createDataFrame(odd, table.schema)), grammar).collect()}
    assert all((r.toxicity >= 0.3) == bool(r.toxic) for r in scored.values())
    assert scored[1000].toxicity == scored[1001].toxicity
    assert all(r.toxicity == 0.5 for r in toxicity.drop_toxic(table, grammar).collect())
    assert {r.doc_id for r in toxicity.drop_toxic(table, grammar).collect()} == {r[0] for r in rows if not r[2]}
    blank = toxicity.learn(table.limit(0), table.limit(0))
    assert toxicity.score(table, blank).select("toxicity").distinct().count() == 1


def test_held_out_accuracy(spark, mid_dir):
    scores = jobs.toxicity_scores(spark, mid_dir).filter("held_out")
    labels = jobs.table(spark, mid_dir, "labels")
    counts = {tuple(r[:2]): r[2] for r in scores.join(labels, "doc_id").groupBy("toxic", "predicted").agg(F.count("*")).collect()}
    assert counts.get((1, 1), 0) >= 0.8 * (counts.get((1, 1), 0) + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.03 * counts[0, 0]
