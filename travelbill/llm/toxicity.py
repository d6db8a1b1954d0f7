"""Toxicity by a weighted finite-state grammar over clauses.

A first transducer reads characters and turns words into symbols: insults (word
stems learnt from labelled documents), threats, targets, negations and reporting
words. A second one reads the symbols of a clause and ends in one of a few
states: a plain insult, one aimed at someone, a negated or a reported one, a
threat. The weights of these outcomes make up the document's score. An insult that
is only quoted or denied adds nothing, one aimed at someone more than the bare word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelbill.llm.common import free_worker_memory, keeping_columns

THRESHOLD = 0.3
# Most labelled documents learnt from, for each label.
ROWS_PER_LABEL = 1500
STEM_LETTERS = range(3, 13)
# A stem needs this log-likelihood ratio, and this share of its documents toxic
# (both labels weighted alike).
LEAST_EVIDENCE, LEAST_SHARE = 16.0, 0.8

# Closed word classes in English, German, French and Spanish.
THREATS = ("kill", "hurt", "destroy", "beat", "töten", "umbringen", "schlagen", "tuer", "frapper", "matar", "golpear")
TARGETS = ("you", "your", "he", "she", "they", "this", "du", "dein", "ihr", "er", "sie", "tu", "toi", "vous", "il", "elle", "tú", "usted", "él", "ella")
NEGATIONS = ("not", "no", "never", "isn't", "nicht", "kein", "keine", "nie", "pas", "jamais", "nunca", "jamás")
REPORTS = ("said", "says", "wrote", "called", "quoted", "sagte", "schrieb", "nannte", "dit", "écrit", "dijo", "llamó")
SYMBOLS = {word: symbol for symbol, words in (("H", THREATS), ("Y", TARGETS), ("N", NEGATIONS), ("R", REPORTS)) for word in words}

QUOTES = frozenset("\"“”„«»‘’'")
QUOTED_ENDS = tuple(mark + quote for mark in ".!?" for quote in "\"”“»’'")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[\"“”„«»‘’']")
_CLAUSE_END = re.compile(r"[.!?;:\n]")

# What a clause can come to besides a plain insult, with the weight it has until
# labelled documents say otherwise.
OUTCOMES = {"aimed": 0.5, "negated": 0.0, "reported": 0.0, "threat": 6.0}
# The constant, the strongest insult that stands, and the number of such clauses.
PRIOR = np.array([0.0, 1.0, 0.5, *OUTCOMES.values()])


def clause_outcome(symbols: str) -> str | None:
    """The state in which the clause automaton ends; symbols are I, H, Y, N, R and "-".

    A report covers what follows it, and what stands before it in quotation marks
    (Q); a negation covers the next four words.
    """
    reported, negated, target, best = "R" in symbols and "Q" in symbols[: symbols.rindex("R")], 0, False, None
    rank = {None: 0, "reported": 1, "negated": 2, "insult": 3, "aimed": 4, "threat": 5}
    insulted = armed = False
    for symbol in symbols:
        found = None
        if symbol == "R":
            reported = True
        elif symbol == "N":
            negated = 5
        elif symbol == "Y":
            target = True
            found = "threat" if armed else "aimed" if insulted else None
        elif symbol in "IH":
            found = "reported" if reported else "negated" if negated else "threat" if symbol == "H" else "aimed" if target else "insult"
            if found == "threat" and not target:  # a threat needs someone it is meant for
                found, armed = None, True
            insulted |= found == "insult"
        negated = max(0, negated - 1)
        best = max(best, found, key=rank.get)
    return best


@dataclass
class Grammar:
    """Learnt stems with their weights, and the weights of the document features."""

    stems: dict[str, float]
    weights: np.ndarray

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for stem, weight in self.stems.items():
            automaton.add_word(stem, (len(stem), weight, "I"))
        for word in THREATS:
            automaton.add_word(word, (len(word), 0.0, "H"))
        automaton.make_automaton()
        return automaton


def features(text: str | None, matcher: ahocorasick.Automaton) -> list[float]:
    """1, the weight of the strongest insult in a clause where it stands, the logged
    number of such clauses, and that of each other outcome."""
    counts, strongest, done = Counter(), 0.0, 0
    text = (text or "").lower()
    hits = []
    for end, (size, weight, symbol) in matcher.iter(text):
        start = end - size + 1
        if not (start and text[start - 1].isalpha()):
            hits.append((start, weight, symbol))
    at = 0
    while at < len(hits):
        start = hits[at][0]
        stop = found.start() if (found := _CLAUSE_END.search(text, start)) else len(text)
        inside, heaviest = {}, 0.0
        while at < len(hits) and hits[at][0] < stop:
            inside[hits[at][0]] = hits[at][2]
            heaviest = max(heaviest, hits[at][1])
            at += 1
        begin = max(done, *(text.rfind(mark, done, start) + 1 for mark in ".!?;:\n"))
        if text[stop : stop + 2] in QUOTED_ENDS:  # what follows the quotation says whose words it was
            stop = found.start() if (found := _CLAUSE_END.search(text, stop + 2)) else len(text)
            while at < len(hits) and hits[at][0] < stop:
                inside[hits[at][0]] = hits[at][2]
                heaviest = max(heaviest, hits[at][1])
                at += 1
        done = stop
        symbols = (inside.get(w.start()) or SYMBOLS.get(w[0]) or ("Q" if w[0] in QUOTES else "-") for w in _WORD.finditer(text, begin, stop))
        outcome = clause_outcome("".join(symbols))
        if outcome in ("insult", "aimed"):
            strongest = max(strongest, heaviest)
            counts["stands"] += 1
        counts[outcome] += 1
    return [1.0, strongest, math.log1p(counts["stands"]), *(math.log1p(counts[outcome]) for outcome in OUTCOMES)]


def learn_stems(documents: list[tuple[set[str], int]]) -> dict[str, float]:
    """Word beginnings that mark toxic documents, with their log-odds.

    ``documents`` are (distinct lower-case words, label) pairs. Evidence is counted
    once for each document and word, so repeated lines don't add any.
    """
    n = Counter(label for _, label in documents)
    words, docs = (Counter(), Counter()), (Counter(), Counter())
    for found, label in documents:
        own = Counter(word[:k] for word in found for k in STEM_LETTERS if len(word) >= k)
        words[label].update(own)
        docs[label].update(own.keys())
    expected = sum(len(w) for w, label in documents if label) / max(1, sum(len(w) for w, _ in documents))
    ranked = []
    for stem, toxic in words[1].items():
        a, b = docs[1][stem] / n[1], docs[0][stem] / max(1, n[0])
        if docs[1][stem] < 2 or a < LEAST_SHARE * (a + b):
            continue
        clean = words[0][stem]
        share = toxic / (toxic + clean)
        evidence = 2 * toxic * math.log(share / expected) + (2 * clean * math.log((1 - share) / (1 - expected)) if clean else 0)
        if evidence >= LEAST_EVIDENCE:
            ranked.append((-evidence, -len(stem), stem))
    stems: dict[str, float] = {}
    taken: set[str] = set()
    for *_, stem in sorted(ranked):
        if stem in taken or any(stem[:k] in stems for k in STEM_LETTERS):
            continue
        stems[stem] = math.log((docs[1][stem] + 0.5) / (n[1] + 1)) - math.log((docs[0][stem] + 0.5) / (n[0] + 1))
        taken |= {stem[:k] for k in STEM_LETTERS}
    return stems


def fit_weights(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards ``PRIOR``.

    What the documents never show keeps its prior weight. An outcome never counts
    against its meaning: aimed insults and threats add to a score, negated and
    reported ones don't.
    """
    penalty = np.full(len(PRIOR), ridge)
    penalty[0] = 1e-3
    names = list(OUTCOMES)
    at_least = np.array([-np.inf, 0, 0, *(PRIOR[3 + names.index(n)] / 2 if n in ("aimed", "threat") else -np.inf for n in names)])
    at_most = np.array([np.inf] * 3 + [np.inf if n in ("aimed", "threat") else 0.0 for n in names])
    weights = np.clip(PRIOR, at_least, at_most)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - p) - penalty * (weights - PRIOR)
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag(penalty)
        # A weight held at its bound stays out of the step.
        free = ~(((weights <= at_least) & (slope < 0)) | ((weights >= at_most) & (slope > 0)))
        step = np.zeros(len(PRIOR))
        step[free] = np.linalg.solve(curve[np.ix_(free, free)], slope[free])
        weights = np.clip(weights + np.clip(step, -1, 1), at_least, at_most)
    return weights


def learn(documents: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> Grammar:
    """Learn the grammar from ``labels`` (doc_id, toxic 0/1) of ``documents``.

    For each label, the ``rows_per_label`` documents first by a hash of their id
    are used. Without labelled documents every text gets the same score.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).dropna().distinct()
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [known.filter(F.col("label") == y).orderBy(*order).limit(rows_per_label) for y in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    letters = F.split(F.lower("text"), r"[^\p{L}]+")
    rows = sample.filter("text is not null").select(F.array_distinct(letters), "label").collect()
    grammar = Grammar(learn_stems([(set(words), label) for words, label in rows]), np.zeros(len(PRIOR)))
    matcher = grammar.matcher()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        for batch in batches:
            found = [features(text.as_py(), matcher) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], names=["x", "label"])

    points = sample.select("text", "label").mapInArrow(describe, "x array<double>, label int").collect()
    if points:
        grammar.weights = fit_weights(np.array([x for x, _ in points]), np.array([y for _, y in points], float))
    return grammar


def score(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """Add ``toxicity`` from 0 to 1 to each document, replacing a column of that name.

    Only the text counts. Null and empty texts get the score of a text in which
    nothing matches.
    """
    shared = documents.sparkSession.sparkContext.broadcast(grammar)
    found = documents.withColumn("toxicity", F.lit(0.0))
    place = found.columns.index("toxicity")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        matcher = shared.value.matcher()
        for batch in batches:
            names = batch.schema.names
            rows = [features(text.as_py(), matcher) for text in batch.column(names.index("text"))]
            logits = np.array(rows).reshape(-1, len(PRIOR)) @ shared.value.weights
            scores = pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))
            yield pa.RecordBatch.from_arrays([scores if i == place else c for i, c in enumerate(batch.columns)], names=names)

    return found.mapInArrow(judge, found.schema)


def drop_toxic(documents: DataFrame, grammar: Grammar, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, unchanged."""
    return keeping_columns(documents, {"toxicity"}, lambda d: score(d, grammar).filter(F.col("toxicity") < threshold))
