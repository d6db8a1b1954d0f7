"""Repeated passages and near duplicates against brute force, on texts made up here."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from travelbill.llm import near_duplicates, repeats

SCHEMA = "doc_id long, text string, row string, class_id int"  # the last two clash with columns made inside


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def brute_removed(texts, length, keep_first):
    places = defaultdict(list)
    for i, raw in enumerate(texts):
        for at in range(len(raw) - length + 1):
            places[raw[at : at + length]].append((i, at))
    marks = [bytearray(len(raw)) for raw in texts]
    for found in places.values():
        for i, at in found[int(keep_first) :] if len(found) > 1 else ():
            marks[i][at : at + length] = b"\1" * length
    return marks


@pytest.mark.parametrize("keep_first, group_runs", [(False, 256), (True, 256), (False, 2), (True, 2)])
def test_repeats_equal_brute_force(spark, keep_first, group_runs):
    rng = random.Random(7)
    say = lambda n: "".join(rng.choice("abé ") for _ in range(n))
    shared = [say(60), say(35), say(25)]
    texts = [say(rng.randrange(80)) + rng.choice(shared)[rng.randrange(9) :] + say(rng.randrange(40)) for _ in range(60)]
    texts += ["", None, "z" * 150, say(30) + "z" * 40, texts[0], texts[0], "ab" * 50, shared[0], "short"]
    raws = [(t or "").encode() for t in texts]
    marks = brute_removed(raws, 24, keep_first)
    rows = repeats.remove_repeats(table(spark, texts), 24, keep_first, group_runs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        mark = marks[row.doc_id]
        assert row.kept == bytes(c for c, m in zip(raws[row.doc_id], mark) if not m)
        assert len(row.removed) == bytes(mark).replace(b"\0", b" ").split().__len__()
    assert repeats.remove_repeats(table(spark, texts).limit(0)).count() == 0


def test_near_duplicate_classes(spark):
    rng = random.Random(8)
    say = lambda n: [rng.choice("bcdfgh") + rng.choice("aeiou") + rng.choice("lmnrst") * 2 + str(rng.randrange(30)) for _ in range(n)]
    base, other = say(200), say(200)
    texts = [" ".join(base)] + [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(5, 195, 10)]
    family = len(texts)
    texts += [" ".join(other), " ".join(other).upper().replace(" ", ", "), " ".join(base[:90] + other[90:])]
    texts += [" ".join(say(200)) for _ in range(20)] + [None, "", "...", "one two", "one two", "One: two!", "one", " ".join(base[100:])]
    texts += ["word " * 60_000]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    words = [near_duplicates.words_of(t) for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                want = [want[j] if c == want[i] else c for c in want]
    assert [got[i] for i in range(len(texts))] == [min(j for j, c in enumerate(want) if c == want[i]) for i in range(len(texts))]
    assert len({got[i] for i in range(family)}) == 1
    kept = near_duplicates.keep_one_of_each(table(spark, texts).union(table(spark, texts[:1])))
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]
    assert all(r.row == "x" and r.text == texts[r.doc_id] for r in kept.collect())
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))
    assert near_duplicates.near_duplicate_classes(table(spark, texts).limit(0)).count() == 0


def weighted_classes(texts, similarity=near_duplicates.SIMILARITY):
    """Classes by comparing all texts with each other."""
    found = list(near_duplicates.shingles_of(pa.array(texts)))
    low = np.uint64((1 << near_duplicates.FREQUENCY_BITS) - 1)
    held = np.concatenate([np.unique(s[1] & low) for s in found]).astype(int)
    factors = near_duplicates.rarity(np.bincount(held, minlength=int(low) + 1), len(texts))
    sets = [(h, near_duplicates.weights(h, n, factors)) for _, h, n in found]
    classes = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if classes[i] != classes[j] and near_duplicates.weighted_jaccard(sets[i], sets[j]) >= similarity:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    return classes


def test_near_copies_among_texts_with_the_same_boilerplate(spark):
    rng = random.Random(9)
    say = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    boilerplate = say(180)
    texts = [boilerplate + say(30) for _ in range(150)]
    texts += [t[:190] + say(20) for t in texts[:60]]
    texts = [" ".join(t) for t in texts]
    want = weighted_classes(texts)
    assert len(set(want)) == 150
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_chains_of_edited_versions_stay_whole(spark):
    rng = random.Random(10)
    say = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts = []
    for _ in range(12):
        version = say(200)
        for _ in range(30):
            texts.append(" ".join(version))
            at = rng.randrange(185)
            version = version[:at] + say(13) + version[at + 13 :]
    want = weighted_classes(texts)
    assert len(set(want)) == 12
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_classes_of_links_take_few_jobs(spark):
    rng = random.Random(11)
    name = lambda i: bytes([i * 37 % 256, i // 256, i % 256])
    edges = [(rng.randrange(0, 300), rng.randrange(0, 300)) for _ in range(120)]
    edges += [(i, i + 1) for i in range(300, 340)] + [(400, i) for i in range(401, 460)] + [(5, 5)]
    want = {i: i for e in edges if e[0] != e[1] for i in e}
    for a, b in edges:
        if a != b:
            low, high = sorted((want[a], want[b]), key=name)
            want = {i: low if c == high else c for i, c in want.items()}

    def classes(edges, group):
        links = spark.createDataFrame([(bytearray(name(a)), bytearray(name(b))) for a, b in edges], "node binary, hub binary")
        spark.sparkContext.setJobGroup(group, group)
        try:
            rows = near_duplicates.connected(links).collect()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(rows) == len({bytes(r.node) for r in rows})
        return {bytes(r.node): bytes(r["class"]) for r in rows}, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert classes(edges, "any links")[0] == {name(i): name(c) for i, c in want.items()}
    hub = [(400, i) for i in range(401, 460)]
    found, jobs = classes(hub, "one hub")
    assert set(found.values()) == {min(name(i) for i in range(400, 460))}
    assert jobs <= 15
