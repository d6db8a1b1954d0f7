"""Personal data: plain spans against the patterns run as they are written,
disguised ones on texts made up here. None of the data below is real."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from travelbill.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 16 <= len(digits) <= 19 and doubled % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, m.start(), m.end()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "é", "@", ".", "-", " ", "+", "(", "12", "0", "255", "4111 1111", "11111111", "b.c", "%"])))
def test_plain_spans_follow_the_patterns(parts):
    text = "".join(parts)
    assert pii.plain_spans(text) == list(by_pattern(text))


def found(text):
    return [(kind, text[a:b]) for kind, a, b in pii.find_spans(text)[1]]


def test_disguises_map_back_to_the_source():
    assert found("to ann [at] mail (dot) org, now") == [("email", "ann [at] mail (dot) org")]
    assert found("write ann at mail dot org today") == [("email", "ann at mail dot org")]
    assert found("é jоhn@mаil.com") == [("email", "jоhn@mаil.com")]  # Cyrillic о and а
    assert found("call plus one two three four five six seven eight nine.") == [
        ("phone", "plus one two three four five six seven eight nine")
    ]
    assert found("１９２.168.０.1") == [("ip", "１９２.168.０.1")]
    assert found("look at mail.org or at one dot") == []
    assert found("met at one two three streets") == []
    assert found("x" * 300_000 + "5" * 200_000) == []


def test_mixed_disguises_and_other_languages():
    for address in (
        "ann [at] mail dot org", "ann@mail dot org", "ann at mail (dot) org", "ann (at) mail.org", "ann@mail dot co dot uk",
        "ann at mail punkt de", "ann [ät] mail punkt de", "ann arobase mail point fr", "ann@mail point fr", "ann arroba mail punto es",
    ):
        assert found(f"x: {address}, y") == [("email", address)]
    for number in (
        "plus vier neun drei null eins zwei fünf sechs sieben acht",
        "plus trois trois un deux quatre cinq six sept huit neuf zéro",
        "más tres cuatro uno dos cinco seis siete ocho nueve cero",
    ):
        assert found(f"x: {number}, y") == [("phone", number)]
    assert found("look at this point in time, at mail.org") == []
    assert found("mails from ann@mail.org point to it") == [("email", "ann@mail.org")]


def test_rows_and_redaction(spark):
    texts = ["mail a@b.cd, +49 (30) 1234-567!", None, "", "4111 1111 1111 1111", "ann [at] b.cd"]
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] * 2, "doc_id long, text string, spans string")
    got = sorted(pii.redact(rows).collect())[::2]
    assert [r.text for r in got] == ["mail <EMAIL>, <PHONE>!", None, "", "<CARD>", "<EMAIL>"]
    assert pii.redact(rows).columns == rows.columns
    spans = {r.doc_id: (len(r.plain_spans), len(r.spans)) for r in pii.find_personal_data(rows).collect()}
    assert spans == {0: (2, 2), 1: (0, 0), 2: (0, 0), 3: (1, 1), 4: (0, 1)}
    assert pii.find_personal_data(rows.limit(0)).count() == 0
