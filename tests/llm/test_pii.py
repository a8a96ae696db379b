"""Personal data: exact base spans, proposals with cues, reliabilities, redaction. All data here are made up for the tests."""

from __future__ import annotations

import re
import time

from tidelist.llm.pii import KINDS, VOTES, candidate_spans, estimate_reliabilities, fit_span_classifier, personal_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "mail a.b+c@x-y.example.org, ann@host or _d@e.f@g.h. ü@i.jk", "a@b.c_d@e.f a@b.c.-x@y.z @a.b", "10.0.0.255 256.1.1.1 1.2.3.4.5.6.7.8 007.08.9.0001 1..2.3.4", "4111 1111 1111 1111 and 4111-1111-1111-1112 0000000000000 1 2 3",
    "+49 (0)30 123456 +1+44 20 7946 0958  +12 +1 555 0100 99 12 34 56 78", "🙂 日本 x@y.zz 🙂 +41 44 668 18 00", "9" * 5000 + " " + "a.b@" * 3000 + "1." * 3000, "x" * 50000, "", None, "+1 " + " " * 4000 + "5",
    " ".join(f"é{i} n{i}@host.example 10.0.{i}.7 tel +49 30 {5550000 + i}, {i * 7919}" for i in range(300)),
]


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(int(d) * 2, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def holds(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind != "ip" or all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found.split(".")), "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_sure_spans_equal_the_plain_patterns(spark):
    table = spark.createDataFrame([*enumerate(TEXTS), (None, TEXTS[0]), (0, TEXTS[0])], "doc_id int, text string")
    rows = personal_data(table).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = TEXTS[r["doc_id"] or 0] or ""
        expected = sorted((m.start(), i, m.end()) for i, kind in enumerate(KINDS) for m in re.finditer(PATTERNS[kind], text) if holds(kind, m[0]))
        assert [(s["start"], s["kind"], s["end"]) for s in r["spans"] if s["sure"]] == expected
    assert personal_data(table.limit(0)).count() == 0


def test_proposals_need_support(spark):
    texts = [f"call +49 30 55501{i:02d}, tel. (030) 555 01{i:02d}" for i in range(40)] + [f"total {i + 10} 200 300 400" for i in range(40)]
    found = personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")).collect()
    assert all(len(r["spans"]) == (2 if r["doc_id"] < 40 else 0) for r in found)


def test_reliabilities_tell_good_labelers_from_bad_ones():
    good, bad = (1, 1, 0, 1, 0, 0), (0, -1, -1, 0, -1, 0)
    belief = estimate_reliabilities({good: 80, bad: 100, (0, 1, 0, 1, 0, 0): 20})
    assert belief[good] > 0.95 and belief[bad] < 0.05 and belief[0, 1, 0, 1, 0, 0] > 0.5
    assert len(fit_span_classifier({})) == VOTES + 1


def test_redaction_keeps_the_rest(spark):
    rows = [(1, "write ann@host.example now", "a"), (1, "write ann@host.example now", "a"), (2, None, "b"), (3, "+49 30 5550100, 10.1.2.3", None), (4, "clean", "c")]
    table = spark.createDataFrame(rows, "doc_id int, text string, _spans string")
    out = redact(table)
    assert out.columns == table.columns
    assert sorted(out.collect()) == sorted([(1, "write [EMAIL] now", "a"), (1, "write [EMAIL] now", "a"), (2, None, "b"), (3, "[PHONE], [IP]", None), (4, "clean", "c")])


def test_twenty_thousand_numbers_in_one_text(spark):
    """Time follows the number of matches; a quadratic search took half a minute here."""
    text = " ".join(f"row {i + 10} of it" for i in range(20000)) + " +49 30 5550100"
    start = time.monotonic()
    found = candidate_spans(spark.createDataFrame([(text,)], "text string")).select("spans").collect()[0][0]
    assert [KINDS[s["kind"]] for s in found] == ["phone"] and time.monotonic() - start < 15
