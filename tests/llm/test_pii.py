"""Personal data: certain spans against plain patterns, and the model's additions. All data are made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from contrail.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "me@x.y_z@a.b.c", "+1 (743) 555-3824x +12 +1 2", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "1.2.3.4.5.6.7.8 999.1.1.1 0000.1.1.000255", "😀 a@b.co é +49 30 1234567 中", "a@b.c." * 200, "1" * 30_000,
    "+" + "1 " * 5000, "x" * 100_000, "1234567890123 4 5 6 7 8 9 0", "+4111 1111 1111 1111 in 8.8.8.8@b.com",
    "card 378 282 246 310 005 ok", "call +4 9 3 0 1 2 3 4 5 6 7 now",
]


def valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = ((kind, m) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text))
    return [(kind, m.start(), m.end()) for kind, m in found if valid(kind, m[0])]


def test_certain_spans_and_masks(spark):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    rows = docs.withColumn("spans", pii.certain_spans(F.col("text"))).withColumn("masked", pii.redact(F.col("text"), F.col("spans")))
    for text, spans, masked in rows.collect():
        expected = plain_spans(text or "")
        assert [(s["kind"], s["start"], s["end"]) for s in spans] == expected
        rest = text
        end = 10**9
        for kind, start, stop in sorted(expected, key=lambda s: s[1], reverse=True):
            if stop <= end:
                rest, end = f"{rest[:start]}[{kind.upper()}]{rest[stop:]}", start
        if all(a[2] <= b[1] for a, b in zip(sorted(expected, key=lambda s: s[1]), sorted(expected, key=lambda s: s[1])[1:])):
            assert masked == rest
        else:
            assert not plain_spans(masked)
    assert docs.limit(0).select(pii.certain_spans(F.col("text"))).collect() == []


def test_a_text_with_very_many_spans(spark):
    text = " ".join(f"é a{i}@ex{i}.com" for i in range(20_000))
    df = spark.createDataFrame([(text,)], "text string").withColumn("spans", pii.certain_spans(F.col("text")))
    row = df.select("spans", pii.redact(F.col("text"), F.col("spans")).alias("masked")).first()
    assert [(s["kind"], s["start"], s["end"]) for s in row.spans] == plain_spans(text)
    assert row.masked == " ".join(["é [EMAIL]"] * 20_000)


def test_model_adds_spans_of_the_same_form(spark):
    phones = [f"please call +{i % 9 + 1} ({200 + i}) 555-{1000 + i} today" for i in range(300)]
    others = [f"lot 00{i % 10} {i % 7}/{i % 12}/{2000 + i % 20} shelf" for i in range(300)]
    model = pii.fit(spark.createDataFrame([(t,) for t in phones + others + [None, ""]], "text string"), least_precision=0.9)
    text = F.col("text")
    new = spark.createDataFrame([("please call 1 (743) 555-3824 now",), ("lot 003 4/5/2011 shelf",), (None,)], "text string")
    added = [[s["kind"] for s in r[0]] for r in new.select(pii.added_spans(model, text, pii.certain_spans(text))).collect()]
    assert added == [["phone"], [], []]
    assert pii.fit(new.limit(0)) == pii.SpanModel()


def test_kinds_missing_from_the_sample_get_a_threshold(spark):
    texts = [f"please call +{i % 9 + 1} ({200 + i}) 555-{1000 + i} today" for i in range(600)]
    texts += [f"lot 00{i % 10} {i % 7}/{i % 12}/{2000 + i} shelf" for i in range(600)]
    texts += [f"login from host 10.20.30.{i} today" for i in range(15, 19)]  # none is in the sample
    model = pii.fit(spark.createDataFrame([(t,) for t in texts], "text string"), max_documents=200)
    assert "ip" in model.thresholds
