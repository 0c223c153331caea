"""Personal data in made-up texts: patterns against plain regular expressions, and mentions
that only the random field can find."""

import random
import re

import pytest

from roadlake.llm import private


def slow_patterns(text):
    out = [("email", m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", m.start(), m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        own = re.sub("[^0-9]", "", m[0])
        total = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(own)))
        out += [("card", m.start(), m.end())] * (13 <= len(own) <= 19 and total % 10 == 0)
    out += [("phone", m.start(), m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return out


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(7)
    parts = ["a", "é", "@", "@b.c", ".", "-", "+", "+1", "1", "255", "256", "007", " ", "(", ")", "4539 1488 0343 6467", "\n", "x.y", "%", "١"]
    for _ in range(30_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert [(private.KINDS[k], s, e) for k, s, e in private.written_in_full(text)] == slow_patterns(text), text


def test_very_long_runs_end_soon():
    for part in ("a", "1", ".", "1.", "@", "+1", "1-", "a.", "+", "(", "a@"):
        private.find([part * 200_000], private.Field(*(private.np.zeros(s) for s in ((16, 5), (5, 5), (5, 5)))))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts; no number or address belongs to anyone."""
    rng = random.Random(1)
    number = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = []
    for i in range(600):
        things = [number(), f"user{i}.x@mail.example.com", f"10.{i % 250}.3.4", f"order {rng.randrange(10**8, 10**9)}", f"{rng.randrange(10**15, 10**16)}", "plain words"]
        rows.append((i, " words and ".join(rng.sample(things, 3)) + ".", "x"))
    return spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id long, text string, spans string")


def test_short_forms_of_a_known_number_are_found(docs):
    field = private.train(docs)
    text = "Call +1 (415) 555-0123 today. Words. Or 415 555 0123, says order 914338201."
    found = private.find([text, "Order 4155550123 of 2024, part 914338201."], field)
    assert [(k, text[s:e], sure) for k, s, e, sure in found[0]] == [("phone", "+1 (415) 555-0123", True), ("phone", "415 555 0123", False)]
    assert found[1] == []


def test_whole_table(docs):
    field = private.train(docs)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.in_full] for r in private.spans(docs, field).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert got == {i: slow_patterns(t or "") for i, t in texts.items()}
    clean = {r.doc_id: r for r in private.mask(docs, field).collect()}
    assert clean[600].text is None and clean[601].text == "" and clean[5].spans == "x"
    assert not any(slow_patterns(r.text or "") for r in clean.values())
    assert all(("@" in (texts[i] or "")) == ("<EMAIL>" in (r.text or "")) for i, r in clean.items())


def test_bounded_training_does_not_depend_on_the_order_of_rows(docs, monkeypatch):
    monkeypatch.setattr(private, "TRAINING_MENTIONS", 300)
    fields = [private.train(d) for d in (docs.coalesce(1), docs.orderBy("text").repartition(5))]
    assert all((getattr(fields[0], part) == getattr(fields[1], part)).all() for part in ("unary", "chain", "skip"))


def test_empty_table(docs):
    field = private.train(docs.limit(0))
    assert private.spans(docs.limit(0), field).count() == 0
    assert private.find(["call 5550123456"], field) == [[]]
