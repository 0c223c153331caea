"""License notices planted in made-up texts."""

import random

from roadlake.llm import licenses


def test_planted_notices_are_found(spark):
    rng = random.Random(6)
    word = lambda: rng.choice(["under", "the", "license", "version"]) if rng.random() < 0.2 else f"w{rng.randrange(9999)}"
    every = [(name, t) for name, texts in licenses.NOTICES.items() for t in texts]
    docs, wanted = [(0, None, 1), (1, "", 1), (2, "MIT", 1)], {0: [], 1: [], 2: []}
    for i in range(3, 500):
        name, text = rng.choice(every)
        before, after = rng.choice([0, 3, 40, 900]), rng.choice([0, 7, 300])
        planted = rng.random() < 0.6
        docs.append((i, " ".join([*(word() for _ in range(before)), text.upper() if planted else "", *(word() for _ in range(after))]), 1))
        wanted[i] = [(name, before, 1.0)] if planted else []
    rows = spark.createDataFrame(docs, "doc_id long, text string, notices int")
    assert {r.doc_id: [(n.license, n.first_word, n.containment) for n in r.notices] for r in licenses.scan(rows).collect()} == wanted


def test_changed_notice_by_containment():
    text = licenses.NOTICES["MIT"][1]
    known = licenses.Notices([("MIT", text)], 0.8)
    changed = licenses.words_of(text.encode())
    assert known.find([[b"x"] * 9 + [*changed[:-1], b"papers"]])[0][0][:2] == ("MIT", 9)
    assert known.find([[*changed[:8], b"other", *changed[9:]]]) == [[]]


def test_usual_headers_and_full_texts():
    known = licenses.Notices([(n, t) for n, ts in licenses.NOTICES.items() for t in ts], 0.8)
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
              "Software Foundation, either version 3 of the License, or (at your option) any later version.")
    texts = {"GPL-3.0": header.format("General Public License"), "AGPL-3.0": header.format("Affero General Public License"),
             "LGPL-3.0": header.format("Lesser General Public License")}
    texts |= {name: licenses._text(name).replace("copyright holder", "author") for name in ("ISC", "CC0-1.0", "Unlicense", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0")}
    for name, text in texts.items():
        assert [n for n, *_ in known.find([licenses.words_of(text.encode())])[0]] == [name]


def test_windows_are_twice_as_long_as_each_notice():
    known = licenses.Notices([(n, t) for n, ts in licenses.NOTICES.items() for t in ts], 0.8)
    for size, bands in known.tables.items():
        assert {len(known.shingles[i]) for found in bands[0].values() for i in found} == {size}


def test_several_notices_in_one_text():
    known = licenses.Notices([(n, t) for n, ts in licenses.NOTICES.items() for t in ts], 0.8)
    words = licenses.words_of(b"Released under the MIT License. Text. Released under the MIT License. Licensed under CC BY-NC 4.0.")
    assert [(n, at) for n, at, *_ in known.find([words])[0]] == [("CC-BY-NC-4.0", 11), ("MIT", 0), ("MIT", 6)]


def test_empty_table(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
