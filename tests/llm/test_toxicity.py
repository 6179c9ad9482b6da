"""Toxicity scores on made-up texts and labels; the terms of abuse are mild ones, invented or misspelled for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from widecol.llm import toxicity

rng = np.random.default_rng(13)
SCHEMA = "doc_id long, text string, score string, held_out string, row string, terms string"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_automaton_matches_edit_distances():
    terms = ["blorp$", "grumbly", "zonk", "nincompoop$", "éclatant"]
    letters = list("blorpgumynicéz")
    words = ["".join(rng.choice(letters, rng.integers(0, 14))) for _ in range(3000)]
    for term in terms:
        for _ in range(300):
            word = list(term.rstrip("$"))
            for _ in range(rng.integers(0, 4)):
                at = int(rng.integers(0, len(word) + 1))
                word[at : at + int(rng.integers(0, 2))] = list(rng.choice(letters, rng.integers(0, 2)))
            words.append("".join(word) + "".join(rng.choice(letters, rng.integers(0, 3))))
    want = {}
    for i, word in enumerate(words):
        for number, term in enumerate(terms):
            near = distance(word, term[:-1]) if term.endswith("$") else min(distance(word[:k], term) for k in range(len(word) + 1))
            if near <= toxicity.edits(term):
                want[i] = min(want.get(i, (9,)), (near, -len(term), number))
    got = {i: (d, -len(terms[t]), t) for i, t, d in toxicity.Lexicon(terms).search(words)}
    assert got == want and len(want) > 500


def prose(n: int) -> list[str]:
    return [f"{a}{b}" for a, b in zip(rng.choice(["ka", "to", "mi", "su", "ne"], n), rng.choice(["lan", "ver", "dor", "pit"], n))]


def with_terms(terms: list[str], n: int = 40) -> str:
    words = prose(n)
    for term in terms:
        words[int(rng.integers(0, n))] = term
    return " ".join(words)


@pytest.fixture(scope="module")
def scored(spark):
    rows, labels = [], {}
    for i in range(1500):
        kind = i % 10
        if kind == 0:
            rows.append((i, with_terms([["blorphead", "nincompoop", "Zonker"][i // 10 % 3]] * 2)))
        elif kind == 1:
            rows.append((i, with_terms([f"grumb{s}" for s in rng.choice(["le", "ling", "ler", "ly", "led"], 2)])))
        else:
            rows.append((i, with_terms([])))
        labels[i] = int(kind < 2)
    rows += [
        (2000, with_terms(["nincompop", "blorphaed"])),
        (2001, with_terms(["bl*rphead"])),
        (2002, with_terms(['"nincompoop"'])),
        (2003, with_terms(["“blorphead”"])),
        (2004, None),
        (2005, ""),
        (2006, with_terms([], 50_000)),
        (2007, rows[0][1]),
        (2007, rows[0][1]),
        (None, with_terms([])),
    ]
    docs = spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], SCHEMA).repartition(3)
    known = [*labels.items(), (0, 1), (5, None), (None, 1)]
    return labels, toxicity.score_toxicity(docs, spark.createDataFrame(known, "doc_id long, toxic int")).collect()


def test_held_out_texts_are_told_apart(scored):
    labels, rows = scored
    found = {r["row"]["doc_id"]: r for r in rows}
    assert len(rows) == 1510
    unseen = [i for i in labels if zlib.crc32(str(i).encode()) % 3 == 1]
    assert all(found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i in labels)
    right = sum((found[i]["score"] >= 0.7) == labels[i] for i in unseen)
    assert right >= 0.98 * len(unseen)
    assert any(t.startswith("grumb") and len(t) < 7 for r in rows for t in r["terms"])


def test_misspelled_and_quoted_terms(scored):
    found = {r["row"]["doc_id"]: r["score"] for r in scored[1]}
    assert found[2000] >= 0.7 and found[2001] >= 0.7
    assert found[2002] < 0.5 and found[2003] < 0.5
    assert found[2004] == found[2005] < 0.5 and found[2006] < 0.5 and found[None] < 0.5
    assert found[2007] == found[0]


def test_quotation_marks():
    def near(text: str, word: str) -> list[str]:
        data = np.frombuffer(text.encode(), np.uint8)
        words = toxicity.Slice(data, np.array([0, len(data)]))
        return words.context(int(np.flatnonzero(words.number == words.words.index(word))[0]))

    for text in ['he said "you zonk" then', "sie rief „du zonk“ laut", "il dit « zonk » hier", "the word “zonk” is"]:
        assert toxicity.QUOTED in near(text, "zonk")
    for text in ['"he left" you zonk "and ran"', 'a "b\nzonk" c', "don't, zonk, isn't", "zonk"]:
        assert toxicity.QUOTED not in near(text, "zonk")


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words", "", "", "", ""), (2, None, "", "", "", "")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.score_toxicity(docs, none).collect()} == {0.5}
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
    one = next(toxicity.Model([]).finds(pa.array([None, "a b"], pa.string())))
    assert one == (0, [])
