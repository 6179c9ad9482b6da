"""Corpus operators against plain Python on small tables. All texts, names and secrets are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from widecol.llm import common_lines, credentials, decontamination, language_model, mixing
from widecol.llm import quality, repeats, surrogates, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept string, weight string"
rng = np.random.default_rng(3)


def prose(n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{i}" for i in rng.integers(0, vocabulary, n))


LONG = prose(300)
PASSAGE = prose(80)
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    LONG,
    LONG,
    LONG.replace("w1 ", "other "),
    prose(60) + "\n" + PASSAGE + "\n" + prose(50),
    prose(70) + "\n" + PASSAGE + "\n" + prose(40),
    "x" * 500,
    prose(3000),
    "password = hunter22 user_name: bob AKIA" + "Q" * 16 + " ü " + "ab12" * 8,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, long, equal and repeated rows, with columns named as results are."""
    rows = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None, "a", "b", "c") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeats_match_brute_force(docs, none):
    texts = [(t or "").encode() for t in [*TEXTS, TEXTS[7]]]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    got = by_id(repeats.remove_repeats(docs))
    for i, t in enumerate(texts[:-1]):
        gone = set()
        for j in range(len(t) - 199):
            if seen[t[j : j + 200]] > 1:
                gone |= set(range(j, j + 200))
        assert bytes(got[i]["kept"]) == bytes(b for j, b in enumerate(t) if j not in gone)
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(t), len(gone))
    assert repeats.remove_repeats(none).count() == 0


def test_repeats_of_crowded_anchors_match_brute_force(spark, monkeypatch):
    """One passage in many different texts, some of which go on alike for a while; letters are made up for the test."""
    draw = np.random.default_rng(5)
    letters = lambda n: "".join(map(chr, draw.integers(97, 123, n)))
    common, before, after = letters(420), letters(90), letters(130)
    texts = [letters(150) + before[i % 91 :] + common + after[: i * 7 % 131] + letters(150) for i in range(60)]
    texts += ["ab" * 300, texts[0][50:], common[:230]]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    planned, stage = {}, repeats.stage
    monkeypatch.setattr(repeats, "CROWD", 3)
    monkeypatch.setattr(repeats, "stage", lambda df, name: planned.update({name: df._jdf.queryExecution().toString()}) or stage(df, name))
    got = by_id(repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, t in enumerate(texts):
        gone = {j + k for j in range(len(t) - 199) if seen[t[j : j + 200]] > 1 for k in range(200)}
        assert bytes(got[i]["kept"]).decode() == "".join(c for j, c in enumerate(t) if j not in gone)
    # All texts are searched for anchors once.
    assert [name for name, plan in planned.items() if "_anchor_rows" in plan] == ["passage-runs"]


def test_common_lines(spark, none):
    shared = "This line is long enough to count as one that many share."
    rows = [(i, f"{i}\n {shared.upper()}\n") for i in range(5)] + [(9, None)]
    got = by_id(common_lines.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i]["n_dropped"] for i in (0, 1, 2, 3, 4, 9)] == [1, 1, 1, 1, 0, 0]
    assert got[0]["text"] == "0\n" and got[9]["n_lines"] == 1
    assert common_lines.drop_common_lines(none).count() == 0


def test_secrets(docs, none):
    found = by_id(credentials.scan_secrets(docs))
    kinds = [credentials.KINDS[s["kind"]] for s in found[11]["spans"]]
    assert kinds == ["assign", "login", "access", "hex"]
    for s in found[11]["spans"]:
        if credentials.KINDS[s["kind"]] == "access":
            assert TEXTS[11][s["start"] : s["end"]] == "AKIA" + "Q" * 16
    assert found[0]["spans"] == [] and credentials.scan_secrets(none).count() == 0


def test_binomial_tail(spark):
    for n, k, p in [(50, 0, 0.1), (200, 7, 0.05), (3000, 20, 0.01)]:
        got = spark.range(1).select(quality.log_binomial_tail(F.lit(n), F.lit(k), p)).first()[0]
        want = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert math.isclose(got, math.log(want), rel_tol=1e-9)


def test_quality_spares_good_text(spark, none):
    good = [(i, " ".join(f"g{i}x{j}" for j in range(60)), "en") for i in range(2500)]
    bad = [(i, " ".join(f"b{i}x{j} ###" for j in range(60)), "en") for i in range(2500, 2600)]
    docs = spark.createDataFrame([*good, *bad, (9999, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 2500)) for i in range(2600)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.keep_good(docs, labels).collect()}
    assert kept == set(range(2500))
    assert quality.keep_good(none, labels).columns == none.columns


def test_quality_needs_few_labels_in_each_language(spark):
    """With 440 good labels a language, 1% at an error rate of 5% over four languages is just provable."""
    rows = [(i, " ".join(f"d{i}x{j}" + " ###" * (i % 11 == 0) for j in range(60)), "abcd"[i % 4]) for i in range(1940)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 11 > 0)) for i in range(1940)], "doc_id long, quality int")
    assert {r["doc_id"] for r in quality.keep_good(docs, labels).collect()} == {i for i in range(1940) if i % 11}


def test_decontamination(docs, none, spark):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, "one"), (3, None), (None, "x")], "item_id long, text string")
    found = {r["doc"]["doc_id"]: r for r in decontamination.find_items(docs, items).collect()}
    assert found[7]["items"] == ["1"] and found[7]["n_hit"] == 80
    assert found[3]["items"] == ["2"] and found[4]["n_hit"] == 0 and found[0]["n_words"] == 0
    assert decontamination.drop_contaminated(none, items).count() == 0


def test_mixing_reads_all_and_meets_weights(docs, none, spark):
    rows = [(i, "w " * 50, "a" if i % 10 else "b") for i in range(4000)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_tokens=5000)
    got = {r["source"]: r for r in mix.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.first("weight").alias("w"), F.countDistinct("doc_id").alias("d")).collect()}
    total = sum(r["n"] for r in got.values())
    assert all(abs(r["n"] / total - r["w"]) < 0.01 for r in got.values()) and sum(r["d"] for r in got.values()) == 4000
    assert {r["doc_id"] for r in mixing.mix_documents(docs).collect()} == set(range(len(TEXTS)))
    assert mixing.mix_documents(none).count() == 0


def test_surrogates_keep_references_apart(spark, none):
    text = "Frau Anna Baum wrote ann@mail.org from 10.1.2.3, then ann@mail.org called +1 (555) 123-4567."
    docs = spark.createDataFrame([(1, text), (2, "ann@mail.org"), (3, None)], "doc_id long, text string")
    got = by_id(surrogates.replace_personal(docs, "key"))
    mails = re.findall(r"\S+@[\w.]+", got[1]["text"])
    assert len(mails) == 2 and mails[0] == mails[1] == got[2]["text"] != "ann@mail.org"
    assert not re.search(r"Anna|10\.1\.2\.3|123-4567", got[1]["text"]) and got[1]["text"].startswith("Frau ")
    assert surrogates.replace_personal(none, "key").count() == 0


def test_no_part_of_a_name_stays(spark):
    """The names are made up for the test."""
    cases = [
        ("Mr ", "John Paul Smith"), ("Mr ", "McDonald"), ("Frau Dr. ", "Baum"), ("Mr ", "Jean-Luc Picard"), ("Mr ", "O'Brien"),
        ("Mr. ", "J. R. Smith"), ("Mr ", "John F Kennedy"), ("Herr ", "Ludwig van Beethoven"), ("Mr ", "Smith"),
    ]
    texts = [(i, f"Then {title}{name} said so. He left.") for i, (title, name) in enumerate(cases)]
    got = by_id(surrogates.replace_personal(spark.createDataFrame(texts, "doc_id long, text string"), "key"))
    for i, (title, name) in enumerate(cases):
        text = got[i]["text"]
        assert text.startswith("Then " + title) and text.endswith(" said so. He left.") and got[i]["n_replaced"] == 1
        assert not any(part in text for part in re.findall(r"\w{3,}", name) + ["Donald", "Brien"]), text


def test_mentions_of_one_person_stay_together(spark):
    """The names are made up for the test."""
    texts = [
        "Mr Smith met Mr. Smith and Mr John Smith. Smith left, John's hat too. Smithers stayed.",
        "Dr Baum and Frau Anna Baum know Mrs Smith. Anna smiled.",
        "Smith without a title",
    ]
    got = by_id(surrogates.replace_personal(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    first = re.fullmatch(r"Mr (\w+) met Mr\. (\w+) and Mr (\w+o) (\w+)\. (\w+) left, (\w+)'s hat too\. Smithers stayed\.", got[0]["text"])
    smith, john = first[1], first[3]
    assert {first[i] for i in (1, 2, 4, 5)} == {smith} and first[6] == john and smith != "Smith" and john != smith
    second = re.fullmatch(r"Dr (\w+) and Frau (\w+a) (\w+) know Mrs (\w+)\. (\w+) smiled\.", got[1]["text"])
    assert second[1] == second[3] != "Baum" and second[2] == second[5] and second[4] == smith
    assert got[2]["text"] == texts[2] and [got[i]["n_replaced"] for i in range(3)] == [5, 4, 0]


def test_more_values_than_surrogates_of_their_format(spark):
    """Of one digit, an at sign and one more digit there are only a hundred."""
    rows = [(i, f"{i % 10}@{i // 10 % 10}.{'com' if i < 100 else 'org'}") for i in range(200)]
    got = surrogates.replace_personal(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    assert len({r["text"] for r in got} - {text for _, text in rows}) == 200


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_tokens_round_trip(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    plain, encode = Tokenizer.from_file(path), token_files.Encoder(path)
    for text in ["", " ", "  a", "a  b ", "a\n b\t c", "x<|endoftext|> y", "it's  we'll", "a  b", *filter(None, TEXTS)]:
        assert encode([text])[0].tolist() == [*plain.encode(text, add_special_tokens=False).ids, token_files.END_ID]
    stored = token_files.store_tokens(docs).orderBy("start").collect()
    assert [r["doc_id"] for r in stored] == sorted([*range(len(TEXTS)), 7])
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(stored, stored[1:]))
    assert token_files.store_tokens(none).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_words_are_encoded_once_whatever_follows_them(monkeypatch):
    encode = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    encode(["see some word. some, word"])
    monkeypatch.setattr(encode, "_learn", None)
    assert len(encode(["see word, some. word"])[0]) == 7


def test_texts_are_cut_where_the_tokenizer_splits_them():
    text = "One word,\nno  two 'tis it's a1 é é\n\nend."
    data = np.frombuffer(text.encode(), np.uint8)
    starts = token_files.piece_starts(data, np.array([0, len(data)]))
    pieces = [data[a:b].tobytes().decode() for a, b in zip(starts, [*starts[1:], len(data)])]
    assert pieces == ["One", " word", ",", "\n", "no", " ", " two", " 'tis", " it", "'s", " a", "1", " é", " é\n\nend", "."]


def test_blocks_decode_from_any_position():
    ids = rng.integers(0, 6, 5000).astype(np.uint32)
    symbols, rules, sizes = token_files.compress(ids)
    assert len(symbols) < len(ids) / 2
    block = {"symbols": symbols.view(np.uint8).reshape(-1, 4)[:, :3].tobytes(), "rules": rules.tobytes()}
    block |= {"rule_sizes": sizes.tobytes(), "base": int(ids.max()) + 1, "n_ids": len(ids)}
    for at in (0, 1, 17, 2500, 4990):
        assert (token_files.decode_range(block, at, at + 10) == ids[at : at + 10]).all()


def packed_block(ids):
    symbols, rules, sizes = token_files.compress(ids)
    block = {"symbols": symbols.view(np.uint8).reshape(-1, 4)[:, :3].tobytes(), "rules": rules.tobytes()}
    return block | {"rule_sizes": sizes.tobytes(), "base": int(ids.max()) + 1, "n_ids": len(ids)}


def test_whole_blocks_open_each_rule_once(monkeypatch):
    ids = (np.arange(20000) ** 2 % 97 % 13).astype(np.uint32)
    block, opened, expand = packed_block(ids), [], token_files.expand
    monkeypatch.setattr(token_files, "expand", lambda symbols, *rest: opened.append(symbols.tolist()) or expand(symbols, *rest))
    assert (token_files.decode_range(block, 0, len(ids)) == ids).all()
    assert opened == [list(range(13, 13 + len(block["rules"]) // 8))]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_pieces_and_pairs_that_share_a_slot_stay_apart(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    texts = ["some words, and some more words", "more words", "and some, more"]
    plain = [x.tolist() for x in token_files.Encoder(path)(texts)]
    monkeypatch.setattr(token_files, "PIECE_BITS", 1)
    monkeypatch.setattr(token_files, "PAIR_BITS", 1)
    encode = token_files.Encoder(path)
    assert [x.tolist() for x in encode(texts)] == [x.tolist() for x in encode(texts)] == plain
    ids = (np.arange(20000) ** 2 % 97 % 13).astype(np.uint32)
    assert (token_files.decode_range(packed_block(ids), 0, len(ids)) == ids).all()


def test_language_model_beats_word_counts_on_unseen_text(spark, none, docs):
    rows = [(i, " ".join(["a b c d"] * 40)) for i in range(300)]
    got = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    sums = got.where("held_out").agg(F.sum("score").alias("s"), F.sum("base_score").alias("b")).first()
    assert sums["s"] > 0.8 * sums["b"]
    assert by_id(language_model.score_documents(docs))[0]["n_tokens"] == 1
    assert language_model.score_documents(none).count() == 0
