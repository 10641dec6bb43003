"""Lexical search, spelling variants and quality rules against brute force, odd rows included."""

import math
import random
import re
from collections import Counter

import pytest

from marketlake.llm import lexical_search, quality_rules, spelling

SCHEMA = "doc_id long, text string, n long, score long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, texts):
    """Documents with two more columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 7, 7) for i, t in enumerate(texts)], SCHEMA)


def random_texts(rng, n, size):
    pool = ["the", "of", "ÉTÉ", "été", "x1", "Über", "naïve", "a-b", "3.5"] + [f"w{i}" for i in range(40)]
    return [" ".join(rng.choices(pool, weights=range(len(pool), 0, -1), k=rng.randint(1, size))) for _ in range(n)]


def best_by_scan(texts, items, k):
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [Counter(split.findall((t or "").translate(LOWER))) for t in texts]
    sizes = [sum(c.values()) for c in held]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    found = []
    for item, text in items:
        scores = []
        for doc, terms in enumerate(held):
            score = 0
            for term in split.findall((text or "").translate(LOWER)):
                if terms[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in held) + 1)))
                    score += weight * (10**9 * terms[term] // (1000 * terms[term] + 8 * (25 + 75 * sizes[doc] * n // total)))
            scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return found


@pytest.mark.parametrize("first_depth", [1, 64])
def test_search_equals_scoring_every_document(spark, monkeypatch, first_depth):
    monkeypatch.setattr(lexical_search, "FIRST_DEPTH", first_depth)
    rng = random.Random(3)
    texts = [None, "", "!?", "the", "the", *random_texts(rng, 300, 60), "w7 " * 3000, "w7 " * 3000]
    items = list(enumerate([None, "", "nowhere", "the the of", "W7 Été ÉTÉ", *random_texts(rng, 12, 15)]))
    asked = spark.createDataFrame([*items, items[3]], "item_id long, text string")
    got = sorted(map(tuple, lexical_search.search(documents(spark, texts), asked, 5).collect()))
    assert got == best_by_scan(texts, items, 5)


def test_search_of_empty_tables_and_in_blocks(spark, monkeypatch):
    none = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    some = documents(spark, ["a b", "b c"]), spark.createDataFrame([(1, "b"), (2, "c a a")], "item_id long, text string")
    for docs, items in [(none[0], none[1]), (some[0], none[1]), (none[0], some[1])]:
        assert lexical_search.search(docs, items).collect() == []
    whole = sorted(map(tuple, lexical_search.search(*some).collect()))
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 1)
    assert sorted(map(tuple, lexical_search.search(*some).collect())) == whole != []


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("frequent", [3, 100])
def test_spelling_variants_equal_comparing_all_words(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(300)} | {"aaaaa", "aaaaaa", "x" * 300, "x" * 301}
    counts = {word: rng.choice([1, 3, 6, 12, 12, 50]) for word in words}
    rows = [(word, 1) for word, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    kept = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in kept if is_near(word, other)] for word in kept}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-kept[other], other), default=None)
        if best and kept[best] >= 2 * kept[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    assert {tuple(r) for r in got} == {
        (w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert len(got) == len(kept)


def test_letter_runs_lower_only_ascii_letters(spark):
    texts = spark.createDataFrame([("Été ÉTÉ x9Y-ab İz",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(spelling.letter_runs(texts["text"])).collect()] == [
        ["Été", "ÉtÉ", "x", "y", "ab", "z"], [], []]


def measures(text):
    text, word = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words, windows = word.findall(text), {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)}
    lines = [line for line in text.split("\n") if word.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_text_measures_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a a a", "a a a a", "x y z\x0bq", "l\nl\n l\n\n\nl", "|" * 9, "a b c " * 4000]
    texts += ["".join(rng.choices(["a", "b", "é", "#", " ", " ", "\n", "\r"], k=rng.randint(1, 200))) for _ in range(200)]
    got = quality_rules.text_measures(documents(spark, texts)).drop("text").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: measures(t) for i, t in enumerate(texts)}


def test_rules_keep_prose_whatever_their_order(spark):
    rng = random.Random(6)
    prose = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(90))
    bad = [None, "", "too short", "again and again " * 30, prose.replace(" ", " | "), prose.upper(),
           re.sub(r" \w+", " 12345", prose), (prose[:60] + "\n") * 9, prose.replace(" ", "")[:400]]
    docs = documents(spark, [prose, *bad, prose])
    judged = quality_rules.judge(docs)
    assert {r.doc_id for r in judged.collect() if r.kept} == {0, len(bad) + 1}
    rules, figures = quality_rules.rejections(), quality_rules.text_measures(docs)
    for order in (list(rules), list(rules)[::-1]):
        kept = figures.where(quality_rules.no_rejection(rules, order))
        assert {r.doc_id for r in kept.collect()} == {0, len(bad) + 1}
    assert quality_rules.judge(documents(spark, [])).collect() == []


def test_rules_that_reject_most_per_second_come_first(spark):
    figures = quality_rules.text_measures(documents(spark, ["a b"] * 50 + ["# b"]))
    rules = quality_rules.rejections()
    chosen = {name: rules[name] for name in ("repeated lines", "short")}
    assert quality_rules.by_yield(figures, chosen) == ["short", "repeated lines"]
