"""Operators with exact results, against brute force on small rows with odd ones among them."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from marketlake.llm import bpe, decontamination, embedding_dedup, line_dedup, repeated_spans, simhash

SCHEMA = "doc_id long, text string, marks string, n long"


def rows(texts):
    """Documents with two more columns whose names the operators use inside."""
    return [(i, t, "x", 7) for i, t in enumerate(texts)]


def words(rng, n, letters="abcdefgh"):
    return [" ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(rng.randint(4, 9))) for _ in range(n)]


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(1)
    base = " ".join(words(rng, 60))
    texts = [None, "", " \t", "one", "ONE", "é É", *words(rng, 40), base, base.upper()]
    texts += [base.replace(w, w + "x", 1) for w in base.split()[::9]]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows(texts), SCHEMA)).collect()}

    def bits(text):
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(tokens[i:i + 4]) for i in range(max(len(tokens) - 3, 1))] if tokens else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    codes = list(map(bits, texts))
    assert [got[i].bits % 2**64 for i in range(len(texts))] == codes
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if (codes[a] ^ codes[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == smallest_reachable(range(len(texts)), links)


def test_crowded_trie_subtrees_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE_ROWS", 3)
    codes = sorted({0} | {1 << a | 1 << b for a in range(0, 60, 7) for b in range(0, 60, 5)})
    frame = spark.createDataFrame([(k, c) for k, c in enumerate(codes)], "id long, bits long")
    linked = [(r.a, r.b) for r in simhash.near_fingerprints(frame, 4).collect()]
    assert set(smallest_reachable(range(len(codes)), linked).values()) == {0}


@pytest.mark.parametrize("short_items", [[], ["ka", "of lo", "x1 and mi", "mi ka lo of the"]])
def test_benchmark_passages_equal_brute_force(spark, short_items):
    rng = random.Random(2)
    pool = "the of and ka lo mi ÉTÉ x1".split()
    items = [" ".join(rng.choices(pool, k=n)) for n in (3, 9, 10, 11, 25, 40)] + [None, "...", ""]
    texts = [None, "", "!?", "the"] + [" ".join(rng.choices(pool, k=80)) for _ in range(12)]
    texts += [f"zz, {items[4]} zz; {items[0].upper()}", items[3], items[5].replace(" ", ". ")]
    items += [items[4], *short_items]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = {}
    for d, text in enumerate(texts):
        own, hit, found = split.findall((text or "").translate(lower)), set(), set()
        for i, item in enumerate(items):
            passage = split.findall((item or "").translate(lower))
            size = min(10, len(passage))
            windows = {tuple(passage[k:k + size]) for k in range(len(passage) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(str(i))
        expected[d] = (len(own), len(hit), sorted(found))
    got = decontamination.contamination(
        spark.createDataFrame(rows(texts), SCHEMA), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got.collect()} == expected


def test_later_copies_of_line_passages_go(spark):
    rng = random.Random(3)
    passage = "\n".join(words(rng, 12))
    own = ["\n".join(words(rng, 5)) for _ in range(4)]
    twice = "\n".join(words(rng, 12))
    texts = [None, "", f"{own[0]}\n{passage}", f"{own[1]}\n\n{passage}\n{own[2]}", passage, f"{twice}\n{twice}",
             "short line\nshort line", f"{passage}\nnew end"]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert got == {0: None, 1: "", 2: texts[2], 3: f"{own[1]}\n\n{own[2]}", 4: "", 5: twice, 6: texts[6], 7: "new end"}


def test_gapless_repetition_leaves_one_copy(spark):
    """Long rows of equal or alternating lines, and the same rows with a shared passage behind them."""
    rng = random.Random(8)
    line, pair, tail = "one and the same line", "first of the two\nsecond of the two", "\n".join(words(rng, 15))
    texts = ["\n".join([line] * 30_000), "\n".join(["head", *[line] * 50, tail]), "\n".join([line] * 90 + [tail, "end"]),
             "\n".join([pair] * 20_000)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert got == {0: line, 1: f"head\n{tail}", 2: "end", 3: pair}


def test_repeated_spans_equal_brute_force(spark, monkeypatch):
    rng, depth = random.Random(4), 40
    shared = "".join(rng.choices("abcé ", k=300))
    texts = [None, "", "ab" * 90, "a" * depth, shared, shared[50:], "x" + shared[:120] + "y" + shared[90:200],
             *("".join(rng.choices("abcd", k=rng.randint(1, 300))) for _ in range(10))]
    raw = [(t or "").encode() for t in texts]
    starts = Counter(t[k:k + depth] for t in raw for k in range(len(t) - depth + 1))
    expected = {}
    for i, text in enumerate(raw):
        covered = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - depth + 1):
            covered[k:k + depth] |= starts[text[k:k + depth]] > 1
        covered = covered[:len(text)]
        runs = int((np.diff(np.append(0, covered.astype(int))) == 1).sum())
        expected[i] = (len(text), int(covered.sum()), runs, bytes(np.frombuffer(text, np.uint8)[~covered]))
    for group_rows in (20_000, 1):      # the second value sends every anchor the way of frequent ones
        monkeypatch.setattr(repeated_spans, "GROUP_ROWS", group_rows)
        got = repeated_spans.remove_repeated_spans(spark.createDataFrame(rows(texts), SCHEMA), depth).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = Tokenizer.from_file(path), random.Random(5)
    texts = [None, "", "  \n", "It's 12 ÉTÉ, don't!", "a<|endoftext|>b", "日本語" * 300, "x́ \x85y\x1cz", "aaaa" * 3000]
    texts += ["".join(rng.choices("etaoinshr", k=n)) for n in (511, 512, 513, 1025, 9000)]
    got = bpe.encode_texts(spark.createDataFrame(rows(texts), SCHEMA), bpe.tokenizer_definition(path))
    for row in got.collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids) == (len(ids), " ".join(map(str, ids)))
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_vector_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(8, 32))
    near = [c + rng.normal(size=32) * s for c in centres for s in (0, 0, 0.05, 0.1, 0.15, 0.2)]
    vectors = [list(map(float, v)) for v in near]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, vectors[0][:16], [2 * x for x in vectors[0]]]
    data = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, vectors[0], None)]
    usable = {i: (label, np.array(v) / np.linalg.norm(v)) for i, v, label in data
              if label is not None and (i < 100 or i in (105, 106))}
    links = [(a, b) for a, b in combinations(usable, 2) if usable[a][0] == usable[b][0]
             and len(usable[a][1]) == len(usable[b][1]) and usable[a][1] @ usable[b][1] >= 0.98]
    degree, groups = Counter(i for link in links for i in link), smallest_reachable([r[0] for r in data], links)
    for bucket_rows in (2048, 2):       # the second value splits every bucket
        monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", bucket_rows)
        frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
        got = embedding_dedup.link_vectors(frame).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (degree[i], groups[i]) for i in groups}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert not simhash.near_duplicates(empty).count()
    assert not decontamination.contamination(empty, items).count()
    assert not line_dedup.drop_repeated_lines(empty).count()
    assert not repeated_spans.remove_repeated_spans(empty).count()
    assert not bpe.encode_texts(empty, bpe.tokenizer_definition()).count()
    assert not embedding_dedup.link_vectors(
        spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count()
