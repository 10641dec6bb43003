"""Operators that learn: held-out accuracy on sample documents, exact parts, and odd rows."""

import math
import re
import time
from collections import Counter

import numpy as np

from marketlake.llm import language, language_model, personal_data, quality
from marketlake.llm.common import corpus_table

ODD = [(1, None), (2, ""), (3, "?! 12"), (4, "\x00"), (5, "that " * 40_000)]


def test_language_of_held_out_documents(spark, lake):
    found = language.document_languages(spark, lake).where("held_out").join(corpus_table(spark, lake, "documents"), "doc_id")
    share = found.selectExpr("avg(int(lang_pred = lang))").first()[0]
    assert share > 0.97


def test_language_of_odd_texts(spark, lake):
    model = language.learn_languages(corpus_table(spark, lake, "documents"))
    texts = spark.createDataFrame(ODD, "doc_id long, text string")
    found = {r.doc_id: r.l for r in texts.select("doc_id", language.identify_language(texts.text, model).alias("l")).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["und"] * 4 + ["en"]
    nothing = language.learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.l.lang_pred for r in texts.select(language.identify_language(texts.text, nothing).alias("l")).collect()} == {"und"}


def test_language_with_little_text_takes_no_other_documents(spark, lake):
    documents = corpus_table(spark, lake, "documents").select("doc_id", "text", "lang")
    rare = spark.createDataFrame([(-1, "ok", "xx"), (-2, "the", "aa")], documents.schema)
    model = language.learn_languages(documents.union(rare))
    found = documents.select("lang", language.identify_language(documents.text, model)["lang_pred"].alias("found"))
    assert {"aa", "xx"} < set(model.languages)
    assert found.selectExpr("avg(int(lang = found))").first()[0] > 0.97
    short = spark.createDataFrame([("he",), ("the",)], "text string")
    guesses = {r[0] for r in short.select(language.identify_language(short.text, model)["lang_pred"]).collect()}
    assert not guesses & {"aa", "xx"}


def test_language_is_learned_from_usable_and_long_texts(spark):
    rows = [(i, None if i % 2 else "12 %", "fi") for i in range(50)] + [(50, "hyvää huomenta kaikille", "fi")]
    rows += [(51, "1 " * 500 + "dobrý den všem " * 100, "cs"), (52, "good morning to all", "en")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(labelled, texts_per_language=1, symbols_per_language=400)
    assert sorted(model.languages) == ["cs", "en", "fi"]
    found = labelled.where("doc_id >= 50").select("lang", language.identify_language(labelled.text, model)["lang_pred"])
    assert all(lang == guess for lang, guess in found.collect())


def test_quality_of_held_out_documents(spark, lake):
    found = quality.document_quality(spark, lake).where("held_out").join(corpus_table(spark, lake, "labels"), "doc_id")
    assert found.selectExpr("avg(int(predicted = quality))").first()[0] > 0.95


def test_quality_without_labels_and_of_odd_texts(spark):
    texts = spark.createDataFrame(ODD, "doc_id long, text string")
    assert {r.score for r in quality.score_quality(texts, None).collect()} == {0.5}
    model = quality.fit([quality.passage_features([t])[0] for t in (b"good text here", b"!!! ### !!!")] * 20,
                        np.array([1.0, 0.0] * 20))
    scores = {r.doc_id: r.score for r in quality.score_quality(texts, model).collect()}
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores.values()) and scores[1] == scores[2]


def test_language_model_gradients():
    rng = np.random.default_rng(0)
    model = language_model.RecurrentModel(70, hidden=5)
    model.weights = {k: v.astype(float) * (1 if "bias" in k else 4) for k, v in model.weights.items()}
    tokens, starts, used = rng.integers(0, 70 + language_model.ENDINGS, (6, 3)), np.zeros((6, 3), bool), np.ones((6, 3), bool)
    starts[0], starts[3, 1], used[5, 2] = True, True, False
    state = np.zeros((3, 5), np.float32)

    def loss():
        before, _ = model.read(tokens, starts, state)
        return -model.predict(before[used].astype(float), tokens[used])[0].mean()

    gradients, _ = model.learn_window(tokens, starts, used, state)
    for name, weights in model.weights.items():
        place = np.unravel_index(np.abs(gradients[name]).argmax(), weights.shape)
        value = weights[place]
        weights[place] = value + 0.01
        above = loss()
        weights[place] = value - 0.01
        assert abs((above - loss()) / 0.02 - gradients[name][place]) < 1e-4
        weights[place] = value


def test_words_become_narrow_tokens():
    counts = {language_model.END: 2, b"the": 9, b"cat": 3, b"sat": 2}
    vocabulary = language_model.Vocabulary(counts, 2, 5)
    tokens, ids, others = vocabulary.encode(b"The CAT\tsat on\nthe \xc3\x89")
    endings = [2 + word[-1] % language_model.ENDINGS for word in (b"cat", b"sat", b"on", b"\xc3\x89")]
    assert tokens.tolist() == [1, *endings[:3], 1, endings[3], 0] and tokens.dtype == np.uint8
    assert ids.tolist() == [1, 2, 3, -1, 1, -1, 0] and others == [b"on", b"\xc3\x89"]


def test_language_model_chances_equal_plain_softmax():
    rng = np.random.default_rng(1)
    for scale in (1, 300):      # the larger weights are beyond the range of single-precision powers
        model = language_model.RecurrentModel(70, hidden=5)
        w = model.weights = {k: v * (1 if "bias" in k else np.float32(scale)) for k, v in model.weights.items()}
        states, tokens = rng.uniform(-1, 1, (5000, 5)).astype(np.float32), rng.integers(0, 70 + language_model.ENDINGS, 5000)
        found, _ = model.predict(states, tokens)
        for state, token, chance in zip(states.astype(float), tokens, found):
            group = model.classes(token)
            energy = state @ w["class"] + w["class_bias"]
            wanted = energy[group] - np.logaddexp.reduce(energy)
            if token < 70:
                energy = state @ w["word"][group] + w["word_bias"][group]
                wanted += energy[token % language_model.CLASS_WORDS] - np.logaddexp.reduce(energy)
            assert math.isclose(chance, wanted, rel_tol=1e-4, abs_tol=1e-4)


def test_likelihoods_match_counts_and_beat_them(spark, lake):
    documents = corpus_table(spark, lake, "documents").select("doc_id", "text").union(
        spark.createDataFrame([(10**6 + i, t) for i, t in ODD], "doc_id long, text string"))
    got = {r.doc_id: r for r in language_model.log_likelihoods(documents, "doc_id % 10 <> 0", sample=300).collect()}
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [None] for r in documents.collect()}
    counts = Counter(w for i, own in texts.items() if i % 10 for w in own)
    total, distinct = counts.total(), len(counts)
    for i, own in texts.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert math.isclose(got[i].base_score, base, abs_tol=1e-6)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
    held_out = [r for i, r in got.items() if i % 10 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_likelihoods_learn_from_texts_of_any_length(spark):
    # Made-up texts: only long ones hold the second row of words, always in the same order.
    short, long = " ".join(f"a{i}x" for i in range(20)), " ".join(f"b{i}y" for i in range(50))
    rows = [(i, short) for i in range(200)] + [(1000 + i, " ".join([long] * 120)) for i in range(60)] + [(-1, long)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.log_likelihoods(documents, "doc_id >= 0", sample=100).where("doc_id = -1").first()
    assert found.score > 0.7 * found.base_score


def test_patterns_equal_plain_regular_expressions():
    plain = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = np.random.default_rng(1)
    for _ in range(3000):
        text = "".join(rng.choice(list("a1@.+ -(2é"), rng.integers(1, 40)))
        wanted = [(m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, text)
                  if k == 0 or all(int(part) <= 255 for part in m.group().split("."))]
        assert [s for s in personal_data.pattern_spans(text) if s[1] < 2] == sorted(wanted)


def test_field_finds_what_patterns_miss(spark):
    # Made-up numbers: a phone number that runs into a card number defeats both patterns.
    rng = np.random.default_rng(2)
    texts = []
    for k in range(400):
        phone, card = f"+1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}", f"4{rng.integers(10**13, 10**14)}"
        card += next(str(d) for d in range(10) if personal_data.luhn(card + str(d)))
        texts += [f"call {phone} now", f"pay with {card} today", f"page {k} of 900"]
    model = personal_data.learn_field(texts)
    documents = spark.createDataFrame([(1, f"call {phone} {card} now"), (2, None), (3, "page 7 of 900")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents, model).collect()}
    assert (found[1].n_phone, found[1].base) == (0, "") and found[1].spans.endswith("card:23:39")
    assert found[2].spans == found[3].spans == ""


def test_field_adds_nothing_that_overlaps_a_known_span():
    # Made-up addresses, so many that comparing each token with every known span would take minutes.
    text = " ".join(f"10.{i % 256}.{i // 256 % 256}.7" for i in range(40_000))
    model = personal_data.learn_field([text[:2000], "nothing here 12"])
    known = personal_data.pattern_spans(text)
    started = time.perf_counter()
    every_second = known[::2]
    added = personal_data.field_spans([text], [every_second], model, 0.0)[0]
    assert len(known) == 40_000 and time.perf_counter() - started < 60
    taken = np.zeros(len(text), bool)
    for start, _, end in every_second:
        taken[start:end] = True
    assert not any(taken[start:end].any() for start, _, end in added)
