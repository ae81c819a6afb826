"""The toxicity classifier on texts made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from shoptrail.llm import toxicity

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra") for b in ("dor", "fen", "gil", "sut", "tam")]


def made_up(n, seed):
    """Texts of common words; every fourth holds an insult with an ending of its own and is toxic."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = rng.choice(WORDS, rng.integers(5, 60)).tolist()
        if i % 4 == 0:
            words.insert(int(rng.integers(0, len(words))), "Zwurk" + "".join(rng.choice(list("aeiou"), 3)))
        rows.append((" ".join(words), i % 4 == 0))
    return rows


def test_unseen_words_are_known_by_their_letters(spark):
    model = toxicity.train(spark.createDataFrame(made_up(400, 1), "text string, toxic boolean").repartition(5))
    asked = made_up(200, 2)
    docs = spark.createDataFrame([(i, text, "clash", 1.0) for i, (text, _) in enumerate(asked)], "doc_id long, text string, key string, score double")
    got = {r.key: r.score for r in toxicity.score(docs, model).collect()}
    right = [(got[i] >= toxicity.TOXIC_FROM) == toxic for i, (_, toxic) in enumerate(asked)]
    assert np.mean(right) >= 0.98


def test_odd_texts_are_scored(spark):
    model = toxicity.train(spark.createDataFrame(made_up(400, 1), "text string, toxic boolean"))
    long_text = " ".join(WORDS * 20_000)
    texts = [None, "", " \n", "?!", "ba", long_text, long_text + " zwurkaaa"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "badeor"), (None, "badeor"), (1, "")], "doc_id long, text string")
    rows = toxicity.score(docs, model).collect()
    got = {r.key: r.score for r in rows}
    assert len(rows) == 10 and all(0 <= r.score <= 1 for r in rows)
    assert got[0] == got[1] == got[2] == got[3] < 0.5 and got[5] < toxicity.TOXIC_FROM <= got[6]


def test_a_single_class_or_no_rows_give_a_constant(spark):
    docs = spark.createDataFrame([(1, "badfen"), (2, None)], "doc_id long, text string")
    for rows, want in (([], 0.5), ([("x", False)] * 8, 0.1), ([("x", True)] * 8, 0.9)):
        model = toxicity.train(spark.createDataFrame(rows, "text string, toxic boolean"))
        assert [round(r.score, 6) for r in toxicity.score(docs, model).collect()] == [want] * 2
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_gram_counts_equal_plain_python(spark):
    rows = [("Ab  ab!", True), ("abab", False), ("ab", False), ("ab", False), (None, True), ("", False)]
    want = {}
    for text, toxic in rows:
        plain = " ".join("".join(c if c.isalnum() else " " for c in (text or "").lower()).split())
        plain = f" {plain} "
        for gram in {plain[i : i + n] for n in toxicity.LENGTHS for i in range(len(plain) - n + 1)}:
            want.setdefault(gram, [0, 0])[0 if toxic else 1] += 1
    got = toxicity.count_grams(spark.createDataFrame(rows, "text string, toxic boolean").coalesce(1))
    assert sorted((r.toxic, r.other) for r in got.collect()) == sorted(map(tuple, want.values()))


def test_labels_of_the_held_out_third_are_not_read(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(60)] + [(None, "no key"), (7, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(3, 0), (5, None), (None, 1)], "doc_id long, toxic int")
    held = {r.doc_id for r in docs.where(toxicity.held_out(F.col("doc_id"))).collect()}
    seen = {r.text: r.toxic for r in toxicity.labelled_texts(docs, labels).collect()}
    assert 0 < len(held) < 40
    assert {k: v for k, v in seen.items() if k} == {f"text {i}": i % 2 == 1 for i in range(60) if i not in held}
