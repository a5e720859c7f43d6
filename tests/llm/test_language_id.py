"""Language profiles against a plain sum of vectors, and predictions for texts that were not learned from."""

from __future__ import annotations

import random

import numpy as np

from hrlens.llm import language_id
from hrlens.llm.language_id import learn_languages, profiles, with_language

SYLLABLES = {"aa": "ka ri to na sho mi", "bb": "str ung eit sch ber ß", "cc": "eau oi què ment tion ai", "dd": "\u043f\u0440\u0438 \u0441\u0442\u043e \u043d\u0435 \u0432\u0430"}


def invented_text(pick, language):
    """A made-up text from a language's own syllables and some that all languages have."""
    parts = SYLLABLES[language].split() * 2 + ["an", "de", "in"]
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(pick.randint(5, 60))).capitalize() + "."


def plain_profile(text):
    codes = [ord(c) if c.isalpha() else 0 for c in " " + text.lower() + " "]
    vectors = {code: language_id._letter_vectors(np.array([code]))[0] for code in set(codes) | {0}}
    total = np.zeros(language_id.DIMENSIONS)
    for a, b, c in zip(codes, codes[1:], codes[2:]):
        if b:
            total += np.roll(vectors[a], 2).astype(int) * np.roll(vectors[b], 1) * vectors[c]
    return total


def test_profiles_are_sums_of_bound_letters(monkeypatch):
    pick = random.Random(1)
    texts = [invented_text(pick, pick.choice("abcd") * 2) for _ in range(40)] + ["", "...", "a", "x1y", "\U00020000\u4e2d \u6587", "ABC abc"]
    want = np.array([plain_profile(text) for text in texts])
    for blocks, triples in ((128, 4096), (3, 7)):
        monkeypatch.setattr(language_id, "BLOCK_TEXTS", blocks)
        monkeypatch.setattr(language_id, "TRIPLES", triples)
        assert (profiles(texts, np.arange(len(texts)), len(texts)) == want).all()
        owners = np.arange(len(texts)) % 3
        assert (profiles(texts, owners, 3) == [want[owners == i].sum(axis=0) for i in range(3)]).all()


def test_predicts_texts_it_has_not_seen(spark):
    pick = random.Random(2)
    rows = [(i, invented_text(pick, name), name, "clash") for i, name in enumerate(pick.choices(["aa", "bb", "cc", "dd"], [20, 2, 2, 1], k=900))]
    odd = [(-1, None, "aa", "x"), (-2, "", "bb", "x"), (-3, " 12, 34!\n", "cc", "x"), (-4, "ka" * 700_000, None, "x"), (-5, "und", None, "x")]
    table = spark.createDataFrame(rows + odd, "id long, text string, lang string, score string").repartition(6)
    found = with_language(table, learn_languages(table.where("id % 4 <> 0"))).drop("text").collect()
    assert len(found) == len(rows + odd)
    got = {row.id: row for row in found}
    unseen = [i for i, *_ in rows if i % 4 == 0]
    assert sum(got[i].lang_pred == got[i].lang for i in unseen) >= 0.98 * len(unseen)
    assert all(0 <= row.score <= 1 for row in found)
    assert [(got[i].lang_pred, got[i].score) for i in (-1, -2, -3)] == [("und", 0.0)] * 3
    assert got[-4].lang_pred == "aa"


def test_the_most_frequent_languages_are_learned(spark):
    rows = [("ka ri", "aa")] * 3 + [("str ung", "bb")] * 2 + [("eau", "cc")] * 2 + [("12", "dd")] * 9 + [(None, "ee")] * 9
    table = spark.createDataFrame(rows, "text string, lang string")
    assert learn_languages(table, languages=3).names == ["aa", "bb"]
    nothing = learn_languages(table.limit(0))
    assert nothing.names == []
    assert {row.lang_pred for row in with_language(table, nothing).collect()} == {"und"}
    assert with_language(table.limit(0), learn_languages(table)).collect() == []
