"""Backoff scores against a plain model of the same texts, held in dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import jobs, language_model
from strata.sources.tables import work_dir
from tests.conftest import folder
from tests.llm.test_operators import ODD, docs


class PlainModel:
    """Katz backoff over n-grams as tuples; a text's first history is all None."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {n: Counter(g for t in texts for g in self.grams(t, n)) for n in range(1, order + 1)}
        self.slopes = {n: self.slope(c) for n, c in self.counts.items()}
        self.follow = {}
        for n, counts in self.counts.items():
            for gram, count in counts.items():
                self.follow.setdefault((n, gram[:-1]), {})[gram[-1]] = count

    @staticmethod
    def tokens(text):
        return [*(text or "").lower().split(), "\n"]

    def grams(self, text, n):
        words = [None] * (n - 1) + self.tokens(text)
        return [tuple(words[k : k + n]) for k in range(len(words) - n + 1)]

    @staticmethod
    def slope(counts):
        often = Counter(c for c in counts.values() if c <= language_model.FITTED)
        if len(often) < 2:
            return -2.0
        r, n = np.array(sorted(often)), np.array([often[k] for k in sorted(often)], float)
        return float(np.clip(np.polyfit(np.log(r), np.log(n), 1, w=np.sqrt(n))[0], -5, -1.1))

    def discounted(self, count, n):
        return count * (1 + 1 / count) ** (self.slopes[n] + 1)

    def probability(self, history, word):
        """Of the word after up to order - 1 words; None as a word is the class of unknown ones."""
        n = len(history) + 1
        seen = self.follow.get((n, history))
        if not seen:
            return 1.0 if n == 1 else self.probability(history[1:], word)
        total = sum(seen.values())
        if word in seen:
            return self.discounted(seen[word], n) / total
        free = 1 - sum(self.discounted(c, n) for c in seen.values()) / total
        if n == 1:
            return free
        lower = 1 - sum(self.probability(history[1:], w) for w in seen)
        return free / lower * self.probability(history[1:], word)

    def score(self, text):
        return sum(math.log10(self.probability(g[:-1], g[-1])) for g in self.grams(text, self.order))


def made_up_texts(count=60):
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.8))}" for _ in range(400)]
    return [(i, " ".join(rng.choices(words, k=rng.randrange(0, 40)))) for i in range(count)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_model(spark, monkeypatch, order):
    """Also with many chunks and table partitions; the plain model's probabilities sum to 1 after every history."""
    monkeypatch.setattr(language_model, "PARTITION", 200)
    rows = made_up_texts() + [(100, None), (101, ""), (102, "Unseen WORDS w1"), (102, "Unseen WORDS w1"), (None, "w1 w2")]
    learned = [t for i, t in rows if i is not None and i % 5]
    model = PlainModel(learned, order)
    vocabulary = [w for (w,) in model.counts[1]]
    for n, history in model.follow:
        assert math.isclose(sum(model.probability(history, w) for w in [*vocabulary, "unknown word"]), 1, abs_tol=1e-9)
    found = language_model.score_texts(docs(spark, rows), F.col("doc_id") % 5 != 0, work_dir(spark), order, chunk=150).collect()
    counts, tokens = model.counts[1], sum(model.counts[1].values())
    expected = []
    for i, text in rows:
        seen = [counts[(w,)] for w in PlainModel.tokens(text)]
        base = sum(math.log10((c + 0.1) / (tokens + 0.1 * (len(counts) + 1))) for c in seen)
        expected.append((-1 if i is None else i, len(seen), sum(c > 0 for c in seen), tokens, base, model.score(text)))
    got = sorted((-1 if r.doc_id is None else r.doc_id, *tuple(r)[1:]) for r in found)
    assert len(got) == len(expected)
    for a, b in zip(got, sorted(expected)):
        assert a[:4] == b[:4] and np.allclose(a[4:], b[4:], atol=1e-6)


def test_scores_without_texts_to_learn_from(spark):
    none = language_model.score_texts(docs(spark, ODD), F.lit(None).cast("boolean"), work_dir(spark)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.score) for r in none) == [(1, 0, 0, 0.0)] * 3 + [(2, 0, 0, 0.0)] * 4
    assert language_model.score_texts(docs(spark, []), F.lit(True), work_dir(spark)).count() == 0


def test_held_out_documents_are_more_likely_than_by_single_words(spark):
    found = jobs.document_scores(spark, folder("sf0.01")).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > found[1]
