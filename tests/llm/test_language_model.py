"""The backoff model against a plain one in memory."""

import math
import random
from collections import Counter, defaultdict

import pytest

from roadgauge.llm import language_model
from roadgauge.llm.language_model import discounts, score_texts, train

END = None


class PlainKatz:
    """The same estimates, with dictionaries: p(word | history), shortening the history where it must."""

    def __init__(self, texts, order):
        self.order, self.counts = order, [Counter() for _ in range(order + 1)]
        for text in texts:
            words = [*text.lower().split(), END]
            for n in range(1, order + 1):
                self.counts[n].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
        self.total = sum(self.counts[1].values())
        self.factors = [None, *[discounts(Counter(c.values())) for c in self.counts[1:]]]
        self.unknown = max(1 - sum(self.mass(g) for g in self.counts[1]) / self.total, 0.5 / (self.total + 1))
        self.followers = defaultdict(list)
        for counts in self.counts[2:]:
            for gram in counts:
                self.followers[gram[:-1]].append(gram[-1])

    def mass(self, gram):
        count = self.counts[len(gram)][gram]
        return count * (self.factors[len(gram)][count - 1] if count <= 5 else 1.0)

    def p(self, history, word):
        gram = (*history, word)
        if not history:
            return self.mass(gram) / self.total if gram in self.counts[1] else self.unknown
        if history not in self.followers:
            return self.p(history[1:], word)
        of, mass = self.counts[len(history)][history], sum(self.mass((*history, w)) for w in self.followers[history])
        kept = min(1.0, (of - 0.5) / mass)
        if gram in self.counts[len(gram)]:
            return self.mass(gram) * kept / of
        left = max(1 - sum(self.p(history[1:], w) for w in self.followers[history]), self.unknown)
        return (1 - kept * mass / of) / left * self.p(history[1:], word)

    def score(self, text):
        words = [*text.lower().split(), END]
        return sum(math.log10(self.p(tuple(words[max(0, i - self.order + 1):i]), w)) for i, w in enumerate(words))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_model(spark, order):
    pick = random.Random(order)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(40)], k=pick.randint(0, 30))) for _ in range(300)]
    plain = PlainKatz(texts[:200], order)
    docs = spark.createDataFrame(list(enumerate(texts + ["never seen words", "W1 w2 W3"])), "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(docs, train(docs.where("doc_id < 200"), order), order).collect()}
    for i, text in enumerate([*texts, "never seen words", "W1 w2 W3"]):
        assert found[i] == pytest.approx(plain.score(text), rel=1e-5), text
    for history in random.Random(1).sample(sorted(h for h in plain.followers if END not in h), 20) if order > 1 else ():
        everything = sum(plain.p(history, w) for (w,) in plain.counts[1]) + plain.p(history, "?")
        assert everything == pytest.approx(1, abs=0.02)


def test_no_documents(spark):
    docs = spark.createDataFrame([(1, None), (2, "a word")], "doc_id long, text string")
    scores = {r.doc_id: r for r in score_texts(docs, train(docs.limit(0))).collect()}
    assert scores[1].n_tokens == 1 and scores[2].n_tokens == 3 and all(math.isfinite(r.score) and r.n_known == 0 for r in scores.values())


def test_parts_follow_the_amount_of_text(spark, monkeypatch):
    docs = spark.range(1000).selectExpr("id AS doc_id", "repeat('word ', 20) AS text")
    monkeypatch.setattr(language_model, "PART", 1000)
    assert {language_model.parts_for(docs.repartition(n)) for n in (1, 50)} == {100}
