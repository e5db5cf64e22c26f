"""The network's gradient, held-out accuracy on made-up sentences, and odd rows."""

from __future__ import annotations

import inspect
import random

import numpy as np
import pytest

from visit_analytics.llm import masked_lm as M


def test_probabilities_sum_to_one():
    network = M.Network.fresh(1)
    rng = np.random.default_rng(2)
    network.classes += rng.normal(0, 1, network.classes.shape).astype(np.float32)
    network.members += rng.normal(0, 1, network.members.shape).astype(np.float32)
    words = np.arange(M.SIZE)
    around = [np.full(M.SIZE, k) for k in (3, 700, M.PADDING, 5)]
    assert abs(np.exp(network.log_likelihood(words, around)).sum() - 1) < 1e-3


def test_a_step_follows_the_gradient():
    rng = np.random.default_rng(3)
    network = M.Network.fresh(4)
    for a in network.arrays()[1:]:
        a += rng.normal(0, 0.5, a.shape).astype(np.float32)
    words, around = rng.integers(0, M.SIZE, 50), [rng.integers(0, M.SIZE, 50) for _ in M.OFFSETS]
    before = network.log_likelihood(words, around).mean()
    old = [a.astype(np.float64).copy() for a in network.arrays()]
    network.learn(words, around, 1e-2)
    moved = sum(((a - b) ** 2).sum() for a, b in zip(network.arrays(), old)) / 1e-2
    gained = network.log_likelihood(words, around).mean() - before
    # For a small step the gain is the squared gradient times the rate.
    assert abs(gained / moved - 1) < 0.1


def sentence(rng: random.Random) -> str:
    """A made-up sentence in which each word depends on its neighbours."""
    k, words = rng.randrange(40), []
    for _ in range(60):
        words.append(f"w{k}")
        k = (k * 3 + rng.choice([1, 2])) % 40
    return " ".join(words)


def test_rounds_learn_from_every_position(spark, monkeypatch):
    defaults = {k: p.default for k, p in inspect.signature(M.score_documents).parameters.items()}
    turns = []
    monkeypatch.setattr(M, "train_round", lambda numbered, network, turn, share, rate: turns.append((turn, share)) or network)
    df = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    for rounds in (1, 2, defaults["rounds"]):
        turns.clear()
        M.score_documents(df, rounds=rounds)
        learnt = np.concatenate([M.positions_of_round(np.arange(1000), turn, share) for turn, share in turns])
        assert sorted(learnt) == list(range(1000))


@pytest.mark.parametrize("settings", [{}, {"share": 2, "rounds": 6}])
def test_held_out_sentences_beat_shuffled_ones(spark, settings):
    rng = random.Random(6)
    rows = [(k, sentence(rng)) for k in range(1500)]
    held_out = [sentence(rng) for _ in range(50)]
    shuffled = [" ".join(rng.sample(t.split(), 60)) for t in held_out]
    # The documents to judge are scored by a model that hardly sees them.
    rows += [(10_000 + k, t) for k, t in enumerate(held_out)] + [(20_000 + k, t) for k, t in enumerate(shuffled)]
    df = spark.createDataFrame(rows + [(-1, None), (-2, ""), (-3, "alone")], "doc_id long, text string").repartition(3)
    scores = {r.doc_id: r for r in M.score_documents(df, **settings).collect()}
    wins = sum(scores[10_000 + k].per_word > scores[20_000 + k].per_word for k in range(50))
    assert wins >= 48
    assert scores[-1].log_likelihood == scores[-2].log_likelihood == 0 and scores[-3].n_words == 1
    assert all(r.log_likelihood <= 0 for r in scores.values())


@pytest.mark.parametrize("held", [0, 50_000])
def test_words_that_share_a_number_have_their_own_probability(spark, monkeypatch, held):
    monkeypatch.setattr(M, "HELD", held)
    # Made-up words: enough frequent ones to take all numbers, and rare ones that fall on one shared number.
    frequent = " ".join(f"f{k}" for k in range(M.SIZE)) + " "
    real, odd = [w for w in (f"r{k}" for k in range(500)) if M.hash64(w.encode()) % M.HASHED == 0][:2]
    rows = [(k, frequent * 10) for k in range(3)] + [(10 + k, real) for k in range(8)] + [(20, odd), (21, f"{odd}{real}")]
    scores = {r.doc_id: r for r in M.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), rounds=1).collect()}
    assert len(scores) == len(rows)
    assert scores[10].log_likelihood == scores[17].log_likelihood
    assert abs(scores[10].log_likelihood - scores[20].log_likelihood - np.log(8)) < 1e-5


def test_empty_table(spark):
    assert M.score_documents(spark.createDataFrame([], "doc_id long, text string"), rounds=1).count() == 0
