import random

import numpy as np
import pytest

from ledgerlake.llm import masked_lm
from ledgerlake.llm.masked_lm import contexts, masked_places, score_likelihood
from ledgerlake.llm.text import LETTERS, Block


def test_contexts_stop_at_the_ends_of_a_text():
    found = contexts(np.array([5, 6, 7, 8]), np.array([0, 3, 3, 4]))
    assert found.tolist() == [[2048, 2048, 6, 7], [2048, 5, 7, 2048], [5, 6, 2048, 2048], [2048] * 4]


def test_rounds_divide_all_places_among_them(prose):
    opening = prose(0, 40)
    words, first = Block.of([f"{opening} {prose(i, 5)}" for i in range(1, 201)] + ["", "one"]).tokens(LETTERS)
    for rounds in (1, 2, 5):
        places = [masked_places(words, first, turn, rounds) for turn in range(rounds)]
        assert sorted(np.concatenate(places)) == list(range(len(words)))
        assert all(set(p % 45) == set(range(45)) for p in places)


def test_parameters_are_averaged_by_words_learned_from(documents):
    docs = documents(["sun moon star " * 10, "fox hill " * 5]).repartitionByRange(2, "doc_id")
    vocabulary, _ = masked_lm.count_vocabulary(docs)
    start = masked_lm.MaskedModel.start(vocabulary.counts)
    both, first, second = (masked_lm._average(part, vocabulary, start, 0, 1, 0.1).p
                           for part in (docs, docs.where("doc_id = 0"), docs.where("doc_id = 1")))
    for name in both:
        assert both[name] == pytest.approx(0.75 * first[name] + 0.25 * second[name], abs=1e-5)
    assert np.abs(first["word_bias"] - second["word_bias"]).max() > 0.05


def test_sentences_in_order_are_likelier_than_shuffled_ones(documents):
    draw, rows = random.Random(0), []
    cycle = ["red", "fox", "runs", "over", "green", "hill", "after", "rain"]
    for i in range(1500):
        at = draw.randrange(8)
        rows.append((i, " ".join(cycle[(at + j) % 8] for j in range(40))))
    for i in range(50):
        words = rows[i][1].split()
        draw.shuffle(words)
        rows.append((5000 + i, " ".join(words)))
    rows += [(9000, None), (9001, ""), (9002, "?!"), (None, "fox"), (9003, "fox runs"), (9003, "fox runs")]
    found = score_likelihood(documents(rows, n_words=1, log_likelihood=2).repartition(3)).collect()
    assert len(found) == len(rows)
    mean = lambda low, high: np.mean([r.mean_log_likelihood for r in found if low <= (r.doc_id or -1) < high])
    assert mean(0, 1500) > mean(5000, 5050) + 0.5
    assert all((r.n_words, r.log_likelihood, r.mean_log_likelihood) == (0, 0, None)
               for r in found if r.doc_id in (9000, 9001, 9002))


@pytest.mark.parametrize("common", [masked_lm.COMMON, 1])
def test_rare_words_of_one_class_score_by_their_own_counts(documents, monkeypatch, common):
    monkeypatch.setattr(masked_lm, "COMMON", common)
    names = [f"rare{i}" for i in range(2000)]
    part = Block.of([" ".join(names)]).tokens(LETTERS)[0] % np.uint64(masked_lm.SHARED)
    often, once = (names[i] for i in np.flatnonzero(part == part[0])[:2])
    frequent = " ".join(f"word{i}" for i in range(masked_lm.CLASSES - masked_lm.SHARED))
    found = {r.doc_id: r.log_likelihood for r in score_likelihood(
        documents([(0, frequent)] * 10 + [(1, often)] * 8 + [(2, once)])).collect()}
    assert found[1] - found[2] == pytest.approx(np.log(8), abs=1e-4)


def test_empty_table(documents):
    assert score_likelihood(documents(["a"]).limit(0)).count() == 0
