"""The window network: exact gradients, better than word frequencies, and texts in order score above shuffled ones."""

import random

import numpy as np
import pyarrow as pa

from tickstream.llm import masked_lm as lm


def chain(rng, length):
    """Invented text in which each word mostly follows from the one before."""
    word, words = rng.randrange(50), []
    for _ in range(length):
        words.append(f"w{word}")
        word = (word * 7 + 3 + rng.randrange(2)) % 50
    return words


def test_held_out_texts(documents):
    rng = random.Random(1)
    table = documents([(i, " ".join(chain(rng, 300))) for i in range(600)] + [(None, None), (700, "")])
    vocabulary = lm.count_words(table)
    network = lm.train_network(table, vocabulary)
    fresh = [chain(rng, 200) for _ in range(40)]
    mixed = [rng.sample(words, len(words)) for words in fresh]
    rows = [(i, " ".join(words)) for i, words in enumerate(fresh + mixed)] + [(100, None), (101, ""), (101, ""), (102, "one")]
    found = {r.doc_id: r for r in lm.score_documents(documents(rows), vocabulary, network).collect()}
    natural, shuffled = (np.mean([found[i].mean_log_likelihood for i in ids]) for ids in (range(40), range(40, 80)))
    assert natural > -np.log(50) + 1 and natural > shuffled + 1
    assert (found[100].n_words, found[100].log_likelihood, found[100].mean_log_likelihood) == (0, 0.0, None) == (
        found[101].n_words, found[101].log_likelihood, found[101].mean_log_likelihood)
    assert found[102].n_words == 1 and found[102].log_likelihood < 0


def invented_vocabulary(rng, words=5000):
    return lm.order_words(1 + np.floor(20_000 / np.arange(1, words + 1)).astype(np.int64)[rng.permutation(words)])


def by_hand(network, vocabulary, near, place):
    """The probability of the word at ``place``: its class by a softmax, then one half after the other."""
    hidden = np.tanh(np.concatenate([network["embedding"][i] for i in near]) @ network["inner"] + network["inner_bias"])
    scores = np.exp(hidden @ network["outer"] + network["outer_bias"])
    own = max(c for c in range(lm.CLASSES) if vocabulary.first[c] <= place)
    low, high, result = int(vocabulary.first[own]), int(vocabulary.first[own + 1]), scores[own] / scores.sum()
    depth = (high - low - 1).bit_length()
    while high - low > 1:
        left = (high - low - 1).bit_length()
        middle = low + 2 ** (left - 1)
        row = middle if middle < lm.OWN_HALVINGS else lm.OWN_HALVINGS + int(lm.mix(np.array([middle], np.uint64))[0]) % lm.SHARED_HALVINGS
        shift = hidden[:lm.TURNING] @ network["halving"][row] if left > depth - 3 or left == 1 else 0
        right = 1 / (1 + np.exp(-vocabulary.odds[middle] - shift))
        result *= right if place >= middle else 1 - right
        low, high = (middle, high) if place >= middle else (low, middle)
    return result


def test_probabilities_equal_a_plain_loop_and_sum_to_one():
    rng = np.random.default_rng(3)
    vocabulary = invented_vocabulary(rng)
    network = {name: rng.normal(0, 0.3, shape) for name, shape in lm.SHAPES.items()}
    near, places = np.tile(rng.integers(0, lm.EDGE + 1, len(lm.SIDES)), (5000, 1)), np.arange(5000)
    found = np.exp(lm._log_probabilities(network, near, lm._targets(vocabulary, places)))
    assert abs(found.sum() - 1) < 1e-5
    for place in [*range(100), *rng.integers(0, 5000, 100), 4999]:
        assert np.isclose(found[place], by_hand(network, vocabulary, near[0], place), rtol=1e-5)


def test_without_training_words_have_their_corpus_share():
    counts = np.random.default_rng(5).zipf(1.3, 300).clip(1, 10_000)
    vocabulary = lm.order_words(counts)
    network = {name: np.zeros(shape) for name, shape in lm.SHAPES.items()}
    places = vocabulary.place.astype(np.int64)
    target = lm._targets(vocabulary, places)
    found = np.exp(lm._log_probabilities(network, np.zeros((300, len(lm.SIDES)), int), target))
    mass = np.bincount(target.classes, counts, lm.CLASSES)
    assert np.allclose(found, counts / mass[target.classes] / lm.CLASSES, rtol=1e-5)
    assert np.allclose(found, [by_hand(network, vocabulary, [0] * len(lm.SIDES), place) for place in places], rtol=1e-5)


def test_swapped_rare_words_change_the_score(documents):
    rng = random.Random(4)
    table = documents([(i, " ".join([*chain(rng, 40), f"rare{i}", *chain(rng, 5), f"seldom{i}", *chain(rng, 40)])) for i in range(400)])
    vocabulary = lm.count_words(table)
    network = lm.train_network(table, vocabulary)
    assert len(vocabulary.place) >= 4 * 800
    changed = 0
    for i in range(200):
        words = chain(rng, 20)
        one, other = ([*words[:7], a, *words[7:13], b, *words[13:]] for a, b in [(f"rare{i}", f"seldom{i}"), (f"seldom{i}", f"rare{i}")])
        scores = [lm.word_log_probabilities(network, vocabulary, pa.array([" ".join(x)]))[0].sum() for x in (one, other)]
        changed += abs(scores[0] - scores[1]) > 1e-6
    assert changed >= 198


def test_gradients_equal_differences():
    rng = np.random.default_rng(2)
    vocabulary = invented_vocabulary(rng)
    network = {name: value.astype(float) for name, value in lm.initial_network().items()}
    network["halving"] += rng.normal(0, 0.3, network["halving"].shape)
    near, target = rng.integers(0, lm.EDGE + 1, (30, len(lm.SIDES))), lm._targets(vocabulary, rng.integers(0, 5000, 30))

    def loss():
        return -float(np.mean(lm._log_probabilities(network, near, target)))
    slopes = lm._gradients(network, near, target)
    for name, at in [("embedding", (near[3, 1], 2)), ("inner", (5, 6)), ("inner_bias", (4,)), ("outer", (7, int(target.classes[0]))),
                     ("outer_bias", (int(target.classes[1]),)), ("halving", (int(target.row[0]), 3)), ("halving", (int(target.row[-1]), 7))]:
        network[name][at] += 1e-5
        up = loss()
        network[name][at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - slopes[name][at]) < 1e-6
        network[name][at] += 1e-5


def test_batches_do_not_change_scores_and_no_rows_are_fine(documents):
    empty = documents([])
    vocabulary = lm.count_words(empty)
    network = lm.train_network(empty, vocabulary)
    assert lm.score_documents(empty, vocabulary, network).count() == 0
    texts = ["a b c", None, "d", "e f"]
    together = lm.word_log_probabilities(network, vocabulary, pa.array(texts))[0]
    apart = np.concatenate([lm.word_log_probabilities(network, vocabulary, pa.array([t]))[0] for t in ("a b c", "d", "e f")])
    assert np.allclose(together, apart)
