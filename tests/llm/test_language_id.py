"""Language identification: accuracy on held-out rows, and the network's gradients, on rows made up for the test."""

import random
import zlib

import numpy as np
import pytest

from sensecov.llm import language_id as L

SYLLABLES = {"aa": ["ka", "to", "mi", "su", "re"], "bb": ["sch", "ein", "ung", "ver", "ö"], "cc": ["да", "ни", "ко", "ло", "ве"]}
SCHEMA = "doc_id long, text string, lang string, data string, score string"


def sentence(lang, seed, size=20):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(size))


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, sentence(lang := "aabbcc"[i % 3 * 2 :][:2], i), lang, None, None) for i in range(600)]
    odd = [None, "", "12 34!", "· …", sentence("cc", 1, 20000), sentence("bb", 2, 2)]
    rows += [(1000 + i, t, None, None, None) for i, t in enumerate(odd)] + [(None, sentence("aa", 3), "aa", None, None), rows[0]]
    return rows, L.identify_languages(spark.createDataFrame(rows, SCHEMA), sample_documents=60).collect()


def test_held_out_rows_are_named_right(found):
    rows, answers = found
    assert len(answers) == len(rows)
    names = {r[0]: r[2] for r in rows[:600]}
    for r in answers:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1
    tested = [r.lang_pred == names[r.doc_id] for r in answers if r.held_out and r.doc_id in names]
    assert len(tested) > 100 and sum(tested) >= 0.98 * len(tested)


def test_odd_texts(found):
    named = {r.doc_id: (r.lang_pred, r.score) for r in found[1]}
    assert all(named[i] == ("und", 0.0) for i in range(1000, 1004))
    assert [named[i][0] for i in (1004, 1005, None)] == ["cc", "bb", "aa"]


def test_nothing_to_learn_from(spark):
    rows = [(1, "some words", None, None, None)]
    assert [tuple(r) for r in L.identify_languages(spark.createDataFrame(rows, SCHEMA)).collect()] == [(1, False, "und", 0.0)]
    assert L.identify_languages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_windows_cover_the_text():
    text = bytes(random.Random(1).choices(b"abcxyz", k=3 * L.WINDOW + 5))
    cut, sizes = L.windows(text)
    assert cut.tobytes().rstrip(b"\0") == text and sizes.sum() == len(text)


def test_gradients_equal_differences():
    draw = np.random.default_rng(2)
    cut, labels = draw.integers(97, 110, (6, L.WINDOW), np.uint8), np.array([0, 1, 2, 0, 1, 2])
    net = L.ByteNetwork.untrained(["a", "b", "c"], draw)
    weights = [net.table, net.bias, net.out, net.out_bias]
    net.table, net.bias, net.out, net.out_bias = weights = [w.astype(float) for w in weights]

    def loss():
        fresh = L.ByteNetwork(net.languages, *weights)
        return -np.log(fresh.probabilities(cut)[np.arange(6), labels]).mean()

    for weight, slope in zip(weights, net.slopes(cut, labels)):
        for at in np.argsort(-np.abs(slope), axis=None)[:4]:
            place = np.unravel_index(at, weight.shape)
            weight[place] += 1e-5
            above = loss()
            weight[place] -= 2e-5
            below = loss()
            weight[place] += 1e-5
            assert abs((above - below) / 2e-5 - slope[place]) < 1e-4
