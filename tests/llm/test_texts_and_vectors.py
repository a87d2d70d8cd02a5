"""Repetition, infilling and whitening against brute force, over small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from rankmart.llm import bidiagonal, infill, repetition, whitening

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _covered(text: str, least: int) -> tuple[int, int]:
    """Characters in repeats of that length, and the longest one's, by comparing every two places."""
    covered, longest = set(), 0
    for i in range(len(text)):
        for j in range(i + 1, len(text)):
            same = 0
            while j + same < len(text) and text[i + same] == text[j + same]:
                same += 1
            if same >= least:
                covered.update(range(i, i + same), range(j, j + same))
                longest = max(longest, same)
    return len(covered), longest


def test_repeated_substrings_match_brute_force():
    draw = random.Random(1)
    for _ in range(150):
        texts = []
        for _ in range(draw.randint(1, 5)):
            letters = draw.choice(["ab", "aé", "é\0è", "abcdef \n", "a", "è\0"])
            text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 50)))
            texts.append(text + "q" + text if draw.random() < 0.5 else text)
        least = draw.choice([7, 8, 13, 20])
        rows = repetition.judge([text.encode() for text in texts], least, 0.3, 0.2)
        for text, row in zip(texts, rows):
            spans = [span for s in row[9] for span in range(s["start"], s["stop"])]
            assert (row[7], row[8]) == _covered(text, least) and len(set(spans)) == row[7]


def _counts(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_repetitive_documents(spark):
    fresh = [" ".join(f"w{i * i % 997}{'é' * (i % 3)}" for i in range(at, at + 80)) for at in (0, 200, 400)]
    passage = " ".join(f"p{i}" for i in range(300))
    texts = [None, "", " \n\t", "short", *fresh, f"{fresh[0]}\n{fresh[0]}", " ".join(["again"] * 99), "x" * 200_000,
             f"{fresh[0]} # <b>\n{fresh[1]}\n \n{fresh[2]}", f"{passage} {' '.join(fresh)} {passage} " + " ".join(f"q{i}" for i in range(500))]
    table = spark.createDataFrame([(i, text, True) for i, text in enumerate(texts)] + [(None, fresh[0], None), (4, fresh[0], None)],
                                  "doc_id long, text string, kept boolean")
    rows = repetition.filter_repetitive(table).collect()
    found = {row.doc_id: row for row in rows[:len(texts)]}
    for i, text in enumerate(texts):
        assert tuple(found[i][1:7]) == _counts(text or "")
    assert {i for i, row in found.items() if row.kept} == {4, 5, 6, 10}
    assert not found[11].base_failed and found[11].longest_repeat >= len(passage)
    assert found[9].repeated_chars == 200_000 and [row.kept for row in rows[len(texts):]] == [True, True]
    assert repetition.filter_repetitive(table.limit(0)).count() == 0


def test_infilled_texts_match_their_definition(spark):
    draw = random.Random(2)
    texts = [None, "", " ", "word", "holds <S> a mark", "long é text\n" * 20_000]
    texts += ["".join(draw.choice("aé \n\x1c\0<P中") for _ in range(draw.randint(0, 30))) for _ in range(300)]
    table = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, n int")
    rows = infill.restore_documents(infill.infill_documents(table)).collect()
    assert {row.form for row in rows} == {"plain", "psm", "spm"}
    for row, text in zip(sorted(rows), texts):
        text = text or ""
        tokens, digest = TOKEN.findall(text), hashlib.sha256(f"42:{row.doc_id}".encode()).hexdigest()
        h = [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 80:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.text, row.restored) == (len(tokens), *expected, text)
    odd = spark.createDataFrame([(None, "no id here")] * 2, "doc_id long, text string")
    assert infill.infill_documents(odd).distinct().count() == 1
    assert infill.restore_documents(infill.infill_documents(table.limit(0))).count() == 0


@pytest.mark.parametrize("values", [[1.0], [3, 2, 1, 0, 0], np.repeat([5.0, 3, 0.1], 8), 1 + 1e-6 * np.arange(20),
                                    10.0 ** -np.arange(12), np.zeros(4), np.random.default_rng(1).random(60)])
def test_singular_vectors_of_known_matrices(values):
    random_ = np.random.default_rng(len(values))
    left, right = (np.linalg.qr(random_.standard_normal((len(values), len(values))))[0] for _ in range(2))
    factor = np.linalg.qr(left * values @ right, mode="r")
    squares, vectors = bidiagonal.right_singular_vectors(factor, len(values))
    assert np.allclose(np.sqrt(squares), np.sort(values)[::-1][:len(squares)], rtol=1e-3, atol=1e-14)
    assert (np.sort(values)[::-1][len(squares):] < 1e-12).all()
    assert np.abs(vectors.T @ vectors - np.eye(len(squares))).max(initial=0) < 1e-10
    assert np.abs(factor.T @ (factor @ vectors) - vectors * squares).max(initial=0) < 1e-13 * max(np.max(values) ** 2, 1)


def test_whitened_vectors_match_plain_eigenvectors(spark):
    random_ = np.random.default_rng(4)
    vectors = random_.standard_normal((400, 12)) @ random_.standard_normal((12, 12)) / 4
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(i, vectors[0].tolist()) for i in (500, 501, 501)]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    found = whitening.whiten(table.repartition(5), components=6).collect()
    assert len(found) == 403 * 6 and max(row.identity_error for row in found) < 1e-10
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    centred = x - x.sum(axis=0) / 400
    variance, directions = np.linalg.eigh(centred.T @ centred / 400)
    variance, directions = variance[:-7:-1], directions[:, :-7:-1]
    expected = centred @ directions / np.sqrt(variance)
    deviation = ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for row in found:
        i = row.vec_id if row.vec_id < 500 else 0
        assert abs(abs(row.whitened) - abs(expected[i, row.component - 1])) < 1e-8
        assert (row.n, row.deviation) == (400, deviation[i])
        assert abs(row.explained - variance[row.component - 1] / np.trace(centred.T @ centred / 400)) < 1e-10
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.filter("vec_id >= 500 AND vec_id < 502")).count() == 0
