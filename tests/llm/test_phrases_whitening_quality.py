"""Phrases against brute force, whitening against whole-number arithmetic, quality scores on held-out texts.

All texts and vectors are made up for the tests.
"""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martlane.llm import quality_classifier, whitening

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORDS = ["of", "The", "the", "sea", "été", "a b", "salt", "and", "stone", "x" * 300]


def brute_force_phrases(rows, least, top):
    counts, n = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q[i:j] for q in frequent for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and frequent[q] >= f[q[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string")


def test_plane_products_are_the_scatter():
    x = np.random.default_rng(2).integers(0, 1 << 20, (150, 2))
    planes = whitening.plane_products(whitening.bit_planes(x, np.array([20, 20])))
    weights = [1 << b for b in range(20)] * 2
    total = sum(int(planes[a, b]) * weights[a] * weights[b] for a in range(20) for b in range(20, 40))
    assert total == sum(int(a) * int(b) for a, b in x)


def test_statistics_of_a_text():
    text = "One two one two one two\n\nOne two one two one two\nlonger 12 #\n \n"
    names = quality_classifier.STATISTICS
    got, blank, same = next(quality_classifier.text_statistics(pa.array([text, None, text], pa.string())))
    found = dict(zip(names, got, strict=True))
    assert found["log_words"] == pytest.approx(np.log1p(15)) and found["log_lines"] == pytest.approx(np.log1p(3))
    assert found["different_words"] == 5 / 15 and found["commonest_word"] == 6 / 15 and found["repeated_lines"] == 1 / 3
    assert found["symbols"] == 1 / len(text) and found["digits"] == 2 / len(text)
    # Eleven windows of five words; the eight that hold only "one" and "two" take two forms.
    assert found["repeated_windows"] == 8 / 15
    assert not blank.any() and (got == same).all()


def test_isotonic_shares_rise():
    assert quality_classifier.isotonic(np.array([1, 1, 2, 1]), np.array([0, 1, 0, 1])).tolist() == [0, 1 / 3, 1 / 3, 1]
