"""The conversation trie, vector clusters and sentence pieces against plain versions."""

from __future__ import annotations

import hashlib
import posixpath
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

from encore.llm import turn_trie
from encore.llm.clusters import Clustering, cluster_vectors
from encore.llm.pieces import CharacterMap

TURNS = "conv_id long, turn long, role string, text string, depth int, owner string"


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    """Turns made up for the test: shared beginnings, gaps, repeats, nulls and a long conversation."""
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hi", "yes no", "a  b c"]), 1, "clash")
            for c in [*range(45), 60, 61, 77, 123, 135] for t in range(rng.randint(1, 6))]
    rows += [(40, t, "user", f"word {t % 7}", 1, None) for t in range(10, 60)]
    return [*rows, rows[3], rows[3], (7, None, None, None, None, None), (None, 1, "user", "x", None, None), (200, 0, "user", "", 0, "")]


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(6)
    how = Clustering(clusters=7, rounds=4, dimensions=5, block_rows=16)
    good = [(i, rng.normal(size=5).round(2).tolist()) for i in range(150)] + [(500 + i, [0.5] * 5) for i in range(80)]
    good += [good[0], good[0]]
    bad = [(900, None), (901, [1.0] * 4), (902, [None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 5), (904, [float("inf")] * 5)]
    table = spark.createDataFrame([(*r, "x", 0) for r in good + bad], "vec_id long, embedding array<double>, vals string, cluster int")
    whole = np.floor(np.array([v for _, v in good]) * 256).astype(int)
    first = sorted(range(len(good)), key=lambda i: (hashlib.sha256(f"2:{good[i][0]}".encode()).hexdigest(), good[i][1]))[:7]
    centroids = whole[first].copy()
    for turn in range(5):
        distances = ((whole[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for c in set(nearest) if turn < 4 else ():
            centroids[c] = whole[nearest == c].sum(axis=0) // (nearest == c).sum()
    least = distances.min(axis=1)
    wanted = sorted((good[i][0], int(c), int(least[i]), int(least[nearest == c].sum()), int(least.sum()), centroids[c].tolist())
                    for i, c in enumerate(nearest))
    assert sorted(tuple(r) for r in cluster_vectors(table.repartition(3), how).collect()) == wanted
    assert cluster_vectors(table.limit(0), how).count() == 0
    few = cluster_vectors(spark.createDataFrame([(None, [1.0] * 5), (1, [2.0] * 5)], "vec_id long, embedding array<float>"), how)
    assert {(r["vec_id"], r["cluster"], r["distance"]) for r in few.collect()} == {(1, 0, 0), (None, 1, 0)}


def test_character_map_equals_the_library():
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.NormalizerSpec()
    spec.ParseFromString(rules.serialized_normalizer_spec())
    characters = CharacterMap(spec.precompiled_charsmap)
    for text in ["", "plain", "ﬁ ① ＡＢ ẹ́ 　 ½™", "각가 İ Å", "x y​z"]:
        new, origin = characters.apply(text.encode())
        # The library also drops repeated blanks, which is not the map's work.
        assert list(filter(None, new.tobytes().decode().split(" "))) == list(filter(None, rules.normalize(text).split("▁")))
        assert len(origin) == len(new) and (np.diff(origin) >= 0).all()
    assert characters.apply("aﬁb".encode())[1].tolist() == [0, 1, 1, 4]
