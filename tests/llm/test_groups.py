"""Near copies, components, chats, secrets, mixes and vector search against plain versions."""

from __future__ import annotations

import hashlib
import posixpath
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import secret_scan
from encore.llm.chats import render_chats
from encore.llm.components import connected_components
from encore.llm.mixing import MixPlan, capped_targets, drawn_blocks, mix_report, permuted
from encore.llm.nearest import top_matches
from encore.llm.secret_scan import BASE_RULES, scan_secrets
from encore.llm.similar import Similarity, similar_groups
from encore.llm.words import words
from encore.session import new_run_dir


def smallest_reachable(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    parent = {n: n for n in nodes}

    def root(n: int) -> int:
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def groups_by_comparison(texts: dict[int, str | None], n: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        found = [w.lower() for w in words(text or "")]
        size = min(n, len(found))
        sets[i] = {tuple(found[k:k + size]) for k in range(len(found) - size + 1)} if size else set()
    links = [(i, j) for i in sets for j in sets if i < j and sets[i]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    return smallest_reachable(links, list(texts))


def edited_copies(seed: int) -> dict[int, str]:
    """Families of copies with zero to five changed words, of different lengths, around the similarity asked for."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for length in (6, 25, 60, 150):
        base = rng.choices(vocabulary, k=length)
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, n, percent):
    texts = edited_copies(n)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: r["component_id"] for r in similar_groups(table, Similarity(n, percent)).collect()}
    assert found == groups_by_comparison(texts, n, percent)


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(70, 71), (71, 72), (72, 70), (5, 5)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = sorted({n for link in links for n in link})
    assert {r["node"]: r["component"] for r in found} == smallest_reachable(links, nodes) and len(found) == len(nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_only_maximal_conversations_are_rendered(spark):
    # Invented chat turns.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "why?"), (None, None)]
    logged = {1: talk[:2], 2: talk, 3: talk[:3], 4: talk, 5: [("user", "hi"), ("user", "hello")], 6: talk[1:2], 7: [("user", "")],
              8: [("user", None)]}
    turns = [(c, i, role, text) for c, ts in logged.items() for i, (role, text) in enumerate(ts)]
    table = spark.createDataFrame(turns + turns[:3] + [(None, 0, "user", "hi")], "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in render_chats(table).collect()}
    assert sorted(found) == [2, 5, 6, 7, 8] and found[2]["n_turns"] == 4
    assert found[5]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>user\nhello<|im_end|>\n"
    assert render_chats(table.limit(0)).count() == 0


def secrets_by_patterns(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_ledger_scans_only_what_is_new(spark, monkeypatch):
    ledger = posixpath.join(new_run_dir(spark, "test"), "ledger")
    # Made-up credentials.
    first = spark.createDataFrame([(1, "password=abcdefgh1"), (2, "nothing")], "doc_id long, text string")
    second = spark.createDataFrame([(3, "password=abcdefgh1"), (4, "token=zzzzzzzzz")], "doc_id long, text string")
    scan_secrets(first, ledger).collect()
    sent = []
    find = secret_scan.find_matches
    monkeypatch.setattr(secret_scan, "find_matches", lambda texts, rules: sent.extend(texts.collect()) or find(texts, rules))
    found = {r["doc_id"]: len(r["findings"]) for r in scan_secrets(second, ledger).collect()}
    assert found == {3: 1, 4: 1} and [r["text"] for r in sent] == ["token=zzzzzzzzz"]
    sent.clear()
    newer = (*BASE_RULES[1:], secret_scan.SecretRule("assign", "password=[a-z]+", "password", version=2))
    found = {r["doc_id"]: len(r["findings"]) for r in scan_secrets(first, ledger, newer).collect()}
    assert found == {1: 1, 2: 0} and {tuple(r["rules"]) for r in sent} == {("assign/2",)}


def test_targets_are_capped_and_reshared():
    assert capped_targets([100, 100, 100], [3, 1, 2], 450, 2.0) == pytest.approx([200, 250 / 3, 500 / 3])
    assert capped_targets([10, 1000], [3, 1], 1515, 2.0) == [20, 1495]
    assert capped_targets([0, 0], [3, 1], 0, 2.0) == [0, 0]


def test_permutation_reaches_every_place():
    for size in (1, 2, 3, 100, 1025):
        assert sorted(permuted(np.arange(size), size, 77)) == list(range(size))
    assert permuted(np.arange(100), 100, 1).tolist() != permuted(np.arange(100), 100, 2).tolist()


def test_mix_takes_the_blocks_that_the_draws_name(spark):
    plan = MixPlan(weights=(1, 1), share=1.0, block_words=4, shard_slots=16)
    texts = {i: " ".join(f"w{i}_{k}" for k in range(10 + i)) for i in range(40)}
    rows = [(i, t, "ab"[i % 2]) for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = [sum(len(words(t)) for i, t in texts.items() if i % 2 == s) for s in (0, 1)]
    due = [round(target / 4) for target in capped_targets(sizes, (1, 1), sum(sizes), 2.0)]
    have = [-(-size // 4) for size in sizes]
    slots, full = [0, 0], sum(due) // 16
    for shard in range(full + 1):
        drawn = np.random.default_rng((plan.seed, shard)).multinomial(16, np.array(due) / sum(due)) if shard < full else due
        slots = [min(s + int(n), d) for s, n, d in zip(slots, drawn, due)]
    assert slots == due
    times = [Counter(), Counter()]
    for source in (0, 1):
        for slot in range(due[source]):
            turn, place = divmod(slot, have[source])
            key = hash((plan.seed, source, turn)) & 0xFFFFFFFF
            times[source][int(permuted(np.array([place]), have[source], key)[0])] += 1
    taken, at = {}, [0, 0]
    for i, text in texts.items():
        places = range(at[i % 2], at[i % 2] + len(words(text)))
        taken[i], at[i % 2] = sum(times[i % 2][p // 4] for p in places), places.stop
    assert {r["doc_id"]: r["taken"] for r in mix_report(documents, plan).collect()} == taken


def test_slots_of_a_mix_are_filled_in_many_tasks(spark):
    sources = [{"slots": 3000, "blocks": 2000}, {"slots": 2000, "blocks": 1500}]
    slots = drawn_blocks(spark.range(1), sources, MixPlan(shard_slots=64))
    per_task = [r["count"] for r in slots.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 5000 and len(per_task) == 4 and max(per_task) < 2500


def test_only_new_texts_are_shuffled_for_a_scan(spark, monkeypatch):
    ledger = posixpath.join(new_run_dir(spark, "test_secrets"), "ledger")
    old = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    scan_secrets(old, ledger).count()
    plans, find = [], secret_scan.find_matches

    def noted(texts, rules):
        plans.append(texts._jdf.queryExecution().optimizedPlan().toString())
        return find(texts, rules)

    monkeypatch.setattr(secret_scan, "find_matches", noted)
    scan_secrets(old.union(spark.createDataFrame([(99, "token=abcdefgh12")], old.schema)), ledger).count()
    plan = plans[0]
    assert 0 < plan.index("Aggregate") < plan.index("LeftSemi")  # an operator stands above its input


@pytest.mark.parametrize("part_bytes", [300, 32 << 20])
def test_matches_equal_all_inner_products(spark, part_bytes):
    rng = np.random.default_rng(8)
    vectors = {i: rng.normal(0, 0.2, 12).astype("f4").tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 330)} | {330: None, 331: [None] * 12, 332: [float("nan")] * 12, 333: [], 350: [1.0] * 3}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").repartition(4)
    queries = table.where("vec_id % 50 = 0")
    queries = queries.unionByName(queries).withColumn("length", F.lit("clash"))
    found = defaultdict(list)
    for r in top_matches(table, queries, part_bytes=part_bytes).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    good = {i: np.floor(np.array(v, "f8") * 256) for i, v in vectors.items() if i < 330}
    expected = {q: sorted(((i, int(v @ good[q])) for i, v in good.items() if i != q), key=lambda m: (-m[1], m[0]))[:5]
                for q in range(0, 330, 50)}
    assert found == expected
    assert top_matches(table, queries.limit(0)).count() == top_matches(table.limit(0), queries).count() == 0


def test_digest_of_a_blob_is_that_of_its_bytes(spark):
    row = spark.createDataFrame([("é",), (None,)], "text string").select(secret_scan.blob_of("text").alias("b")).collect()
    assert [bytes(r["b"]) for r in row] == [hashlib.sha256(t.encode()).digest() for t in ("é", "")]
