"""The prefix trie against a plain walk over all prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from shelfspark.llm.prefixes import prefix_trie


def brute_force(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in ids if len(convs[c]) == len(node))))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
                 len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("part_turns", [7, 1000])
def test_trie_equals_brute_force(spark, part_turns):
    # Made-up turns; few different ones, so that conversations begin alike, repeat, and begin with all of others.
    rng = random.Random(5)
    said = [("user", "hello there"), ("user", "hello"), ("assistant", "one two three"), ("", ""), ("user", "good\tday  to you")]
    convs = {c: [said[min(int(rng.expovariate(1.2)), 4)] for _ in range(rng.choice((1, 1, 2, 3, 5, 9)))] for c in range(0, 300, 2)}
    convs |= {c: [said[0], said[2]] for c in range(10_000, 10_060)} | {-5: [], 7: []}
    rows = [(c, t or None, role or None, text or None, 1, b"x") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", 1, b"x")], "conv_id long, turn long, role string, text string, n int, key binary")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, ids, part_turns=part_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(convs)


def test_no_conversations_and_one_long_one(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    long = prefix_trie(spark.createDataFrame([(1, t, "user", "word " * 3) for t in range(3000)], schema), part_turns=10)
    top = long.where("depth = 0").first()
    assert long.count() == 3001 and (top.n_convs, top.n_leaves, top.saved_tokens) == (1, 1, 0)
