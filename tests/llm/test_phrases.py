"""Phrase counts and scores against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

from shelfspark.llm import phrases
from shelfspark.llm.phrases import collocations
from shelfspark.llm.scratch import Scratch


def brute_force(rows, longest, least, covered, best):
    langs: dict[str, Counter] = {}
    for text, lang in rows:
        f = langs.setdefault("und" if lang is None else lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            f[()] += len(words)
            for i in range(len(words)):
                for k in range(1, min(longest, len(words) - i) + 1):
                    f[tuple(words[i:i + k])] += 1
    out = []
    for lang, f in langs.items():
        some = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in some.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in some.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:best], 1):
            out.append((lang, rank, p.decode(), -a, l, r, f[()], -score))
    return sorted(out)


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(8)
    words = ["New", "york", "city", "the", "Ünder", "ünder", "a", "é", "of", "x y", "🙂"]  # made-up texts, with runs that repeat
    rows = []
    for _ in range(400):
        text = [w for _ in range(rng.randrange(12)) for w in rng.choice((["new", "York", "city"], ["of", "the"], [rng.choice(words)], [f"once{rng.random()}"]))]
        rows.append(("".join(w + rng.choice((" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", ";x!")) for w in text), rng.choice(("en", "en", "de", "", None))))
    rows += [(None, "en"), ("", None), ("   ", "fr"), ("never twice", "fr"), ("ab " * 70_000, "en"), ("ab ab", "en"), ("ab ab", "en")]
    docs = spark.createDataFrame([(t, lang, 1, "z") for t, lang in rows], "text string, lang string, n int, phrase string")
    for limits in ((3, 10, 50, 2000), (3, 4, 90, 7), (4, 5, 60, 2000), (2, 3, 50, 2000)):
        assert sorted(tuple(r) for r in collocations(docs, *limits).collect()) == brute_force(rows, *limits)
    assert collocations(docs.limit(0)).count() == 0


def test_windows_are_summed_up_once_by_their_last_word(spark):
    """Sums of heads and shorter prefixes must not repeat the largest sum. The text is made up for the test."""
    docs = spark.createDataFrame([("en", "one two three four " * 12)], "lang string, text string")
    plan = phrases.frequencies(docs, Scratch(spark, "phrases"))._jdf.queryExecution().executedPlan().toString()
    assert 1 <= len(re.findall(r"HashAggregate\(keys=\[lang#\d+, head#\d+, last#\d+\]", plan)) <= 2
