"""Versions, bestseller lists and turning points against plain replays."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from shelfspark.plans import history
from tests.helpers import write_tables

DAYS = [dt.date(2006, m, 1) for m in (3, 5, 8, 9)]


@pytest.fixture(scope="module")
def crawls(spark, tmp_path_factory):
    """Made-up crawls of a few products whose entries change, repeat, return to old values and fall out of crawls."""
    rng = random.Random(4)
    asins = [f"A{k:09d}" for k in range(40)]
    entries = {}
    stored = {a: (k, f"t{k % 3}", rng.choice((0, -1, *range(1, 9))), rng.choice("XY")) for k, a in enumerate(asins[:25])}
    stored |= {asins[25]: (None, None, None, None), asins[26]: (26, None, None, None)}
    rows, line = [], 0
    for day in DAYS:
        for part in ("p0.txt", "p1.txt"):
            text = ["# made up", ""]
            for a in rng.choices(asins, k=15):
                e = (asins.index(a), f"t{rng.randrange(2)}", rng.choice((0, -1, *range(1, 9))), rng.choice("XY")) if rng.random() < 0.85 else (asins.index(a), None, None, None)
                entries[day, a] = e
                text += [f"Id:   {e[0]}", f"ASIN: {a}"]
                text += [f"  title: {e[1]}", f"  group: {e[3]}", f"  salesrank: {e[2]}", ""] if e[1] else ["  discontinued product", ""]
            text += ["Id:   999", "  title: nobody's"]
            for no, t in enumerate(text, 1):
                rows.append((line, day, part, no, t))
                line += 1
    folder = str(tmp_path_factory.mktemp("crawls"))
    write_tables(spark, folder, {"products": [(a, *e) for a, e in stored.items()], "crawl_lines": rows})
    return folder, stored, entries


def test_history_equals_a_replay(spark, crawls):
    folder, stored, entries = crawls
    want = set()
    for a in {*stored, *(a for _, a in entries)}:
        states = [(None, stored[a])] if a in stored and stored[a][0] is not None else []
        states += [(d, entries[d, a]) for d in DAYS if (d, a) in entries]
        versions = [s for k, s in enumerate(states) if not k or states[k - 1][1] != s[1]]
        for k, (since, e) in enumerate(versions):
            want.add((a, k + 1, since, versions[k + 1][0] if k + 1 < len(versions) else None, *e))
    got = [tuple(r) for r in history.product_history(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_bestseller_lists_equal_a_replay(spark, crawls):
    folder, stored, entries = crawls

    def lists(now):
        out = {}
        for a, (_, _, rank, group) in sorted(now.items(), key=lambda x: (x[1][2] is None, (x[1][2] or 0) <= 0, x[1][2] or 0, x[0])):
            if rank is not None and sum(g == group for g, _ in out) < 4:
                out[group, a] = 1 + sum(g == group for g, _ in out)
        return out

    now, want = dict(stored), set()
    for day in DAYS:
        old = lists(now)
        now |= {a: e for (d, a), e in entries.items() if d == day}
        new = lists(now)
        want |= {(day, g, a, now[a][1], now[a][2], new.get((g, a)), old.get((g, a))) for g, a in {*old, *new}}
    got = [tuple(r) for r in history.top_seller_changes(spark, folder, k=4).collect()]
    assert len(got) == len(want) and set(got) == want


def test_turning_points_equal_trying_every_split(spark, scratch):
    rng = random.Random(6)
    rows = [(f"P{p}", dt.date(2000, 1, 1 + rng.randrange(1 + p % 9)), "c", i, rng.choice((0, 1, 3, 5)) if p % 4 else rng.choice((4, 4, 4, 5)), 0, 0)
            for p in range(60) for i in range(rng.choice((1, 3, 6, 20)))]
    want = set()
    for p in {r[0] for r in rows}:
        mine = [(r[1], r[4]) for r in rows if r[0] == p]
        best = None
        for day in sorted({d for d, _ in mine})[1:]:
            sides = [[x for d, x in mine if d < day], [x for d, x in mine if d >= day]]
            means = [Fraction(sum(s), len(s)) for s in sides]
            off = sum((x - m) ** 2 for s, m in zip(sides, means) for x in s)
            if means[0] != means[1] and (best is None or off < best[0]):
                best = off, (p, day, len(sides[0]), len(sides[1]), float(means[0]), float(means[1]))
        if best:
            want.add(best[1])
    folder = write_tables(spark, scratch, {"reviews": rows})
    got = [tuple(r) for r in history.rating_turning_points(spark, folder).collect()]
    assert len(got) == len(want) and {(*r[:4], round(r[4], 9), round(r[5], 9)) for r in got} == {(*r[:4], round(r[4], 9), round(r[5], 9)) for r in want}
