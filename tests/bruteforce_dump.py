"""A line-by-line Python reading of a dump, used only as an independent check.

It follows the record rules literally, one record at a time on one machine,
so tests can compare the distributed extraction with it on small inputs.
"""

from __future__ import annotations

import datetime as dt
import re

ID_RE = re.compile(r"Id:   [0-9]+")
INT_RE = re.compile(r"[+-]?[0-9]+")
DATE_RE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def to_int(s):
    if s is None:
        return None
    s = s.strip()
    if not INT_RE.fullmatch(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def to_date(s):
    if s is None:
        return None
    m = DATE_RE.fullmatch(s)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def records(rows):
    """rows: (line_id, file_name, line_no, line) in any order."""
    out, cur, prev_file = [], None, object()
    for lid, f, _no, line in sorted(rows, key=lambda r: r[0]):
        if line.endswith("\r"):
            line = line[:-1]
        if f != prev_file:
            cur, prev_file = None, f
        if ID_RE.fullmatch(line):
            cur = {"pos": lid, "file": f, "lines": [line]}
            out.append(cur)
        elif cur is not None:
            cur["lines"].append(line)
    for r in out:
        _fields(r)
    return out


def _field(lines, label):
    for ln in lines:
        if ln.startswith(label):
            return ln[len(label):]
    return None


def _fields(r):
    ls = r["lines"]
    r["id"] = int(ls[0][6:])
    r["asin"] = _field(ls, "ASIN: ")
    r["disc"] = "  discontinued product" in ls
    r["title"] = _field(ls, "  title: ")
    r["group"] = _field(ls, "  group: ")
    r["rank_text"] = _field(ls, "  salesrank: ")
    sim = _field(ls, "  similar: ")
    r["similar"] = [] if sim is None else [(i, x) for i, x in enumerate(sim.split("  ")) if i >= 1 and x != ""]
    n_paths = to_int(_field(ls, "  categories: "))
    r["declared_paths"] = n_paths
    all_paths = [ln for ln in ls if ln.startswith("   |")]
    r["n_path_lines"] = len(all_paths)
    r["paths"] = all_paths[: max(n_paths or 0, 0)]
    rv = _field(ls, "  reviews: ")
    toks = rv.split(" ") if rv is not None else []
    n_rev = to_int(toks[4]) if len(toks) > 4 else None
    r["declared_reviews"] = n_rev
    all_reviews = [ln for ln in ls if re.match(r"    [0-9]", ln)]
    r["n_review_lines"] = len(all_reviews)
    r["reviews"] = all_reviews[: max(n_rev or 0, 0)]
    last = max(i for i, ln in enumerate(ls) if ln != "")
    r["text"] = "\n".join(ls[: last + 1])


def products(recs):
    return [(r["pos"], r["asin"], r["id"], None if r["disc"] else r["title"],
             None if r["disc"] else to_int(r["rank_text"]), None if r["disc"] else r["group"]) for r in recs]


def similar(recs):
    return [(r["pos"], i, r["asin"], x) for r in recs for i, x in r["similar"]]


def category_paths(recs):
    return [(r["pos"], i, r["asin"]) for r in recs for i, _ in enumerate(r["paths"])]


def segments(recs):
    out = []
    for r in recs:
        for p, line in enumerate(r["paths"]):
            for depth, seg in enumerate(line[3:].split("|")[1:], start=1):
                m = re.search(r"\[([^\[\]]*)\][^\[\]]*\Z", seg)
                cid = None
                if m and re.fullmatch(r"[+-]?[0-9]+", m.group(1).strip() or "x"):
                    cid = int(m.group(1))
                name = seg.split("[")[0] or None
                out.append((r["pos"], p, depth, r["asin"], cid, name))
    return out


def path_nodes(recs):
    return [s[:5] for s in segments(recs)]


def categories(recs):
    last = {}
    for pos, p, depth, _asin, cid, name in sorted(segments(recs), key=lambda s: (s[0], s[1], s[2])):
        last[cid] = name
    return list(last.items())


def reviews(recs):
    out = []
    for r in recs:
        for i, line in enumerate(r["reviews"]):
            t = re.split(" +", line) + [None] * 10
            out.append((r["pos"], i, r["asin"], to_date(t[1]), t[3], to_int(t[5]), to_int(t[7]), to_int(t[9])))
    return out


def check_records(recs):
    out = set()
    for r in recs:
        def flag(rule):
            out.add((r["pos"], rule, r["asin"]))
        if r["rank_text"] is not None and to_int(r["rank_text"]) is None:
            flag("bad_salesrank")
        if r["declared_reviews"] is not None and r["n_review_lines"] < r["declared_reviews"]:
            flag("short_reviews")
        if r["declared_paths"] is not None and r["n_path_lines"] < r["declared_paths"]:
            flag("short_paths")
        if not r["disc"] and (r["title"] is None or r["group"] is None or r["rank_text"] is None):
            flag("partial_record")
        if r["title"] is not None and len(r["title"]) > 500:
            flag("long_title")
        if r["group"] is not None and len(r["group"]) > 50:
            flag("long_group")
    for row in reviews(recs):
        if row[3] is None or row[5] is None or row[6] is None or row[7] is None:
            out.add((row[0], "bad_review", row[2]))
    for s in segments(recs):
        if s[5] is not None and len(s[5]) > 100:
            out.add((s[0], "long_category_name", s[3]))
    return list(out)
