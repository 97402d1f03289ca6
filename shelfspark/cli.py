"""Command line: run a named query, the dashboard, or a load.

    python -m shelfspark list
    python -m shelfspark query top_sellers_per_group --data /data/catalog --show 20
    python -m shelfspark query most_helpful_reviews --data /data/catalog --param asin=0007654321 --out /out/mhr
    python -m shelfspark dashboard --data /data/catalog --asin 0007654321 --out /out/dashboard
    python -m shelfspark load --data /data/catalog --store /data/catalog-store
    python -m shelfspark load --text "/data/dumps/*.txt" --store /data/catalog-store

``--data`` is a folder with one Parquet table per name (the catalog and the
dump lines). Jobs that keep state or cut lineage need ``spark.checkpoint.dir``
(``--checkpoint`` sets it for this run when the session has none).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from shelfspark.plans import dashboard, dump_jobs, exports, history, learning, load, profile, similar, sketches
from shelfspark.session import build_session, ensure_checkpoint_dir
from shelfspark.streaming import dump as dump_streams
from shelfspark.streaming import reviews as review_streams

MODULES = (dashboard, profile, similar, history, dump_jobs, load, sketches, learning, exports, review_streams, dump_streams)


def query_functions() -> dict:
    """Every public query of the library: functions taking (spark, data_dir, ...)."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return found


def _typed(fn, key: str, value: str):
    default = inspect.signature(fn).parameters[key].default
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(value)
    if isinstance(default, float):
        return float(value)
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(value)
    return value


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="shelfspark", description=__doc__,
                                 formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    ap.add_argument("--checkpoint", default=None, help="checkpoint folder when the session has none")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the queries")
    q = sub.add_parser("query", help="run one query")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--out", default=None, help="write the result as Parquet to this new folder instead of showing it")
    d = sub.add_parser("dashboard", help="run and save the dashboard for one product")
    d.add_argument("--data", required=True)
    d.add_argument("--asin", default=dashboard.DEFAULT_ASIN)
    d.add_argument("--out", required=True, help="a new folder for the saved results")
    ld = sub.add_parser("load", help="load a dump into a catalog store, all or nothing")
    source = ld.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="a data folder with a dump-lines table")
    source.add_argument("--text", help="dump text files: a file, folder or pattern")
    ld.add_argument("--store", required=True)
    args = ap.parse_args(argv)

    funcs = query_functions()
    if args.cmd == "list":
        for name in sorted(funcs):
            print(name)
        return 0
    spark = build_session(args.master)
    if args.checkpoint:
        ensure_checkpoint_dir(spark, args.checkpoint)
    if args.cmd == "query":
        fn = funcs[args.name]
        params = dict(p.split("=", 1) for p in args.param)
        df = fn(spark, args.data, **{k: _typed(fn, k, v) for k, v in params.items()})
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.cmd == "dashboard":
        exports.run_dashboard(spark, args.data, out_dir=args.out, asin=args.asin).show(truncate=False)
    elif args.cmd == "load":
        if args.text:
            found = load.load_dump_text(spark, args.text, args.store)
        else:
            found = load.load_dump_batch(spark, args.data, catalog_root=args.store)
        n = found.count()
        print("published" if n == 0 else f"rejected: {n} violations")
        found.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
