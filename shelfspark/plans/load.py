"""Loading dump batches into the catalog: merge rules, validation and publishing.

A batch enters the stored catalog table by table:

* groups and categories: new keys are added, stored rows win;
* products: the latest record per code (greatest ``record_pos``) replaces the
  stored row, NULLs included, then every link target that is still unknown
  becomes a code-only placeholder;
* links, reviews, paths and path nodes: appended as a multiset; duplicates are
  left for the key checks to report.

A load validates the merged catalog and publishes it only when no key,
reference or domain rule is broken, so the seven tables change together or
not at all.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable
from concurrent.futures import Future

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark import __version__
from shelfspark.operators import integrity
from shelfspark.operators.merge import add_placeholders, append, insert_if_absent, upsert_latest
from shelfspark.operators.scan import running_aggregates
from shelfspark.schema import CATALOG_TABLES, CRAWL_LINES, DUMP_LINES
from shelfspark.session import work_dir
from shelfspark.sources import attempts, catalog, fs
from shelfspark.sources.catalog import OUTCOME, CatalogStore, empty_catalog, read_catalog, row_counts, table_path, write_catalog
from shelfspark.sources.dump import Dump, read_crawl_lines
from shelfspark.sources.dump_text import read_dump_text

# Records per chunk when loading in fixed chunks: a tenth of the 548,552
# products of the full public dump, rounded down.
CHUNK_RECORDS = 54855


def batch_additions(stored: dict[str, DataFrame], dump: Dump) -> dict[str, DataFrame]:
    """What the dump's batch brings to each table by the rules above; its products replace stored ones of the same code."""
    b = dump.batch_tables()
    products = upsert_latest(stored["products"].limit(0), dump.products, "asin", "record_pos")
    targets = dump.similar.select(F.col("similar_asin").alias("asin")).where("asin is not null").distinct()
    targets = targets.join(products.select("asin"), "asin", "left_anti")
    targets = targets.join(integrity.rows_near(stored["products"], "asin", targets).select("asin"), "asin", "left_anti")
    return b | {
        "product_groups": b["product_groups"].join(stored["product_groups"], "name", "left_anti"),
        "products": products.unionByName(targets, allowMissingColumns=True),
        "categories": b["categories"].join(stored["categories"].select("id"), "id", "left_anti"),
    }


def with_additions(stored: dict[str, DataFrame], added: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The catalog after a batch brought ``added`` to ``stored``."""
    kept = stored["products"].join(added["products"].select("asin"), "asin", "left_anti")
    return {name: append(kept if name == "products" else stored[name], added[name]) for name in CATALOG_TABLES}


def merge_batch(stored: dict[str, DataFrame], dump: Dump) -> dict[str, DataFrame]:
    """The merged catalog: ``stored`` with the dump's batch applied by the rules above."""
    b = dump.batch_tables()
    groups = insert_if_absent(stored["product_groups"], b["product_groups"], ["name"]).distinct()
    products = upsert_latest(stored["products"], dump.products, "asin", "record_pos")
    products = add_placeholders(products, dump.similar.select(F.col("similar_asin").alias("asin")))
    return {
        "product_groups": groups,
        "products": products,
        "similar_products": append(stored["similar_products"], b["similar_products"]),
        "reviews": append(stored["reviews"], b["reviews"]),
        "categories": insert_if_absent(stored["categories"], b["categories"], ["id"]),
        "category_paths": append(stored["category_paths"], b["category_paths"]),
        "path_nodes": append(stored["path_nodes"], b["path_nodes"]),
    }


def _dump(spark: SparkSession, data_dir: str) -> Dump:
    return Dump.read(spark, table_path(data_dir, DUMP_LINES))


def _merged(spark: SparkSession, data_dir: str, materialize: bool = False) -> dict[str, DataFrame]:
    dump = _dump(spark, data_dir)
    if materialize:
        dump.materialize()
    return merge_batch(read_catalog(spark, data_dir), dump)


# ------------------------------------------------------------ merge results


def merge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored groups plus the batch's new group names (exact comparison)."""
    return _merged(spark, data_dir)["product_groups"]


def merge_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored categories unchanged plus batch categories with unseen ids."""
    return _merged(spark, data_dir)["categories"]


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products with the latest batch record per code applied (no placeholders yet)."""
    return upsert_latest(read_catalog(spark, data_dir)["products"], _dump(spark, data_dir).products, "asin", "record_pos")


def add_placeholder_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserted products plus a code-only row per unknown link target."""
    return _merged(spark, data_dir)["products"]


def append_batch_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merged(spark, data_dir)["reviews"]


def append_batch_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merged(spark, data_dir)["similar_products"]


def append_batch_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merged(spark, data_dir)["category_paths"]


def append_batch_path_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merged(spark, data_dir)["path_nodes"]


def batch_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product code of the batch as new, filled, updated or unchanged against the store."""
    stored = read_catalog(spark, data_dir)["products"]
    dump = _dump(spark, data_dir)
    upserted = upsert_latest(stored, dump.products, "asin", "record_pos")
    touched = dump.products.select("asin").distinct()
    old = stored.select(*[F.col(c).alias(f"old_{c}") for c in stored.columns])
    new = upserted.select(*[F.col(c).alias(f"new_{c}") for c in upserted.columns])
    j = touched.join(new, touched["asin"].eqNullSafe(new["new_asin"]), "left").join(
        old, touched["asin"].eqNullSafe(old["old_asin"]), "left")
    differs = None
    for c in ("id", "title", "salesrank", "group_name"):
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    change = (F.when(F.col("old_asin").isNull(), "new").when(F.col("old_id").isNull(), "filled")
              .when(differs, "updated").otherwise("unchanged"))
    return j.select("asin", change.alias("change"), "old_salesrank", "new_salesrank", "old_title", "new_title")


def merged_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each table before and after merging the batch, duplicates included."""
    before = row_counts(read_catalog(spark, data_dir)).withColumnRenamed("n_rows", "rows_before")
    after = row_counts(_merged(spark, data_dir, materialize=True)).withColumnRenamed("n_rows", "rows_after")
    return before.join(after, "table_name").select(
        "table_name", "rows_before", "rows_after", (F.col("rows_after") - F.col("rows_before")).alias("added"))


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate key values and reused product ids in the merged catalog."""
    return integrity.check_keys(_merged(spark, data_dir, materialize=True))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References of the merged catalog that point to no parent row."""
    return integrity.check_references(_merged(spark, data_dir, materialize=True))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and width rule breaks of the merged catalog, counted per column."""
    return integrity.check_domains(_merged(spark, data_dir, materialize=True))


# ------------------------------------------------------------------- loads


def default_catalog_root(spark: SparkSession, data_dir: str) -> str:
    """A catalog store under the shared work folder, one per source folder."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/catalogs/v{__version__}-{tag}"


def _load_id(spark: SparkSession, *parts: str) -> str:
    h = hashlib.sha1()
    for p in parts:
        h.update(p.encode())
        h.update(b"\0")
    return h.hexdigest()[:20]


def _violation_frame(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, rule string, detail string, n_rows bigint")


def starts_clean(store: CatalogStore, initial: dict[str, DataFrame]) -> bool:
    """Whether the tables that a store starts from break no rule; looked up once, however many loads are refused after it."""
    with store.lock:
        if store.starts_clean is None:
            store.starts_clean = integrity.violations(initial).limit(1).count() == 0
        return store.starts_clean


def apply_batch(spark: SparkSession, store: CatalogStore, dump: Dump, load_id: str, initial: dict[str, DataFrame] | None = None,
                label: str = "", my_turn: Callable[[], None] | None = None) -> tuple[bool, DataFrame]:
    """Merge ``dump`` into the store's catalog and publish the result as version ``load_id`` when it breaks no rule.

    A store without a catalog starts from ``initial``, or from nothing. Returns (committed,
    violations). A load that was already published is not written again; an unfinished
    attempt of the same load is left unread. If another load publishes first, this one is
    merged and checked again on the new catalog, so that neither loses rows. The store keeps
    what became of the load, also if it is refused; ``label`` goes with that entry. Loads
    that must be decided in some order wait for it in ``my_turn``, after the work is done.
    """
    while not store.is_published(load_id):
        number, base = store.head()
        stored = read_catalog(spark, base) if base else initial or empty_catalog(spark)
        folder = store.new_version_folder(load_id)
        write_catalog(batch_additions(stored, dump), folder)
        added = read_catalog(spark, folder)
        # A published catalog breaks no rule, so only the batch's own rows can.
        clean = base or not initial or starts_clean(store, initial)
        found = integrity.batch_violations(stored, added) if clean else integrity.violations(with_additions(stored, added))
        # Violations are written, not collected: a bad batch can break millions of keys.
        checked = attempts.fresh(f"{store.root}/checks/{load_id}")
        found.write.parquet(checked)
        found = spark.read.parquet(checked)
        if my_turn:
            my_turn()
            if store.head()[0] != number:
                continue
        counts = {r["table_name"]: r["n"] for r in found.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
        known = integrity.rows_near(stored["products"], "asin", added["products"].select("asin"))
        new = {} if counts else {r["table_name"]: r["n_rows"] for r in row_counts(
            added | {"products": added["products"].join(known, "asin", "left_anti")}).collect()}
        outcome = spark.createDataFrame([(load_id, label, t, not counts, new.get(t, 0), counts.get(t, 0)) for t in CATALOG_TABLES], OUTCOME).coalesce(1)
        if counts:
            outcome.write.parquet(attempts.fresh(f"{store.root}/refused/load={load_id}"))
            return False, found
        outcome.write.parquet(f"{folder}/_outcome")
        store.write_version(folder, base, stored)
        store.publish(load_id, folder, after=number)
    return True, _violation_frame(spark, [])


def apply_once(spark: SparkSession, store: CatalogStore, dump: Callable[[], Dump], load_id: str, initial: dict[str, DataFrame] | None = None,
               label: str = "", my_turn: Callable[[], None] | None = None) -> tuple[bool, int]:
    """Like :func:`apply_batch`, but a load that the store has refused before stays refused. Returns (committed, number of violations)."""
    refused = store.refused(load_id)
    if store.is_published(load_id):
        return True, 0
    if refused:
        return False, spark.read.schema(OUTCOME).parquet(refused).agg(F.sum("n_violations")).first()[0]
    committed, found = apply_batch(spark, store, dump().materialize(), load_id, initial, label, my_turn)
    return committed, found.count()


def stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame] | None:
    """The catalog tables of a data folder; None if it has none."""
    return read_catalog(spark, data_dir) if any(fs.exists(spark, table_path(data_dir, name)) for name in CATALOG_TABLES) else None


def _inputs_fingerprint(spark: SparkSession, data_dir: str) -> list[str]:
    """Sizes and times of the dump and of the seven stored tables of a data folder."""
    return [fs.fingerprint(spark, table_path(data_dir, name)) for name in (DUMP_LINES, *CATALOG_TABLES)]


def batch_load_id(spark: SparkSession, data_dir: str) -> str:
    """Identity of the batch load of a data folder: its path and the state of its input files."""
    return _load_id(spark, "batch", os.path.abspath(data_dir), *_inputs_fingerprint(spark, data_dir))


def load_dump_batch(spark: SparkSession, data_dir: str, catalog_root: str | None = None) -> DataFrame:
    """Load the dump of ``data_dir`` into its stored catalog, all or nothing.

    The batch is extracted in one pass over the records (checkpointed once),
    merged, validated, and written to a new version folder that is published
    in one step only when there is no violation. Running the same load again
    reuses the published version or writes a new attempt beside an unfinished
    one (which is never read), so a load stopped at any moment can simply be
    rerun. Returns the violations.

    A store named by ``catalog_root`` grows with every load: the batch is merged
    into the catalog it holds. Its first load starts from the tables of
    ``data_dir``, or from nothing if there are none.
    """
    store = CatalogStore(spark, catalog_root or default_catalog_root(spark, data_dir))
    load_id = batch_load_id(spark, data_dir)
    dump = _dump(spark, data_dir)
    if not store.is_published(load_id):
        dump.materialize()
    return apply_batch(spark, store, dump, load_id, stored_tables(spark, data_dir))[1]


def load_dump_text(spark: SparkSession, text_path: str, catalog_root: str, label: str = "") -> DataFrame:
    """Load dump text files into the store at ``catalog_root``, all or nothing; a new store starts empty.

    Loading files again that have not changed does nothing. Returns the violations.
    """
    store = CatalogStore(spark, catalog_root)
    files = spark.read.text(text_path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    load_id = _load_id(spark, "text", text_path, *map(str, state))
    if store.is_published(load_id):
        return _violation_frame(spark, [])
    return apply_batch(spark, store, Dump(read_dump_text(spark, text_path)).materialize(), load_id, label=label)[1]


def crawl_load_id(spark: SparkSession, data_dir: str, date: dt.date) -> str:
    return _load_id(spark, "crawl", str(date), fs.fingerprint(spark, table_path(data_dir, CRAWL_LINES)))


def load_crawls(spark: SparkSession, data_dir: str, store: CatalogStore, together: bool = False,
                after: dt.date | None = None, initial: dict[str, DataFrame] | None = None) -> list[dt.date]:
    """Load every crawl of ``crawl_lines`` into a store that starts from the tables of ``data_dir``, by date, each all or nothing.

    With ``after`` only later crawls are loaded; ``initial`` replaces the tables to start from. Returns the dates of all crawls.

    With ``together`` all crawls are extracted, merged and checked at the same time. They are
    still decided by date, and a crawl that finds the catalog changed by then is merged and
    checked again, so the outcome is the same.
    """
    path = table_path(data_dir, CRAWL_LINES)
    initial = initial or stored_tables(spark, data_dir)
    known = [r[0] for r in spark.read.schema("crawl_date date").parquet(path).distinct().orderBy("crawl_date").collect()]
    dates = [d for d in known if after is None or d > after]
    done = [Future() for _ in dates]

    def load_one(k: int) -> None:
        try:
            wait = (lambda: done[k - 1].result()) if k else None
            load_id = crawl_load_id(spark, data_dir, dates[k])
            apply_once(spark, store, lambda: Dump(read_crawl_lines(spark, path, dates[k])), load_id, initial, str(dates[k]), wait)
            done[k].set_result(None)
        except BaseException as e:
            done[k].set_exception(e)

    threads = [InheritableThread(target=load_one, args=(k,), session=spark) for k in range(len(dates))]
    for k, thread in enumerate(threads):
        thread.start()
        if not together:
            done[k].result()
    for future in done:
        future.result()
    return known


def crawl_store(spark: SparkSession, data_dir: str, catalog_root: str | None, kind: str) -> CatalogStore:
    """By default a store for each state of the catalog and crawls in ``data_dir``, so that a rerun finds what it did."""
    state = _load_id(spark, *[fs.fingerprint(spark, table_path(data_dir, name)) for name in (CRAWL_LINES, *CATALOG_TABLES)])
    return CatalogStore(spark, catalog_root or f"{default_catalog_root(spark, data_dir)}-{kind}-{state}")


def catalog_load_report(spark: SparkSession, data_dir: str, catalog_root: str | None = None) -> DataFrame:
    """Load all later crawls and report from the store's own record what each brought to every table, refused ones included."""
    store = crawl_store(spark, data_dir, catalog_root, "crawls")
    load_crawls(spark, data_dir, store)
    crawled = F.col("label").try_cast("date")
    return store.outcomes().where(crawled.isNotNull()).select(F.dense_rank().over(Window.orderBy(crawled)).alias("load_no"), crawled.alias("crawl_date"),  # seven rows a load
                                   "table_name", "committed", "rows_added", "n_violations")


def overlapping_loads(spark: SparkSession, data_dir: str, catalog_root: str | None = None) -> DataFrame:
    """Load all later crawls at the same time; the outcome of each, and the size of the catalog it left."""
    store = crawl_store(spark, data_dir, catalog_root, "overlapping")
    load_crawls(spark, data_dir, store, together=True)
    loads = store.outcomes().groupBy(F.col("label").cast("date").alias("crawl_date")).agg(
        F.first("committed").alias("committed"), F.sum("n_violations").alias("n_violations"), F.sum("rows_added").alias("rows_added"))
    before = row_counts(stored_tables(spark, data_dir) or empty_catalog(spark)).agg(F.sum("n_rows")).scalar()
    return loads.withColumn("catalog_rows", before + F.sum("rows_added").over(Window.orderBy("crawl_date")))  # one row a load


def product_row_counts(cat: dict[str, DataFrame]) -> DataFrame:
    """Every product with its numbers of links, category paths, path nodes and reviews."""
    out = cat["products"]
    for column, table in (("n_similar", "similar_products"), ("n_paths", "category_paths"), ("n_nodes", "path_nodes"), ("n_reviews", "reviews")):
        counts = cat[table].groupBy(F.col("product_asin").alias("asin")).agg(F.count(F.lit(1)).alias(column))
        out = out.join(counts, "asin", "left").withColumn(column, F.coalesce(column, F.lit(0)))
    return out


def build_catalog_from_text(spark: SparkSession, text_paths: list[str], catalog_root: str) -> DataFrame:
    """Build a catalog from nothing but dump text files, one load for each path (a file, folder or pattern), in the given order.

    A load that breaks a rule changes nothing. Returns :func:`product_row_counts` of the catalog.
    """
    for path in text_paths:
        load_dump_text(spark, path, catalog_root, label=path)
    folder = CatalogStore(spark, catalog_root).current_folder()
    return product_row_counts(catalog.open_catalog(spark, folder, register=False) if folder else empty_catalog(spark))


def record_numbers(dump: Dump) -> DataFrame:
    """Records numbered 0, 1, 2, ... by ``record_pos`` (a distributed running count)."""
    r = dump.records.select("record_pos")
    counted = running_aggregates(r, [], "record_pos", maxes={}, sums={"n": F.lit(1)}, inclusive=True)
    return counted.select("record_pos", (F.col("n") - 1).alias("record_no"))


def load_dump_chunked(spark: SparkSession, data_dir: str, catalog_root: str | None = None,
                      chunk_records: int = CHUNK_RECORDS) -> DataFrame:
    """Load the dump in fixed chunks of records, each committed or lost on its own.

    Chunk c holds records c*chunk_records to (c+1)*chunk_records - 1 in record
    order. Each chunk is a full batch load on the catalog left by the chunks
    committed before it; a chunk with any violation is dropped whole and
    loading goes on. Returns one row per chunk.
    """
    store = CatalogStore(spark, catalog_root or default_catalog_root(spark, data_dir) + "-chunked")
    dump_path = table_path(data_dir, DUMP_LINES)
    whole = Dump.read(spark, dump_path).materialize()
    numbered = record_numbers(whole).withColumn("chunk_no", F.floor(F.col("record_no") / chunk_records).cast("int"))
    base_id = _load_id(spark, "chunked", os.path.abspath(data_dir), *_inputs_fingerprint(spark, data_dir))
    # Record lines staged by chunk: each chunk then reads only its own partition.
    staged = attempts.fresh(f"{store.root}/chunks/{base_id}")
    whole.lines.join(numbered.select("record_pos", "chunk_no"), "record_pos").write.partitionBy(
        "chunk_no").parquet(staged)
    lines = spark.read.parquet(staged)
    chunks = numbered.groupBy("chunk_no").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("record_pos").alias("first_pos")).orderBy("chunk_no").collect()
    initial = stored_tables(spark, data_dir)
    results = []
    for ch in chunks:
        chunk = lines.where(F.col("chunk_no") == ch["chunk_no"]).drop("chunk_no")
        outcome = apply_once(spark, store, lambda: Dump.from_record_lines(chunk), f"{base_id}-{ch['chunk_no']:06d}", initial, f"chunk {ch['chunk_no']}")
        results.append((ch["chunk_no"], ch["n_records"], ch["first_pos"], *outcome))
    return spark.createDataFrame(
        results, "chunk_no int, n_records bigint, first_pos bigint, committed boolean, n_violations bigint")


def open_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the stored catalog (declared schemas, all seven tables complete) and count its rows."""
    from shelfspark.sources.catalog import open_catalog as _open

    return row_counts(_open(spark, data_dir, register=True))


def published_catalog(spark: SparkSession, catalog_root: str) -> dict[str, DataFrame]:
    """The catalog currently published in a store."""
    folder = CatalogStore(spark, catalog_root).current_folder()
    if folder is None:
        raise FileNotFoundError(f"no catalog published under {catalog_root}")
    return read_catalog(spark, folder)



# Keys of the appended fact tables, checked per record before a quarantine load.
FACT_KEYS = {
    "similar_products": ["product_asin", "similar_asin"],
    "reviews": ["review_date", "product_asin", "customer_id", "review_no"],
    "category_paths": ["product_asin", "path_no"],
    "path_nodes": ["product_asin", "path_no", "category_id"],
}


def _fact_rows(dump: Dump) -> dict[str, DataFrame]:
    """The batch fact tables with the record each row came from."""
    return {
        "similar_products": dump.similar.select("record_pos", "product_asin", "similar_asin"),
        "reviews": dump.reviews.select("record_pos", "review_date", "product_asin", "customer_id", "review_no"),
        "category_paths": dump.category_paths.select("record_pos", "product_asin", "path_no"),
        "path_nodes": dump.path_nodes.select("record_pos", "product_asin", "path_no", "category_id"),
    }


def quarantine_reasons(stored: dict[str, DataFrame], dump: Dump) -> DataFrame:
    """Why each bad record of a batch cannot be loaded: record_pos, asin, reason.

    A record is bad when it breaks a parsing or width rule, has no code, or
    would add a fact whose key is already stored, held by an earlier record, or
    repeated inside the record itself; or when its product would reuse an id
    held by another product. Keys are compared after aggregation per key, so a
    key repeated by many records costs one row per task before the shuffle.
    """
    asin_of = dump.records.select("record_pos", "asin")
    parts = [dump.check_records().select("record_pos", "asin", F.col("rule").alias("reason")),
             asin_of.where(F.col("asin").isNull()).select("record_pos", "asin", F.lit("missing_asin").alias("reason"))]
    # Records that are bad in themselves claim no key: a later correction can load.
    broken = parts[0].unionByName(parts[1]).select("record_pos").distinct()
    entries = dump.products.join(broken, "record_pos", "left_anti")
    for table, keys in FACT_KEYS.items():
        rows = _fact_rows(dump)[table].join(broken, "record_pos", "left_anti")
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        rows = rows.where(not_null)
        per_record = rows.groupBy(*keys, "record_pos").agg(F.count(F.lit(1)).alias("n"))
        first = per_record.groupBy(*keys).agg(F.min("record_pos").alias("first_pos"))
        stored_keys = stored[table].select(*keys).where(not_null).distinct().withColumn("in_store", F.lit(True))
        marked = per_record.join(first, keys).join(stored_keys, keys, "left")
        bad = marked.where(F.col("in_store").isNotNull() | (F.col("record_pos") > F.col("first_pos")) | (F.col("n") > 1))
        parts.append(bad.select("record_pos").distinct().join(asin_of, "record_pos").select(
            "record_pos", "asin", F.lit(f"duplicate_{table}_key").alias("reason")))
    winners = entries.groupBy("asin").agg(F.max("record_pos").alias("record_pos"))
    batch_ids = entries.join(winners, ["asin", "record_pos"]).select("asin", "id", "record_pos")
    kept_stored = stored["products"].join(winners.select("asin"), "asin", "left_anti").select("asin", "id")
    holders = kept_stored.unionByName(batch_ids.select("asin", "id")).where(F.col("id").isNotNull())
    shared = holders.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    parts.append(batch_ids.join(shared, "id", "left_semi").select(
        "record_pos", "asin", F.lit("reused_product_id").alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def load_dump_quarantine(spark: SparkSession, data_dir: str, catalog_root: str | None = None) -> DataFrame:
    """Load every good record of the dump and set the bad ones aside with their reasons.

    The quarantine (reasons and record text) is written to a new attempt
    folder below ``<store>/quarantine/<load_id>``; the good records are merged, validated and
    published like a batch load. Returns the quarantined records' reasons. If the
    good records can't be published either, because the stored catalog itself breaks
    a rule, nothing is loaded and each broken rule is a row without a record.
    """
    store = CatalogStore(spark, catalog_root or default_catalog_root(spark, data_dir) + "-quarantine")
    load_id = "q-" + batch_load_id(spark, data_dir)
    dump = _dump(spark, data_dir).materialize()
    initial = stored_tables(spark, data_dir)
    # A rerun finds the good records in the catalog already; it compares with the one before them.
    base = store.folder_before(load_id)
    stored = read_catalog(spark, base) if base else initial or empty_catalog(spark)
    qdir = attempts.fresh(f"{store.root}/quarantine/{load_id}")
    reasons = quarantine_reasons(stored, dump)
    reasons.write.parquet(f"{qdir}/reasons")
    reasons = spark.read.parquet(f"{qdir}/reasons")
    bad = reasons.select("record_pos").distinct()
    dump.record_text.join(bad, "record_pos").write.parquet(f"{qdir}/records")
    good = Dump.from_record_lines(dump.lines.join(bad, "record_pos", "left_anti")).materialize()
    committed, found = apply_batch(spark, store, good, load_id, initial)
    if committed:
        return reasons
    refused = found.select("table_name", "rule").distinct().select(
        F.lit(None).cast("long").alias("record_pos"), F.lit(None).cast("string").alias("asin"),
        F.concat_ws(" ", F.lit("load refused:"), "table_name", "rule").alias("reason"))
    return reasons.unionByName(refused)
