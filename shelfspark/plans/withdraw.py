"""Taking a faulty crawl back out of the catalog."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.integrity import rows_near
from shelfspark.plans.load import crawl_load_id, crawl_store, load_crawls, starts_clean, stored_tables
from shelfspark.schema import CATALOG_TABLES, SCHEMAS
from shelfspark.sources.catalog import OUTCOME, CatalogStore, empty_catalog, read_catalog, read_parts, read_table, row_counts, table_parts

#: Tables with rows of a product, and the column that names it.
OF_PRODUCT = {"products": "asin", "similar_products": "product_asin", "category_paths": "product_asin", "path_nodes": "product_asin", "reviews": "product_asin"}


def product_differences(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Products that aren't the same in two versions of a store, in their own row or in their links, paths, nodes or reviews.

    ``change`` is ``removed``, ``added`` or ``changed``. Rows that differ in number only count as a difference, too.
    Parts that both versions hold can't differ, so only the others are compared.
    """
    parts = [table_parts(spark, folder) for folder in (old, new)]
    apart = {t: [read_parts(spark, t, [p for p in mine[t] if p not in other[t]]) for mine, other in (parts, parts[::-1])] for t in OF_PRODUCT}
    products = [read_table(spark, folder, "products") for folder in (old, new)]
    # A product counts as its last part has it, so those in other parts are looked up in both versions.
    written = apart["products"][0].unionByName(apart["products"][1]).select("asin").distinct().checkpoint(eager=True)
    apart["products"] = [rows_near(rows, "asin", written) for rows in products]
    differing = []
    for table, asin in OF_PRODUCT.items():
        both = apart[table][0].withColumn("more", F.lit(-1)).unionByName(apart[table][1].withColumn("more", F.lit(1)))
        differing.append(both.groupBy(*SCHEMAS[table].names).agg(F.sum("more").alias("more")).where("more <> 0").select(F.col(asin).alias("asin")))
    out = reduce(DataFrame.unionByName, differing).distinct().checkpoint(eager=True)
    asins = out
    for name, folder, rows in (("old", old, products[0]), ("new", new, products[1])):
        held = rows_near(rows, "asin", asins).select("asin", F.col("salesrank").alias(f"{name}_salesrank"), F.lit(True).alias(f"in_{name}"))
        reviews = rows_near(read_table(spark, folder, "reviews"), "product_asin", asins).groupBy(F.col("product_asin").alias("asin")).agg(
            F.count(F.lit(1)).alias(f"{name}_reviews"))
        out = out.join(held, "asin", "left").join(reviews, "asin", "left")
    change = F.when(F.col("in_old") & F.col("in_new").isNull(), "removed").when(F.col("in_new") & F.col("in_old").isNull(), "added").otherwise("changed")
    return out.select("asin", change.alias("change"), "old_salesrank", "new_salesrank",
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in ("old_reviews", "new_reviews")])


def withdraw_crawl(spark: SparkSession, data_dir: str, crawl_date: dt.date | None = None, catalog_root: str | None = None) -> DataFrame:
    """Make the catalog what it would be without one crawl, by default the earliest, and return the products that this changes.

    All crawls are loaded first, if they aren't yet. Those after the withdrawn one are then
    decided anew on the catalog that it was loaded on: one that was refused because of it may
    go in now. The result is published in one step, with an entry in the store's history.
    A crawl that was refused has left nothing to withdraw. Other loads published since the
    crawl would be lost, so the withdrawal stops with an error if there are any.
    """
    store = crawl_store(spark, data_dir, catalog_root, "withdrawals")
    dates = load_crawls(spark, data_dir, store)
    start = stored_tables(spark, data_dir) or empty_catalog(spark)
    crawl_date = crawl_date or min(dates, default=None)
    load_id = crawl_date and crawl_load_id(spark, data_dir, crawl_date)
    if not load_id or not store.is_published(load_id):
        return spark.createDataFrame([], "asin string, change string, old_salesrank int, new_salesrank int, old_reviews bigint, new_reviews bigint")

    withdrawal = f"without-{load_id}"
    if not store.is_published(withdrawal):
        number, current = store.head()
        since = store.history()[store.history().index(load_id):]
        if others := set(since) - {crawl_load_id(spark, data_dir, d) for d in dates}:
            raise ValueError(f"loads that are no crawls came after the crawl of {crawl_date}: {', '.join(sorted(others))}")
        base, parts = store.folder_before(load_id), store.parts_before(load_id)
        replay = CatalogStore(spark, f"{store.root}/replays/{withdrawal}", store.versions)
        if not replay.head()[0] and (base or starts_clean(store, start)):
            folder = replay.new_version_folder("start")
            replay.write_parts(folder, parts)
            replay.publish("start", folder, after=0)
        load_crawls(spark, data_dir, replay, after=crawl_date, initial=read_catalog(spark, base) if base else start)
        left = replay.current_folder()
        folder = store.new_version_folder(withdrawal)
        store.write_parts(folder, table_parts(spark, left) if left else parts)
        counts = [{r["table_name"]: r["n_rows"] for r in row_counts(read_catalog(spark, f)).collect()} for f in (current, folder)]
        spark.createDataFrame([(withdrawal, f"without {crawl_date}", t, True, counts[1][t] - counts[0][t], 0) for t in CATALOG_TABLES], OUTCOME).coalesce(
            1).write.parquet(f"{folder}/_outcome")
        if not store.publish(withdrawal, folder, after=number):
            raise RuntimeError("another load was published during the withdrawal; run it again")
    return product_differences(spark, store.folder_before(withdrawal), store.folder_of(withdrawal))
