"""Reading, writing and publishing the seven catalog tables.

A catalog folder holds one Parquet table per name: ``<folder>/<table>.parquet``
(a single file or a folder of part files). Tables are always read with their
declared schemas, never inferred ones.

Loads never overwrite a catalog that readers may be using. A *catalog store*
keeps each attempt at a load in its own new folder and publishes it by
creating one small pointer file once all seven tables are written::

    <root>/versions/<load_id>/attempt=<t>/<table>.parquet/   written by Spark, with _SUCCESS
    <root>/versions/<load_id>/attempt=<t>/_parts             text: table, folder below versions/
    <root>/published/<seq>                                  text: <load_id>/attempt=<t>

A load writes only the rows it adds and the products it changes. ``_parts`` names
these and the folders of earlier loads that make up the rest of each table, oldest
first; a product counts as its last part has it. Tables of many parts are written
whole now and then.

A reader resolves the pointer with the highest sequence number, so it sees
either the old or the new catalog as a whole. A load can only publish right after the
catalog that it was built on: if another one came first, its pointer's name is taken.
An attempt without a pointer was cut short or refused; it is never read, and the next
run of the same load writes a new attempt.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.schema import CATALOG_TABLES, SCHEMAS, key_columns
from shelfspark.sources import attempts, fs

#: A table of so many parts is written whole by the next load.
MOST_PARTS = 20
OUTCOME = "load_id string, label string, table_name string, committed boolean, rows_added bigint, n_violations bigint"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_parts(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Where the rows of each table of a catalog folder are: in one place, or for a version of a store in several."""
    parts = {name: [table_path(folder, name)] for name in SCHEMAS}
    if fs.exists(spark, f"{folder}/_parts"):
        versions = folder.rstrip("/").rsplit("/", 2)[0]
        listed = [line.split("\t") for line in fs.read_text(spark, f"{folder}/_parts").splitlines()]
        parts |= {name: [f"{versions}/{path}" for table, path in listed if table == name] for name in CATALOG_TABLES}
    return parts


def read_parts(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """All rows in some parts of a table, replaced products included."""
    return spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[name])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a catalog folder with its declared schema."""
    paths = table_parts(spark, folder)[name]
    if name != "products" or len(paths) == 1:
        return spark.read.schema(SCHEMAS[name]).parquet(*paths)
    rows = spark.read.schema(SCHEMAS[name]).parquet(paths[0]).withColumn("part", F.lit(0))
    for k, path in enumerate(paths[1:], 1):
        rows = rows.unionByName(spark.read.schema(SCHEMAS[name]).parquet(path).withColumn("part", F.lit(k)))
    values = [c for c in SCHEMAS[name].names if c != "asin"]
    # A part holds a product once. Column by column, so that readers of few columns move no others.
    return rows.groupBy("asin").agg(*[F.max_by(c, "part").alias(c) for c in values])


def read_catalog(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven tables of a catalog folder, lazily."""
    return {name: read_table(spark, folder, name) for name in CATALOG_TABLES}


def empty_catalog(spark: SparkSession) -> dict[str, DataFrame]:
    """Seven empty tables with their declared schemas (a first load)."""
    return {name: spark.createDataFrame([], SCHEMAS[name]) for name in CATALOG_TABLES}


def unfinished_tables(spark: SparkSession, folder: str) -> list[str]:
    """Tables of a catalog folder that are missing or whose write was cut short.

    A single Parquet file counts as complete. A folder of part files needs its _SUCCESS marker,
    unless the catalog was written by a tool that marks none of its tables; then it needs
    part files, and no _temporary folder of a write that never ended.
    """
    parts = [(name, path, fs.list_names(spark, path) if fs.is_dir(spark, path) else None)
             for name, paths in table_parts(spark, folder).items() if name in CATALOG_TABLES for path in paths]
    marked = any("_SUCCESS" in (names or ()) for _, _, names in parts)

    def complete(path: str, names: list[str] | None) -> bool:
        if names is None:
            return fs.exists(spark, path)
        if marked:
            return "_SUCCESS" in names
        return "_temporary" not in names and any(n.endswith(".parquet") for n in names)

    bad = {name for name, path, names in parts if not complete(path, names)}
    return [name for name in CATALOG_TABLES if name in bad]


def open_catalog(spark: SparkSession, folder: str, register: bool = True) -> dict[str, DataFrame]:
    """Open a catalog folder, refusing it when any of the seven tables is missing or unfinished.

    With ``register`` the tables become temporary views under their names, so
    any later ``spark.sql`` statement can use them.
    """
    missing = unfinished_tables(spark, folder)
    if missing:
        raise FileNotFoundError(f"catalog at {folder} is incomplete: {', '.join(missing)}")
    cat = read_catalog(spark, folder)
    if register:
        for name, df in cat.items():
            df.createOrReplaceTempView(name)
    return cat


def write_catalog(cat: dict[str, DataFrame], folder: str) -> None:
    """Write the seven tables into a new folder, each sorted within partitions by its key.

    Existing tables are never replaced: writing into a folder that already
    holds one fails.

    Sorting by the product key lets Parquet row-group statistics skip most of
    a file for single-product lookups, without partitioning by a key with
    millions of values.
    """
    for name in CATALOG_TABLES:
        _write(cat[name], name, table_path(folder, name))


def _write(df: DataFrame, name: str, path: str) -> None:
    df.select(*SCHEMAS[name].names).sortWithinPartitions(*key_columns(name)).write.parquet(path)


class CatalogStore:
    """Versioned catalog folders with an atomic publish pointer.

    Each attempt at a load writes a new folder; publishing creates a pointer
    file naming that folder. Attempts that were never published are left
    alone and never read.
    """

    def __init__(self, spark: SparkSession, root: str, versions: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Folder of all attempts. Stores that share it can build on each other's tables without a copy.
        self.versions = versions or f"{self.root}/versions"
        #: Whether the tables that the first load starts from break no rule; None until that was checked, under ``lock``.
        self.starts_clean: bool | None = None
        self.lock = Lock()

    def new_version_folder(self, load_id: str) -> str:
        """A new, empty folder for one attempt at a load."""
        return attempts.fresh(f"{self.versions}/{load_id}")

    def _targets(self) -> list[str]:
        """Published version folders relative to ``versions/``, oldest first."""
        names = [n for n in fs.list_names(self.spark, f"{self.root}/published") if n.isdigit()]
        return [fs.read_text(self.spark, f"{self.root}/published/{n}").strip() for n in sorted(names)]

    def head(self) -> tuple[int, str | None]:
        """Number and folder of the published catalog; 0 and None before the first."""
        targets = self._targets()
        return len(targets), f"{self.versions}/{targets[-1]}" if targets else None

    def current(self) -> str | None:
        """load_id of the published catalog, or None before the first publish."""
        targets = self._targets()
        return targets[-1].split("/", 1)[0] if targets else None

    def current_folder(self) -> str | None:
        return self.head()[1]

    def folder_of(self, load_id: str) -> str | None:
        """The catalog as the load ``load_id`` left it; None if that load was never published."""
        found = [t for t in self._targets() if t.startswith(f"{load_id}/")]
        return f"{self.versions}/{found[-1]}" if found else None

    def folder_before(self, load_id: str) -> str | None:
        """The catalog that the load ``load_id`` was published on, or the current one if it wasn't published yet."""
        targets = self._targets()
        at = next((k for k, t in enumerate(targets) if t.startswith(f"{load_id}/")), len(targets))
        return f"{self.versions}/{targets[at - 1]}" if at else None

    def history(self) -> list[str]:
        """Published load ids, oldest first."""
        return [t.split("/", 1)[0] for t in self._targets()]

    def is_published(self, load_id: str) -> bool:
        return load_id in self.history()

    def write_version(self, folder: str, base: str | None, stored: dict[str, DataFrame]) -> None:
        """Complete a version folder that holds a load's rows: join them to those of ``base``.

        ``stored`` are the tables that the load was built on. Those that aren't in the store
        yet, or lie in very many parts there, are written to the folder first.
        """
        parts = {}
        for name in CATALOG_TABLES:
            before = table_parts(self.spark, base)[name] if base else []
            if not 0 < len(before) < MOST_PARTS:
                before = [table_path(f"{folder}/before", name)]
                _write(stored[name], name, before[0])
            parts[name] = [*before, table_path(folder, name)]
        self.write_parts(folder, parts)

    def write_parts(self, folder: str, parts: dict[str, list[str]]) -> None:
        """Make a version folder the catalog whose tables lie in ``parts``, oldest first."""
        listed = [f"{name}\t{path[len(self.versions) + 1:]}" for name in CATALOG_TABLES for path in parts[name]]
        fs.write_text(self.spark, f"{folder}/_parts", "\n".join(listed))

    def parts_before(self, load_id: str) -> dict[str, list[str]]:
        """Where the tables lie that the published load ``load_id`` was built on: all parts but its own."""
        return {name: paths[:-1] for name, paths in table_parts(self.spark, self.folder_of(load_id)).items() if name in CATALOG_TABLES}

    def publish(self, load_id: str, folder: str, after: int) -> bool:
        """Make a complete version folder the catalog, in one file creation.

        False, and nothing changes, if the catalog is no longer number ``after``, the one that the load was built on.
        """
        relative = folder[len(self.versions) + 1:]
        if not relative.startswith(f"{load_id}/"):
            raise ValueError(f"{folder} is not a version folder of {load_id}")
        return fs.write_text(self.spark, f"{self.root}/published/{after + 1:012d}", relative)

    def refused(self, load_id: str) -> str | None:
        """Folder with the outcome of a load that was refused; None if there is none."""
        return attempts.latest(self.spark, f"{self.root}/refused/load={load_id}")

    def outcomes(self) -> DataFrame:
        """What became of every load so far, published or refused: one row for each load and table.

        ``load_id``, ``label``, ``table_name``, ``committed``, ``rows_added`` and ``n_violations``.
        """
        published = self._targets()
        ids = {t.split("/", 1)[0] for t in published}
        names = [n[len("load="):] for n in fs.list_names(self.spark, f"{self.root}/refused")]
        paths = [f"{self.versions}/{t}/_outcome" for t in published] + [p for n in names if n not in ids and (p := self.refused(n))]
        return self.spark.read.schema(OUTCOME).parquet(*paths) if paths else self.spark.createDataFrame([], OUTCOME)


def row_counts(cat: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, n_rows (one job over all seven scans)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows")
             for n, df in cat.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
