"""Raw product metadata dumps: lines to records to the seven batch tables.

A dump is a text file with one multi-line record per product::

    Id:   1700
    ASIN: B0007ULHM9
      title: Live Masters Collection
      group: Book
      salesrank: 3
      similar: 2  0730961656  0007654321
      categories: 1
       |Books[520350]|Outdoors[538649]
      reviews: total: 1  downloaded: 1  avg rating: 4
        1995-12-9  cutomer: ATZS3TCI07U4Y6  rating: 5  votes:   4  helpful:   2

Dumps arrive as a table of physical lines (``line_id`` in global order,
``file_name``, ``line_no``, ``line``). A record starts at a line that is
exactly ``Id:``, three spaces and digits, and runs to the line before the next
one or to its file's end; lines before the first record are preamble.
``record_pos`` is the ``line_id`` of the Id line and orders records ("last
wins") whatever the crawl dates in the file names say.

The pipeline is:

* ``running_aggregates`` assigns every line its record and its rank among the
  record's path and review lines (a skew-free bucketed scan);
* one aggregation per record computes line counts and text fingerprints (hash
  aggregate) and the first value of each label over the few labelled lines;
* path and review lines are joined to their record once, numbered, and cut at
  the count their header declares.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions import text as tx
from shelfspark.operators.scan import running_aggregates
from shelfspark.schema import SCHEMAS

def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump-lines table with its declared schema."""
    return spark.read.schema(SCHEMAS["dump_lines"]).parquet(path)


def read_crawl_lines(spark: SparkSession, path: str, date: dt.date | None = None) -> DataFrame:
    """Lines of all dated crawls, or of one, as dump lines.

    ``file_name`` begins with the crawl's date, so that equal names of two crawls stay apart.
    """
    lines = spark.read.schema(SCHEMAS["crawl_lines"]).parquet(path)
    if date:
        lines = lines.where(F.col("crawl_date") == date)
    return lines.select("line_id", F.concat_ws("/", F.col("crawl_date").cast("string"), "file_name").alias("file_name"), "line_no", "line")


def crawl_date(file_name: str = "file_name") -> Column:
    """The crawl's date in a name given by :func:`read_crawl_lines`."""
    return F.to_date(F.substring_index(file_name, "/", 1))


def _first_value(label: str) -> Column:
    """Value of the record's first line that starts with ``label``."""
    has = F.col("line").startswith(label)
    return F.min_by(F.when(has, tx.rest_after(F.col("line"), label)), F.when(has, F.col("line_id")))


class Dump:
    """The records of a dump and the batch tables extracted from them.

    Every property is a lazy DataFrame. Call :meth:`materialize` before
    deriving several tables in one job so that the line scan runs once.
    """

    def __init__(self, lines: DataFrame, bucket_size: int = 1 << 18):
        self._raw = lines
        self.bucket_size = bucket_size
        self._annotated: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, path: str, **kw) -> Dump:
        return cls(read_dump_lines(spark, path), **kw)

    @classmethod
    def from_record_lines(cls, lines: DataFrame) -> Dump:
        """A dump over lines already assigned to records (a subset of :attr:`lines`)."""
        d = cls(lines)
        d._annotated = lines
        return d

    # ------------------------------------------------------------------ lines
    @property
    def lines(self) -> DataFrame:
        """Record lines: each line with its record and running counts.

        Columns: record_pos, record_line_no, line_id, file_name, line_no, line
        (one trailing CR dropped), is_path, is_review, cum_paths, cum_reviews.
        Preamble lines are dropped.
        """
        if self._annotated is None:
            clean = self._raw.select(
                "line_id", "file_name", "line_no", tx.strip_cr(F.col("line")).alias("line")
            ).select(
                "*",
                F.col("line").rlike(tx.ID_LINE).alias("is_id"),
                F.col("line").startswith(tx.PATH_PREFIX).alias("is_path"),
                F.col("line").rlike(tx.REVIEW_LINE).alias("is_review"),
            )
            scanned = running_aggregates(
                clean,
                group_cols=["file_name"],
                order_col="line_id",
                maxes={
                    "record_pos": F.when(F.col("is_id"), F.col("line_id")),
                    "record_line_no": F.when(F.col("is_id"), F.col("line_no")),
                },
                sums={
                    "cum_paths": F.col("is_path").cast("long"),
                    "cum_reviews": F.col("is_review").cast("long"),
                },
                bucket_size=self.bucket_size,
            )
            self._annotated = scanned.where(F.col("record_pos").isNotNull()).drop("is_id")
        return self._annotated

    def materialize(self, eager: bool = True) -> Dump:
        """Cut lineage with reliable checkpoints: the record lines, the records, and
        the numbered path, segment and review lines every batch table derives from.

        Jobs that derive all seven batch tables (loads, catalog checks) then
        scan the dump and aggregate its records once, not once per table.
        """
        self._annotated = self.lines.checkpoint(eager=eager)
        for name in ("records", "path_lines", "segments", "review_lines"):
            self.__dict__.pop(name, None)
        for name in ("records", "path_lines", "segments", "review_lines"):
            self.__dict__[name] = getattr(self, name).checkpoint(eager=eager)
        return self

    # ---------------------------------------------------------------- records
    @cached_property
    def records(self) -> DataFrame:
        """One row per record with its raw fields and line statistics.

        Counts, offsets and fingerprints over all lines are numeric, so they
        run as a hash aggregate. Only the labelled field lines (a few per
        record) go through the ordered ``min_by`` aggregate for the first value
        of each label. The two meet on ``record_pos``, one row each.
        """
        ln = self.lines
        line = F.col("line")
        at_start = F.col("line_id") == F.col("record_pos")
        nonempty = line != ""
        offset = F.col("line_no") - F.col("record_line_no")
        stats = ln.groupBy("record_pos").agg(
            F.max((line == tx.DISCONTINUED_LINE).cast("int")).alias("disc"),
            F.sum(F.col("is_path").cast("long")).alias("n_path_lines"),
            F.sum(F.col("is_review").cast("long")).alias("n_review_lines"),
            F.max(F.when(at_start, F.col("cum_paths"))).alias("start_paths"),
            F.max(F.when(at_start, F.col("cum_reviews"))).alias("start_reviews"),
            F.max(F.when(nonempty, F.col("line_id"))).alias("last_text_line"),
            # Exact-text fingerprint: the non-empty lines and their offsets fix
            # the text, because the lines of a record are consecutive.
            F.bit_xor(F.when(nonempty, F.xxhash64(offset, line))).alias("fp1"),
            F.bit_xor(F.when(nonempty, F.xxhash64(line, offset, F.lit("fp")))).alias("fp2"),
            F.count(F.when(nonempty, 1)).alias("n_text_lines"),
            F.max(F.when(nonempty, offset)).alias("last_offset"),
        )
        labels = [tx.ASIN_LABEL, tx.TITLE_LABEL, tx.GROUP_LABEL, tx.SALESRANK_LABEL, tx.SIMILAR_LABEL,
                  tx.CATEGORIES_LABEL, tx.REVIEWS_LABEL]
        is_field = at_start
        for label in labels:
            is_field = is_field | line.startswith(label)
        fields = ln.where(is_field).groupBy("record_pos").agg(
            F.min("file_name").alias("file_name"),
            F.max(F.when(at_start, line.substr(F.lit(7), F.length(line)))).alias("id_text"),
            _first_value(tx.ASIN_LABEL).alias("asin"),
            _first_value(tx.TITLE_LABEL).alias("title_text"),
            _first_value(tx.GROUP_LABEL).alias("group_text"),
            _first_value(tx.SALESRANK_LABEL).alias("salesrank_text"),
            _first_value(tx.SIMILAR_LABEL).alias("similar_text"),
            _first_value(tx.CATEGORIES_LABEL).alias("categories_text"),
            _first_value(tx.REVIEWS_LABEL).alias("reviews_text"),
        )
        agg = fields.join(stats, "record_pos")
        return agg.select(
            "record_pos",
            "file_name",
            F.col("id_text").try_cast("bigint").alias("id"),
            "asin",
            "title_text",
            "group_text",
            "salesrank_text",
            tx.to_int(F.col("salesrank_text")).alias("salesrank_value"),
            "similar_text",
            tx.to_int(F.col("categories_text")).alias("declared_paths"),
            tx.to_int(F.get(F.split(F.col("reviews_text"), " "), 4)).alias("declared_reviews"),
            (F.col("disc") > 0).alias("discontinued"),
            "n_path_lines",
            "n_review_lines",
            "start_paths",
            "start_reviews",
            "last_text_line",
            "fp1",
            "fp2",
            "n_text_lines",
            "last_offset",
        )

    # ------------------------------------------------------ extracted tables
    @property
    def entries(self) -> DataFrame:
        """One product row per record, with the record's place and file; a discontinued record has NULL fields."""
        r = self.records
        live = ~F.col("discontinued")
        return r.select(
            "record_pos",
            "file_name",
            "asin",
            "id",
            F.when(live, F.col("title_text")).alias("title"),
            F.when(live, F.col("salesrank_value")).alias("salesrank"),
            F.when(live, F.col("group_text")).alias("group_name"),
        )

    @property
    def products(self) -> DataFrame:
        """One product row per record: :attr:`entries` without the file."""
        return self.entries.drop("file_name")

    @property
    def groups(self) -> DataFrame:
        """Distinct non-NULL group names, compared exactly."""
        return self.products.where(F.col("group_name").isNotNull()).select(
            F.col("group_name").alias("name")).distinct()

    @property
    def similar(self) -> DataFrame:
        """One directed link per target code on each record's similar line."""
        items = self.records.where(F.col("similar_text").isNotNull()).select(
            "record_pos", "asin", F.posexplode(F.split(F.col("similar_text"), "  ")).alias("pos", "item"))
        return items.where((F.col("pos") >= 1) & (F.col("item") != "")).select(
            "record_pos",
            F.col("pos").cast("int").alias("item_no"),
            F.col("asin").alias("product_asin"),
            F.col("item").alias("similar_asin"),
        )

    @cached_property
    def path_lines(self) -> DataFrame:
        """Counted path lines: the first ``categories: N`` path lines of a record."""
        rec = self.records.select("record_pos", "asin", "declared_paths", "start_paths")
        ln = self.lines.where(F.col("is_path")).select("record_pos", "line_id", "line", "cum_paths")
        j = ln.join(rec, "record_pos")
        path_no = (F.col("cum_paths") - F.col("start_paths") - 1).cast("int")
        return j.select("record_pos", "asin", "line", path_no.alias("path_no")).where(
            F.col("path_no") < F.coalesce(F.col("declared_paths"), F.lit(0)))

    @property
    def category_paths(self) -> DataFrame:
        return self.path_lines.select("record_pos", "path_no", F.col("asin").alias("product_asin"))

    @cached_property
    def segments(self) -> DataFrame:
        """Every ``|name[id]`` segment of every counted path line."""
        body = F.col("line").substr(F.lit(4), F.length(F.col("line")))
        seg = self.path_lines.select(
            "record_pos", "asin", "path_no", F.posexplode(F.split(body, r"\|")).alias("pos", "segment"))
        return seg.where(F.col("pos") >= 1).select(
            "record_pos",
            "path_no",
            F.col("pos").cast("int").alias("depth"),
            F.col("asin").alias("product_asin"),
            tx.last_bracket_id(F.col("segment")).alias("category_id"),
            tx.segment_name(F.col("segment")).alias("name"),
        )

    @property
    def path_nodes(self) -> DataFrame:
        return self.segments.select("record_pos", "path_no", "depth", "product_asin", "category_id")

    @property
    def categories(self) -> DataFrame:
        """One name per category id; the last occurrence wins, NULL included."""
        s = self.segments
        return s.groupBy(F.col("category_id").alias("id")).agg(
            F.max_by("name", F.struct("record_pos", "path_no", "depth")).alias("name"))

    @cached_property
    def review_lines(self) -> DataFrame:
        """Counted review lines, parsed: the first D lines after the header."""
        rec = self.records.select("record_pos", "asin", "declared_reviews", "start_reviews")
        ln = self.lines.where(F.col("is_review")).select("record_pos", "line", "cum_reviews")
        j = ln.join(rec, "record_pos")
        review_no = (F.col("cum_reviews") - F.col("start_reviews") - 1).cast("int")
        tok = F.split(F.col("line"), " +")
        return j.select(
            "record_pos",
            review_no.alias("review_no"),
            F.col("asin").alias("product_asin"),
            tx.to_date_unpadded(F.get(tok, 1)).alias("review_date"),
            F.get(tok, 3).alias("customer_id"),
            tx.to_int(F.get(tok, 5)).alias("rating"),
            tx.to_int(F.get(tok, 7)).alias("votes"),
            tx.to_int(F.get(tok, 9)).alias("helpful"),
            "declared_reviews",
        ).where(F.col("review_no") < F.coalesce(F.col("declared_reviews"), F.lit(0))).drop("declared_reviews")

    @property
    def reviews(self) -> DataFrame:
        return self.review_lines

    def batch_tables(self) -> dict[str, DataFrame]:
        """The seven batch tables in catalog column order (record_pos dropped)."""
        return {
            "product_groups": self.groups,
            "products": self.products.drop("record_pos"),
            "similar_products": self.similar.select("product_asin", "similar_asin"),
            "reviews": self.reviews.select(
                "product_asin", "review_date", "customer_id", "review_no", "rating", "votes", "helpful"),
            "categories": self.categories,
            "category_paths": self.category_paths.select("product_asin", "path_no"),
            "path_nodes": self.path_nodes.select("product_asin", "path_no", "category_id", "depth"),
        }

    # -------------------------------------------------------- record reports
    @property
    def record_text(self) -> DataFrame:
        """Full text of each record, trailing empty lines removed.

        The text of one record is necessarily one value; everything that only
        compares records uses the fingerprint columns instead.
        """
        ln = self.lines
        agg = ln.groupBy("record_pos").agg(
            F.collect_list(F.struct("line_id", "line")).alias("ls"),
            F.max(F.when(F.col("line") != "", F.col("line_id"))).alias("last"),
        )
        text = F.array_join(
            F.transform(F.filter(F.array_sort("ls"), lambda x: x["line_id"] <= F.col("last")), lambda x: x["line"]),
            "\n")
        return agg.select("record_pos", text.alias("text"))

    def check_records(self) -> DataFrame:
        """Parsing and width rule breaks, one row per (record, rule)."""
        r = self.records
        rules = {
            "bad_salesrank": F.col("salesrank_text").isNotNull() & F.col("salesrank_value").isNull(),
            "short_reviews": F.col("n_review_lines") < F.col("declared_reviews"),
            "short_paths": F.col("n_path_lines") < F.col("declared_paths"),
            "partial_record": ~F.col("discontinued") & (
                F.col("title_text").isNull() | F.col("group_text").isNull() | F.col("salesrank_text").isNull()),
            "long_title": F.length("title_text") > 500,
            "long_group": F.length("group_text") > 50,
        }
        flagged = F.filter(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]), lambda x: x.isNotNull())
        per_record = r.select("record_pos", "asin", F.explode(flagged).alias("rule"))
        rv = self.review_lines
        bad_review = rv.where(
            F.col("review_date").isNull() | F.col("rating").isNull() | F.col("votes").isNull()
            | F.col("helpful").isNull()
        ).groupBy("record_pos").agg(F.first("product_asin").alias("asin")).select(
            "record_pos", "asin", F.lit("bad_review").alias("rule"))
        long_name = self.segments.where(F.length("name") > 100).groupBy("record_pos").agg(
            F.first("product_asin").alias("asin")).select("record_pos", "asin", F.lit("long_category_name").alias("rule"))
        return per_record.select("record_pos", "rule", "asin").unionByName(
            bad_review.select("record_pos", "rule", "asin")).unionByName(long_name.select("record_pos", "rule", "asin"))
