"""Mixes sources to target numbers of words by entropy balancing.

Every document gets a rate, the mean number of its copies in the mix: from 0 to 2, and 1
as long as its source needs no change. Of all rates that give each source its target,
those nearest to 1 in entropy tilt the odds of a document exponentially with its size:
``rate = 2 / (1 + exp(-tilt * size))``. The tilt of each source is where the convex dual
problem has no slope left; Newton's method finds it for all sources at once. Rates are
then rounded to whole copies so that each source stays near its target.

Everything is expressed in DataFrame functions. Newton's steps read the number of
documents of each source and size, not the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.columns import whole_row
from shelfspark.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: Words in the mix for each word in the corpus.
SHARE = 1.5
#: A document's copies at most, and so a source's target for each of its words.
MOST = 2
#: Documents whose rates are rounded together, about.
ROUNDED_TOGETHER = 1000
_ONE = 1 << 20


def words(text: str = "text") -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source``, its ``source_size``, ``documents`` and ``target``.

    Sources in the order of their code points, null last, take the weights in turn. They
    deal out ``share`` of all words by weight, but none gets over twice its size; what is
    over goes to the others by weight. There is one row for each source, so sorting them is little work.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    nth = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", (F.col("source_size") * MOST).cast("double"))
    # Sources fill up in this order. ``level``: words for each unit of weight if all sources before this one are full.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("level", (share * F.sum("source_size").over(everything) - full) / rest)
    sources = sources.withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(
        (F.col("most") / F.col("weight")).alias("at"), "level"))).over(everything)["level"])
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return sources.select("source", "source_size", "documents", target.alias("target"))


def _rate(tilt: str = "tilt", size: str = "size", unit: str = "unit") -> Column:
    return MOST / (1 + F.exp(-F.col(tilt) * F.col(size) / F.col(unit)))


def tilts(sizes: DataFrame, wanted: DataFrame, scratch: Scratch, steps: int = 60) -> DataFrame:
    """Adds ``unit`` and ``tilt`` to the rows of ``wanted``. Full sources have no finite tilt; theirs is null.

    A Newton step that leaves the bracket known to hold the solution is replaced by the
    bracket's middle, so that the method always converges.
    """
    histogram = scratch.keep(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    # Sizes are measured in the length of the text that the mean word stands in.
    unit = histogram.groupBy("source").agg((F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))).alias("unit"))
    state = wanted.alias("w").join(unit.alias("u"), F.expr("w.source <=> u.source"), "left").select("w.*", "unit")
    open_ = F.col("target") < F.col("source_size") * MOST * (1 - 1e-12)
    state = scratch.keep(state.select("*", F.when(open_, F.lit(0.0)).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(1.0).alias("off")))
    for _ in range(steps):
        rate = _rate()
        sums = histogram.alias("h").join(state.where("tilt is not null").alias("s"), F.expr("h.source <=> s.source")).select(
            "s.source", "n", "size", "unit", "tilt").groupBy("source").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("words"),
            F.sum(F.col("n") * F.col("size") * F.col("size") / F.col("unit") * rate * (1 - rate / MOST)).alias("slope"))
        over = F.col("words") - F.col("target")
        step = F.col("tilt") - over / F.col("slope")
        state_next = state.alias("s").join(sums.alias("m"), F.expr("s.source <=> m.source"), "left").select("s.*", "words", "slope").select(
            "source", "source_size", "documents", "target", "unit", "tilt",
            F.when(over < 0, F.col("tilt")).otherwise(F.col("low")).alias("low"),
            F.when(over > 0, F.col("tilt")).otherwise(F.col("high")).alias("high"),
            step.alias("step"), F.coalesce(F.abs(over) / F.greatest("target", F.lit(1.0)), F.lit(0.0)).alias("off"))
        inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
        tilt = F.when(F.col("off") < 1e-9, F.col("tilt")).when(inside, F.col("step")).otherwise((F.col("low") + F.col("high")) / 2)
        state = scratch.keep(state_next.select("source", "source_size", "documents", "target", "unit",
                                               F.when(F.col("tilt").isNotNull(), tilt).alias("tilt"), "low", "high", "off"))
        if state.where("off >= 1e-9").isEmpty():
            return state.drop("low", "high", "off")
    raise RuntimeError(f"no tilt found in {steps} steps")


def mix(sizes: DataFrame, scratch: Scratch) -> DataFrame:
    """Adds ``source_size``, ``target``, ``rate`` and ``copies`` (0 to 2) to rows with ``doc_id``, ``source`` and ``size``.

    Rates are added up in groups of documents of one source, from large to small ones,
    and a copy is due at every whole number passed. Small documents then take or leave
    one copy each as long as their group is short of, or over, its words. Reruns agree.
    Rows that repeat count by themselves; documents without words get rate 1.
    """
    sizes = scratch.keep(sizes)
    wanted = scratch.keep(targets(sizes))
    state = tilts(sizes, wanted, scratch)
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("tilt").isNull(), float(MOST)).otherwise(_rate())
    group = F.pmod(F.xxhash64("doc_id", "size"), 1 + F.floor(F.col("documents") / ROUNDED_TOGETHER))
    rows = sizes.alias("d").join(state.alias("s"), F.expr("d.source <=> s.source")).select(
        "d.*", "source_size", "target", rate.alias("rate"), group.alias("group"), F.round(rate * _ONE).cast("long").alias("parts"))
    together = Window.partitionBy("source", "group")
    passed = F.sum("parts").over(together.orderBy(F.desc("size"), "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("passed", passed + F.pmod(F.xxhash64("source", "group"), F.lit(_ONE)))
    rows = rows.withColumn("copies", F.floor(F.col("passed") / _ONE) - F.floor((F.col("passed") - F.col("parts")) / _ONE))
    short = F.sum(F.col("size") * (F.col("parts") / _ONE - F.col("copies"))).over(together)
    rows = rows.withColumn("short", F.round(short, 3))
    may = F.when(F.col("short") > 0, F.col("copies") < MOST).otherwise(F.col("copies") > 0) & (F.col("size") > 0)
    upto = F.sum(F.when(may, F.col("size")).otherwise(0)).over(together.orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    change = F.when(may & (upto <= F.abs("short")), F.signum("short")).otherwise(0)
    return rows.select(*sizes.columns, "source_size", "target", "rate", (F.col("copies") + change).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, with all its columns.

    Rows that share their ``doc_id`` and text are all taken as often as the one that is taken most.
    """
    print_ = F.xxhash64(F.coalesce("text", F.lit("")))
    taken = mix(docs.select("doc_id", "source", words().alias("size"), print_.alias("print")), Scratch(docs.sparkSession, "mixing"))
    taken = taken.where("copies > 0").groupBy("doc_id", "print").agg(F.max("copies").alias("copies"))
    both = docs.select(whole_row(docs)).select("row", F.col("row.doc_id").alias("id"), F.xxhash64(
        F.coalesce("row.text", F.lit(""))).alias("print2")).join(taken, F.expr("id <=> doc_id and print2 = print"))
    return both.select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: how many words the mix takes from each, beside its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    taken = mix(docs.select("doc_id", "source", words().alias("size")), Scratch(spark, "mixing"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "rate")
