"""Training order of a mix of sources whose weights change over time.

Each source gets a target number of words.  Its weight schedule, integrated
over training time, says how many of them are wanted by any moment; inverted,
it gives every document the moment at which its source's demand reaches it.
Documents sorted by that moment are the training order.

Within a source, documents are ordered by a hash of their id and counted in
`BUCKETS` parts, so that a source with most of the rows is never one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.frames import plain_names
from bourse.sources.tables import read_landed

BUCKETS = 4096
#: Documents looked at to fill what the last whole document leaves of a target.
FILLERS = 64
#: Columns that `mixed` adds.
ADDED = ("_size", "_source_size", "_target", "_moments")


def word_count(text: Column) -> Column:
    """Number of runs of anything but white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], ramps: Sequence[tuple[float, float]],
                   most_repeats: int) -> DataFrame:
    """Words wanted of each source: shares of all words by weight, at most
    `most_repeats` times what the source has; the excess is shared again by
    weight until no source is above.  `sizes` has source and source_size.

    Weights and ramps repeat over the sources in code point order, null last.
    One row for each source goes through one task.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("rank") % len(values) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", (F.col("source_size") * most_repeats).alias("cap"),
                           pick([float(w) for w in weights]).alias("weight"),
                           pick([float(a) for a, _ in ramps]).alias("opening"),
                           pick([float(b) for _, b in ramps]).alias("closing"))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    # Words for a unit of weight if this source and all in less need of a cap stay below theirs.
    level = (total - capped) / left
    leveled = ranked.withColumn("level", F.when(level <= F.col("cap") / F.col("weight"), level))
    return leveled.withColumn("target", F.least(F.col("cap").cast("double"),
                                                F.max("level").over(Window.partitionBy()) * F.col("weight"))
                              ).drop("level", "cap", "weight")


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1),
          ramps: Sequence[tuple[float, float]] = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5)),
          most_repeats: int = 3) -> DataFrame:
    """`docs` (doc_id, source, text and any others) with _size, _source_size,
    _target and _moments, the times between 0 and 1 at which the document is due:
    none if the mix leaves it out, several if it is repeated.  They replace columns
    of the same names.

    A ramp holds a source's relative weight when training opens and closes.
    Whole documents are taken.  A null source is a source of its own.  A document
    without words has size 0, and is due as often as its place says.  Equal rows
    count one by one.  Reruns agree.
    """
    place = F.xxhash64("doc_id")
    names, docs = docs.columns, plain_names(docs, "doc_id", "source", "text")
    columns = docs.columns
    sized = docs.withColumns({"_size": word_count(F.col("text")), "_place": place,
                              "_bucket": F.pmod(F.shiftright(place, 32), F.lit(BUCKETS)).cast("int")})
    # Null sources must meet in joins, too.
    sized = sized.withColumn("_source", F.to_json(F.struct("source")))
    counts = sized.groupBy("_source", "_bucket").agg(F.sum("_size").alias("words"), F.first("source").alias("source"))
    sizes = counts.groupBy("_source").agg(F.sum("words").alias("source_size"), F.first("source").alias("source"))
    targets = source_targets(sizes.select("source", "source_size"), weights, ramps, most_repeats)
    targets = targets.withColumn("_source", F.to_json(F.struct("source"))).drop("source")
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_source", "_bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("_before")
                           ).join(targets, "_source")

    within = Window.partitionBy("_source", "_bucket").orderBy("_place", "doc_id", "_size")
    counted = lambda rows, starts: rows.withColumn(
        "_start", F.sum("_size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    ).join(starts, ["_source", "_bucket"]).withColumns({
        "_start": F.col("_before") + F.col("_start"),
        "_passes": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
    }).withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size"))

    # The first document that doesn't fit into the rest, and those after it, may leave
    # room for smaller ones: of the next few, each is taken that still fits.
    fits = F.col("_start") + F.col("_size") <= F.col("_rest")
    narrow = counted(sized.select("_source", "_bucket", "_place", "doc_id", "_size"), starts)
    after = narrow.filter(~fits & (F.col("_size") > 0)).withColumn(
        "_next", F.row_number().over(Window.partitionBy("_source").orderBy("_start"))).filter(F.col("_next") <= FILLERS)
    fillers = after.groupBy("_source").agg(
        F.sort_array(F.collect_list(F.struct("_start", "_size"))).alias("next"),
        F.first("_rest").alias("rest"), F.min("_start").alias("filled")).select("_source", F.expr("""
            aggregate(next, struct(filled as filled, cast(array() as array<bigint>) as taken),
                      (done, one) -> if(done.filled + one._size <= rest,
                                        struct(done.filled + one._size as filled, array_append(done.taken, one._start) as taken),
                                        done),
                      -- one more that overshoots by less than would be missing
                      done -> array_compact(array_append(done.taken, array_min(transform(
                          filter(next, one -> !array_contains(done.taken, one._start)
                                              and one._size < 2 * (rest - done.filled)),
                          one -> struct(one._size, one._start)))._start)))""").alias("_fillers"))

    last = fits | F.coalesce(F.array_contains("_fillers", F.col("_start")) & (F.col("_size") > 0), F.lit(False))
    times = (F.col("_passes") + last.cast("int")).cast("int")
    # Demand rises with weight opening + (closing - opening) * t; this is its inverse.
    share = lambda turn: F.least(F.lit(1.0), (F.col("_start") + F.col("_size") / 2 + turn * F.col("source_size"))
                                 / F.greatest(F.col("target"), F.lit(1.0)))
    opening, both = F.col("opening"), F.col("opening") + F.col("closing")
    moment = lambda turn: both * share(turn) / (opening + F.sqrt(
        opening * opening + (F.col("closing") - opening) * both * share(turn)))
    turns = F.when(times > 0, F.sequence(F.lit(0), times - 1)).otherwise(F.array().cast("array<int>"))
    # The fillers come with the buckets' starts, so that no text moves by its source.
    found = counted(sized, starts.join(fillers, "_source", "left")).select(
        *columns, "_size", "source_size", "target", F.transform(turns, moment))
    found = found.toDF(*columns, *ADDED)
    return found.select(*(F.col(column).alias(name) for column, name in zip(columns, names) if name not in ADDED), *ADDED)


def training_order(docs: DataFrame, moment: str | None = None, **mix) -> DataFrame:
    """`docs` once for each time that the mix (options of `mixed`) wants them, sorted by
    that time over all partitions.  `moment` names a column to add that holds the time, for
    steps that move rows; it replaces one of the same name."""
    if moment:
        docs = docs.drop(moment)
    plain = plain_names(docs, "doc_id", "source", "text")
    due = mixed(plain, **mix).withColumn("_moment", F.explode("_moments"))
    due = due.repartitionByRange("_moment", "doc_id").sortWithinPartitions("_moment", "doc_id")
    if moment:
        return due.select(*plain.columns, "_moment").toDF(*docs.columns, moment)
    return due.select(*plain.columns).toDF(*docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document, by when it is first due."""
    docs = read_landed(spark, root, "documents").select("doc_id", "source", "text")
    return mixed(docs).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.size("_moments") * F.col("_size")).cast("long").alias("taken"),
        F.get("_moments", F.lit(0)).alias("first_due")).orderBy(F.col("first_due").asc_nulls_last(), "doc_id")
