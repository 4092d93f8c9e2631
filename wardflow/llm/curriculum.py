"""Mix sources to target weights that change over the course of training.

Each source has a schedule: stretches of training progress (0 to 1) with a
weight at either end, linear between. The integral of a schedule is the
source's share of the words; a source supplies at most ``most_passes``
times its own words, and what it cannot supply goes to the others by their
shares. A source's documents follow each other, pass after pass, along its
demand for words. Where that demand reaches a document, the demand of all
sources together, as a share of the whole, is the document's training
position: half of all words lie before position 0.5, whatever the schedules
add up to at any moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import Scratch
from .prefix import running_totals
from .text import free_name

# A source's documents are dealt into so many blocks per shuffle partition.
BLOCKS = 4


def source_targets(sizes: DataFrame, schedule: DataFrame, most_passes: int = 3) -> DataFrame:
    """Words to take from each source, with the points of its demand curve.

    ``sizes`` has (source_no, source_size), ``schedule`` has (source_no,
    start, stop, from_weight, to_weight). A source without a schedule, or
    with weight zero throughout, gives nothing. Targets add up to the size of
    all sources together unless the sources that are wanted cannot supply it.
    """
    area = (F.col("stop") - F.col("start")) * (F.col("from_weight") + F.col("to_weight")) / 2
    sofar = Window.partitionBy("source_no").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    curve = schedule.withColumn("area", area).withColumn("until", F.sum("area").over(sofar)).groupBy("source_no").agg(
        F.sum("area").alias("weight"),
        F.sort_array(F.collect_list(F.struct(
            "start", "stop", "from_weight", "to_weight", (F.col("until") - F.col("area")).alias("since"),
            "until"))).alias("curve"))
    # Sources that reach their limit first come first; each is weighed against those not yet at theirs.
    supply = sizes.withColumn("wanted", F.sum("source_size").over(Window.partitionBy(F.lit(0)))).join(
        curve, "source_no").where(F.col("weight") > 0).withColumn("limit", F.col("source_size") * most_passes)
    line = Window.partitionBy(F.lit(0)).orderBy(F.col("limit") / F.col("weight"), "source_no")
    rest = line.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("wanted") - F.coalesce(F.sum("limit").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = supply.withColumn("level", left / F.sum("weight").over(rest))
    open_ = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    return level.withColumn("common", F.max(open_).over(Window.partitionBy(F.lit(0)))).select(
        "source_no", "weight", "curve",
        F.least(F.col("limit").cast("double"),
                F.coalesce(F.col("common") * F.col("weight"), F.col("limit").cast("double"))).alias("target"))


def progress_at(share: Column, weight: Column, curve: Column) -> Column:
    """Point of the schedule at which a source has met a share (0 to 1) of its demand."""
    reached = share * weight
    piece = F.element_at(F.filter(curve, lambda p: (p["since"] <= reached) & (p["until"] > p["since"])), -1)
    a, span = piece["from_weight"], piece["stop"] - piece["start"]
    slope = (piece["to_weight"] - a) / span
    need = reached - piece["since"]
    # Solves a*x + slope*x*x/2 = need in the form that also holds for slope 0.
    root = F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * slope * need))
    return piece["start"] + F.least(span, F.when(need <= 0, F.lit(0.0)).otherwise(2 * need / (a + root)))


def total_demand(targets: DataFrame) -> DataFrame:
    """One row: ``total``, the words that all sources together ask for by any point of the schedule.

    ``targets`` comes from ``source_targets``. Between two points where a
    schedule's stretch starts or ends, the demand by t is c0 + c1*t + c2*t*t;
    ``total`` lists (at, c0, c1, c2) in order, one per such point. A stretch adds
    its rate and slope to all that follows its start and takes them away again
    behind its end. ``words`` is the demand of the whole schedule.
    """
    stretch = targets.where("target > 0").select(
        (F.col("target") / F.col("weight")).alias("scale"), F.inline("curve")).where("stop > start")
    slope = (F.col("to_weight") - F.col("from_weight")) / (F.col("stop") - F.col("start"))
    ends = stretch.select(F.inline(F.array(
        F.struct(F.col("start").alias("at"), (F.col("scale") * F.col("from_weight")).alias("rate"),
                 (F.col("scale") * slope).alias("slope")),
        F.struct(F.col("stop").alias("at"), (-F.col("scale") * F.col("to_weight")).alias("rate"),
                 (-F.col("scale") * slope).alias("slope")))))
    at, rate, slope = F.col("at"), F.col("rate"), F.col("slope")
    changes = ends.groupBy("at").agg(F.sum(slope * at * at / 2 - rate * at).alias("c0"),
                                     F.sum(rate - slope * at).alias("c1"), F.sum(slope / 2).alias("c2"))
    sofar = Window.partitionBy(F.lit(0)).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    points = changes.select("at", *[F.sum(c).over(sofar).alias(c) for c in ("c0", "c1", "c2")])
    return points.agg(F.sort_array(F.collect_list(F.struct("at", "c0", "c1", "c2"))).alias("total")).join(
        targets.agg(F.sum("target").alias("words")))


def training_position(point: Column, total: Column, words: Column) -> Column:
    """Share of all words that come before a point of the schedule."""
    piece = F.element_at(F.filter(total, lambda p: p["at"] <= point), -1)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), (
        piece["c0"] + point * (piece["c1"] + point * piece["c2"])) / words))


def plan_mix(docs: DataFrame, schedule_of, most_passes: int = 3) -> DataFrame:
    """What the mix takes of every document, and when.

    ``docs`` has (doc_id, source, size in words); ``schedule_of`` turns the
    numbered sources (source_no from 0 by code point, NULL last) into their
    schedule. Returns per row: doc_id, source, size, source_size, target,
    taken (words, repeats counted) and positions, one per pass that takes
    words of it. The last document of a source's last pass may be taken in
    part, so a source meets its target to the word. Documents without words
    take none and have no position. Within a source, documents follow each
    other by a hash of doc_id; reruns agree.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    docs = scratch.save(docs.withColumn("source_key", F.struct(
        F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))), "sized")
    totals = docs.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = scratch.save(totals.withColumn(
        "source_no", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("source_key")) - 1), "sources")
    targets = source_targets(sources.select("source_no", "source_size"), schedule_of(sources), most_passes)
    wanted = scratch.save(sources.join(targets, "source_no", "left"), "targets")
    wanted = wanted.join(F.broadcast(total_demand(wanted)))

    blocks = BLOCKS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank = F.xxhash64("doc_id", "size")
    dealt = docs.withColumn("rank", rank).withColumn(
        "block", F.floor((F.col("rank") / F.lit(2.0**64) + 0.5) * blocks).cast("int"))
    lined = running_totals(dealt, "block", ["rank", "doc_id"], ["size"], ["source_key"])

    full = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    rest = F.coalesce(F.round("target"), F.lit(0)).cast("long") - F.col("full") * F.col("source_size")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before_size")))
    passes = F.when(F.col("size") > 0, F.col("full") + F.when(F.col("extra") > 0, 1).otherwise(0)).otherwise(0)

    def share(n: Column) -> Column:
        return F.try_divide(n * F.col("source_size") + F.col("before_size"), F.col("target"))

    points = F.transform(F.sequence(F.lit(0).cast("long"), F.col("passes") - 1),
                         lambda n: progress_at(share(n), F.col("weight"), F.col("curve")))
    positions = F.when(F.col("passes") > 0, F.transform(
        points, lambda p: training_position(p, F.col("total"), F.col("words")))).otherwise(F.array().cast("array<double>"))
    return (lined.join(wanted, "source_key").withColumn("full", full).withColumn("rest", rest)
            .withColumn("extra", extra).withColumn("passes", passes.cast("long"))
            .select("doc_id", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
                    (F.col("full") * F.col("size") + F.col("extra")).alias("taken"), positions.alias("positions")))


def tapering_schedule(weights: tuple[float, ...] = (5.0, 2.0, 1.0), swing: float = 0.5):
    """Schedules with the given mean weights, dealt to the sources in turn.

    The heaviest weight starts ``swing`` above its mean and ends as far below
    it, the lightest does the reverse, and those between stay as they are.
    """
    def turn(values: list[float]) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), (F.col("source_no") % len(weights) + 1).cast("int"))

    tilt = [w * swing * ((w == max(weights)) - (w == min(weights))) for w in weights]
    return lambda sources: sources.select(
        "source_no", F.lit(0.0).alias("start"), F.lit(1.0).alias("stop"),
        turn([w + t for w, t in zip(weights, tilt)]).alias("from_weight"),
        turn([w - t for w, t in zip(weights, tilt)]).alias("to_weight"))


def mix_documents(docs: DataFrame, words: Column, schedule_of, most_passes: int = 3) -> DataFrame:
    """The documents in training order, repeated and left out as the mix asks; columns unchanged.

    Whole documents only: one that the mix takes in part is in if at least
    half of it is taken. Documents without words are in once, at the start.
    Repeated rows are planned as one and stay together.
    """
    key, position = free_name(docs, "mix_key"), free_name(docs, "mix_position")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "source", "text"))
    rows = keyed.select(F.col(key).alias("doc_id"), "source", words.alias("size")).groupBy("doc_id", "source").agg(
        F.sum("size").alias("size"))
    plan = plan_mix(rows, schedule_of, most_passes)
    part = F.col("taken") % F.nullif(F.col("size"), F.lit(0))
    times = F.when(F.col("size") == 0, F.array(F.lit(0.0))).when(
        (part > 0) & (2 * part < F.col("size")), F.slice("positions", 1, F.size("positions") - 1)).otherwise(
        F.col("positions"))
    placed = plan.select(F.col("doc_id").alias(key), F.explode(times).alias(position))
    return keyed.join(placed, key).orderBy(position, key).select(
        *[F.col(f"`{c}`") for c in docs.columns])
