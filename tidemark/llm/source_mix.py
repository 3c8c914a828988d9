"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis), so that better documents tend to come first. A
source is taken in that order up to its word budget: whole passes over the
source first, then the front of one more pass. The border of the last pass is
found from sums over key ranges and then inside one range alone, so no task
ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import keep, unused_name

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_PASSES = 2.0
KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_quality(text: Column, size: Column) -> Column:
    """Between 0 and 1: falls with the share of symbols that prose hardly uses."""
    return 1 / (1 + 4 * F.coalesce(F.regexp_count(text, F.lit("[#$%&*|<>{}]")), F.lit(0)) / F.greatest(size, F.lit(1)))


def draw(docs: DataFrame, key: str, text: str, source: str, seed: int, into: str) -> DataFrame:
    """Adds a struct ``into`` of id, source, size, order (the exponential key) and key range."""
    size, order = unused_name(docs, "_size"), unused_name(docs, "_order")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + 0.5) * 2.0**-53
    return (
        docs.withColumn(size, word_count(F.col(text)))
        .withColumn(order, -F.log(uniform) / prose_quality(F.col(text), F.col(size)))
        .withColumn(
            into,
            F.struct(
                F.col(key).alias("id"),
                F.col(source).alias("source"),
                F.col(size).alias("size"),
                F.col(order).alias("order"),
                F.least((KEY_RANGES * (1 - F.exp(-F.col(order)))).cast("int"), F.lit(KEY_RANGES - 1)).alias("range"),
            ),
        )
        .drop(size, order)
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds each source's ``target`` to a table of (source, source_size).

    Sources share ``share`` of all words by their weights, but none gets over
    ``most`` times its size; what is cut off goes to the others by weight.
    Sources reach their limit in the order of limit by weight, so running sums
    in that order give the level at which the rest share. One row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    below = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(below), F.lit(0.0))) / (F.col("weights") - F.coalesce(F.sum("weight").over(below), F.lit(0.0)))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(most))
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("weights", F.sum("weight").over(everything))
        .withColumn("level", level)
        .withColumn("full", F.col("fill") <= F.col("level"))
        .withColumn("shared", F.min(F.when(~F.col("full"), F.struct("fill", "level"))).over(everything)["level"])
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("shared") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def source_borders(drawn: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: whole passes, and the document at which the last pass ends.

    ``drawn`` holds the fields of ``_draw``. The last pass takes the documents
    before ``border`` = (order, id) whole and ``rest`` words of that document;
    rows that repeat it share those words.
    """
    ranges = keep(drawn.groupBy("source", "range").agg(F.sum("size").alias("size")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    # Passes and budget both follow from whole words, so that the budget is always less than a pass.
    words = F.round("target").cast("long")
    passes = F.floor(words / F.greatest("source_size", F.lit(1)))
    targets = keep(targets.withColumn("passes", passes).withColumn("budget", words - passes * F.col("source_size")), "mix-targets")
    order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    edge = (
        ranges.filter("size > 0")
        .withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .filter("before <= budget AND budget < before + size")
        .select("of", "range", (F.col("budget") - F.col("before")).alias("rest"))
    )
    within = Window.partitionBy("source").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1)
    border = (
        drawn.join(edge.withColumnRenamed("range", "edge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("edge")))
        .filter("size > 0")
        .groupBy("source", "order", "id", "rest")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .filter("before <= rest AND rest < before + size")
        .select(F.col("source").alias("of"), F.struct("order", "id").alias("border"), F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("rest"))
    )
    return keep(targets.join(border, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mix-borders")


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_PASSES,
    seed: int = 17,
    into: str = "mix",
) -> DataFrame:
    """The documents with a struct ``into``: size, source_size, target, passes, rest and taken.

    Sizes are words. Sources are weighted in code-point order, null last, the
    weights repeating. ``taken`` is how many words the mix takes of a document:
    ``passes`` whole copies and ``rest`` words of one more, which is shorter
    than the document only where a source's budget ends. Empty and null texts
    have size 0 and are not taken; an empty table stays empty. The draw
    depends on the seed and the key alone, so reruns agree. Other columns pass
    through, whatever their names; only one named ``into`` is replaced.
    """
    own, edge = unused_name(docs, "_draw"), unused_name(docs, "_border")
    drawn = draw(docs, key, text, source, seed, own)
    borders = source_borders(keep(drawn.select(f"{own}.*"), "mix-draws"), weights, share, most)
    here = F.struct(F.col(f"{own}.order").alias("order"), F.col(f"{own}.id").alias("id"))
    rest = F.when(here < F.col(f"{edge}.border"), F.col(f"{own}.size")).when(here == F.col(f"{edge}.border"), F.col(f"{edge}.rest")).otherwise(F.lit(0))
    size, passes = F.col(f"{own}.size"), F.col(f"{edge}.passes")
    joined = drawn.join(borders.select(F.struct(*borders.columns).alias(edge)), F.col(f"{own}.source").eqNullSafe(F.col(f"{edge}.source")))
    return joined.withColumn(
        into,
        F.struct(
            size.alias("size"),
            F.col(f"{edge}.source_size").alias("source_size"),
            F.col(f"{edge}.target").alias("target"),
            passes.alias("passes"),
            rest.alias("rest"),
            (passes * size + rest).alias("taken"),
        ),
    ).drop(own, edge)


def write_out(mixed: DataFrame, text: str = "text", mix: str = "mix") -> DataFrame:
    """The mix that the struct ``mix`` counts: each document as often as it is taken, the last copy cut to ``rest`` words."""
    words = F.split(F.col(text), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    # Leading white space makes a piece of its own, without a word.
    lead = F.col(text).rlike(r"^[\x20\x09-\x0D]").cast("int")
    cut = F.array_join(F.slice(words, F.lit(1), (F.col(f"{mix}.rest") + lead).cast("int")), "")
    copies = F.concat(F.array_repeat(F.lit(False), F.col(f"{mix}.passes").cast("int")), F.when(F.col(f"{mix}.rest") > 0, F.array(F.col(f"{mix}.rest") < F.col(f"{mix}.size"))).otherwise(F.array().cast("array<boolean>")))
    shorter = unused_name(mixed, "_cut")
    return mixed.filter(F.col(f"{mix}.taken") > 0).withColumn(shorter, F.explode(copies)).withColumn(text, F.when(F.col(shorter), cut).otherwise(F.col(text))).drop(shorter, mix)
