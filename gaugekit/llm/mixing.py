"""Mix sources to target weights: how often a training run takes each document.

Sources are ordered by name and weigh ``WEIGHTS`` in turn. Their targets share the
corpus's size, in words, by weight; a target stops at ``MAX_COPIES`` times its
source and the excess goes to the others. A document is expected target / source
size times: the whole part is certain, and the rest is drawn by Pareto order
sampling with unequal probabilities. A document's odds of one more copy are its
source's odds times the root of the source's mean size over its own: a source then
gives more different documents, and no single long text decides its share. Random
odds are divided by these odds, and the documents with the smallest results are taken
until the source's words are reached. A text longer than all that is to be drawn is passed
over if the others suffice, as it alone would break the target. The random odds come from a hash of the
document, so reruns agree.

A source without words takes nothing. Null texts and texts without words have size 0
and the odds of one word. Repeated rows are taken together. Everything is DataFrame expressions; no source is ever sorted
whole: words are summed in ``SLICES`` slices of the order, and only the slice in
which the target is reached is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugekit.llm.frames import join_small

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SLICES = 1 << 16


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def _weight() -> Column:
    return F.greatest("_words", F.lit(1))


def _place() -> Column:
    """A document's place in its source's order, from 0 to 1."""
    u = (F.pmod(F.col("_draw"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    inclusion = F.col("_extra") / (1 - F.col("_extra")) * F.sqrt(F.col("_mean") / _weight())
    ratio = F.try_divide(u / (1 - u), inclusion)
    return ratio / (1 + ratio)


def _fits() -> Column:
    """Whether a document can be drawn without breaking its source's target, where others can fill it."""
    return F.col("_words") <= F.coalesce("_longest", "_words")


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """``sources`` (one row each, with ``_source`` and ``source_size``) with each one's ``target``."""
    named = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last()))
    weighed = sources.withColumn("_weight", F.get(F.array(*map(F.lit, weights)), F.pmod(named - 1, F.lit(len(weights)))))
    weighed = weighed.withColumn("_limit", most * F.col("source_size"))
    # Sources reach their limits in the order of limit per weight; the level is what the others get per weight.
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("_source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    level = left / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighed.withColumn("_level", level)
    free = F.when(F.col("_limit") / F.col("_weight") > F.col("_level"), F.col("_level"))
    share = F.coalesce(F.max(free).over(every) * F.col("_weight"), F.col("_limit").cast("double"))
    return levelled.select(*sources.columns, F.least(F.col("_limit").cast("double"), share).alias("target"))


def plan(sized: DataFrame) -> DataFrame:
    """One row per source: sizes, certain copies, and the last place in the order that is taken once more.

    ``sized`` has ``_from`` (the source), ``_words`` and ``_draw`` (a hash of the document).
    """
    sources = sized.groupBy(F.col("_from").alias("_source")).agg(
        F.sum("_words").alias("source_size"), F.avg(_weight()).alias("_mean")
    )
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    wanted = targets(sources).withColumn("_certain", F.floor(copies).cast("int")).withColumns({
        "_extra": copies - F.col("_certain"),
        "_rest": F.col("target") - F.col("_certain") * F.col("source_size"),
    }).checkpoint()
    fitting = join_small(sized, wanted.where("_extra > 0"), F.col("_from").eqNullSafe(F.col("_source"))).where(
        F.col("_words") <= F.col("_rest")).groupBy(F.col("_source").alias("_in")).agg(F.sum("_words").alias("_fitting"))
    longest = F.when(F.col("_fitting") >= F.col("_rest"), F.col("_rest")).alias("_longest")
    wanted = wanted.join(fitting, F.col("_source").eqNullSafe(F.col("_in")), "left").select(*wanted.columns, longest).checkpoint()
    placed = join_small(sized, wanted.where("_extra > 0"), F.col("_from").eqNullSafe(F.col("_source"))).where(_fits()).select(
        "_source", "_words", "_rest", _place().alias("_place")
    ).withColumn("_slice", F.floor(F.col("_place") * SLICES))
    slices = placed.groupBy("_source", "_slice", "_rest").agg(F.sum("_words").alias("_words"))
    along = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_words").over(along), F.lit(0)))
    last = slices.where((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_words") >= F.col("_rest")))
    last = last.select(F.col("_source").alias("_in"), F.col("_slice").alias("_last"), "_before").checkpoint()
    edge = join_small(placed, last, F.col("_source").eqNullSafe(F.col("_in")) & (F.col("_slice") == F.col("_last")))
    within = Window.partitionBy("_source").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("_before") + F.coalesce(F.sum("_words").over(within), F.lit(0)) + F.col("_words") / 2
    cuts = edge.withColumn("_taken", reached <= F.col("_rest")).groupBy(F.col("_source").alias("_in")).agg(
        F.coalesce(F.max(F.when(F.col("_taken"), F.col("_place"))), F.min("_slice") / SLICES).alias("_cut")
    )
    return wanted.join(cuts, F.col("_source").eqNullSafe(F.col("_in")), "left").drop("_in", "_rest").checkpoint()


def _copies() -> Column:
    once_more = (F.col("_extra") > 0) & _fits() & (_place() <= F.coalesce("_cut", F.lit(1.0)))
    return F.col("_certain") + F.coalesce(once_more, F.lit(False)).cast("int")


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("source").alias("_from"), word_count().alias("_words"), F.xxhash64("doc_id", "text").alias("_draw"))


def mixture(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    sized = _sized(docs).checkpoint()
    chosen = join_small(sized, plan(sized), F.col("_from").eqNullSafe(F.col("_source")))
    return chosen.select(
        "doc_id", F.col("_words").alias("size"), "source_size", "target", (F.col("_words") * _copies()).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them, each row as often as it is taken."""
    sources = plan(_sized(docs).checkpoint()).drop("source_size", "target")
    drawn = docs.withColumns({"_words": word_count(), "_draw": F.xxhash64("doc_id", "text")})
    chosen = join_small(drawn, sources, drawn["source"].eqNullSafe(F.col("_source")))
    names = [F.col(f"`{c}`") for c in docs.columns]
    return chosen.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), _copies()))).select(*names)
