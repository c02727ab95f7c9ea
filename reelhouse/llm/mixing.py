"""Mix sources to target weights by repeating or thinning whole documents.

Every source gets a share of the corpus by weight, but never more than ``max_rate`` times
what it holds; what a capped source cannot take is shared among the others. A document
is then taken ``floor(rate)`` times plus once more with the remaining probability, decided
by a hash of its id, so a rerun takes the same documents and no task has to agree with
another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import WORD, settled

WEIGHTS = (5, 2, 1)
MAX_RATE = 3
#: Seeds tried for each source.
DRAWS = 16


def word_count(text: Column) -> Column:
    """Words between ASCII white space in a whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """Words to take from each source: ``(source, source_size, target)``.

    ``sizes`` has one row ``(source, source_size)`` per source. Sources in code-point order,
    null last, weigh ``weights`` in turn. Sharing the excess of capped sources again and
    again ends at ``min(max_rate * size, level * weight)`` for one level; sorted by how soon
    a source is capped, that level is the largest of what each source would see with all
    sources before it capped. An empty corpus gets targets of 0.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    weighed = sizes.select("source", "source_size", weight.cast("double").alias("w")).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_rate))
    )
    whole = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(whole)
    seen = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("w").over(onwards)
    return (
        weighed.withColumn("seen", seen)
        .withColumn("level", F.max("seen").over(whole))
        .select("source", "source_size", F.least("cap", F.col("w") * F.col("level")).alias("target"))
    )


def _copies(seed: Column) -> Column:
    """``floor(rate)``, and one more with the remaining probability by a hash of seed and id."""
    draw = F.xxhash64(seed.cast("int"), "doc_id").bitwiseAND(F.lit(2**53 - 1)) / F.lit(float(2**53))
    return F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")


def mix_plan(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE, seed: int = 17, draws: int = DRAWS
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs`` (columns ``doc_id``, ``text``, ``source`` are read):
    ``doc_id, size, source_size, target, taken, copies``. Null text has size 0; a null
    source is a source of its own; repeated rows draw alike. Sizes are summed per task
    before the shuffle, so a source holding most rows makes no large task.

    Long documents make a single draw miss a small source's target by chance. Each source
    therefore uses the one of ``draws`` seeds whose documents come nearest to its target.
    """
    sized = settled(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_rate)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_rate))))
    targets = targets.withColumnRenamed("source", "of_source").withColumn("rate", F.coalesce(rate, F.lit(1.0)))
    of_source = ["of_source", "source_size", "target", "rate"]

    def planned(sources: DataFrame) -> DataFrame:
        return sized.join(sources, sized["source"].eqNullSafe(sources["of_source"]))

    tries = [F.abs(F.sum(_copies(F.lit(seed + i)) * F.col("size")) - F.col("target")) for i in range(draws)]
    missed = planned(targets).groupBy(*of_source).agg(F.array(*tries).alias("missed"))
    nearest = F.array_position("missed", F.array_min("missed")) - 1 + seed
    return (
        planned(missed.select(*of_source, nearest.alias("seed")))
        .withColumn("copies", _copies(F.col("seed")))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: every document as often as the plan takes it.

    Keeps the columns of ``docs``, whatever their names; ``doc_id`` repeats for repeated
    documents. Rows that share a ``doc_id`` are taken equally often. The texts meet their
    plan by ``doc_id``, so a source with most of the documents still spreads evenly.
    """
    plan = mix_plan(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select("doc_id", F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    taken = rows.join(plan, rows["doc_id"].eqNullSafe(plan["doc_id"]))
    return taken.select("row", F.explode(F.expr("array_repeat(0, int(copies))"))).select("row.*")
