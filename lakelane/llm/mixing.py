"""Mixing sources to target weights by repeating or thinning documents.

Sizes are summed per source, each source gets a target, and the ratio of both
is its repetition rate: every document is taken floor(rate) times, plus once
more with the probability of the fraction, drawn by a hash of its id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelane.operators.ordering import running_offsets
from lakelane.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """weights repeat over the sources in order of name; the rest are factors of sizes."""

    weights: tuple[int, ...] = (3, 1, 2)
    total: float = 1.5
    most: float = 2.0
    seed: int = 0


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, plan: MixPlan) -> DataFrame:
    """Add target to one row per source with columns source and source_size.

    Sources share plan.total of all sizes by weight, but none gets more than
    plan.most times its size; what is over is shared among the others by
    weight again, until none is above. Only sums reach the driver.
    """
    # Null sources come last; running_offsets orders nulls first, so they get a flag.
    ranked = running_offsets(
        sizes.withColumn("_none", F.col("source").isNull()).withColumn("_one", F.lit(1)),
        ["_none", "source"],
        "_one",
        "_rank",
    )
    cycle = F.array(*(F.lit(float(w)) for w in plan.weights))
    weighted = materialize(
        ranked.select(
            "source",
            "source_size",
            F.element_at(cycle, (F.col("_rank") % len(plan.weights) + 1).cast("int")).alias("_weight"),
            (F.col("source_size") * plan.most).alias("_cap"),
        ),
        "sources",
    )
    wanted = plan.total * float(weighted.agg(F.sum("source_size")).first()[0] or 0)
    # Words per unit of weight. It only rises, and with it the set of capped sources.
    share = -1.0
    while True:
        is_capped = F.col("_cap") <= share * F.col("_weight")
        capped, weight = weighted.agg(
            F.sum(F.when(is_capped, F.col("_cap"))), F.sum(F.when(~is_capped, F.col("_weight")))
        ).first()
        if not weight:
            break
        raised = (wanted - (capped or 0.0)) / weight
        if raised <= share * (1 + 1e-12):
            break
        share = raised
    return weighted.select(
        "source", "source_size", F.least("_cap", F.lit(share) * F.col("_weight")).cast("double").alias("target")
    )


def plan_copies(
    documents: DataFrame, plan: MixPlan | None = None, key: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """Add size, source_size, target and copies (how often the mix takes each document).

    A null source is a source of its own. Documents without words have size 0
    and follow their source's rate like others; a source without any words
    has target 0 and is not taken. Rows with the same id are drawn alike.
    """
    plan = plan or MixPlan()
    sized = documents.withColumn("size", word_count(F.col(text)))
    sizes = sized.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, plan).select(F.col("source").alias("_source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(plan.seed), F.col(key)), F.lit(1 << 40)) / float(1 << 40)
    joined = sized.join(targets, F.col(source).eqNullSafe(F.col("_source"))).drop("_source")
    return joined.withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))


def mix_sources(
    documents: DataFrame, plan: MixPlan | None = None, key: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """The mixed documents, with their own columns: each row as often as the plan takes it."""
    planned = plan_copies(documents, plan, key, text, source)
    return planned.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*documents.columns)
