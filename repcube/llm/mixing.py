"""Mix sources to target weights by repeating or thinning whole documents.

Every source gets a target number of words; its documents are emitted
``target / size`` times on average: the whole part of that rate for every
document, and one more copy with the probability of the fraction, drawn from
a hash of the document's id so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcube.llm.tables import numbered, stored

# A word is a run of characters other than the blank and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
# Each source's documents are drawn with that one of so many hash seeds whose copies come nearest its target.
SEEDS = 16
HASH_RANGE = 1 << 40


def word_count(text: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _drawn(seed: Column | int, chance: Column) -> Column:
    """Whether the document's hash under ``seed`` falls into the given chance."""
    at = F.pmod(F.xxhash64(F.lit(seed) if isinstance(seed, int) else seed, F.col("doc_id")), F.lit(HASH_RANGE))
    return at < chance * F.lit(float(HASH_RANGE))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order (null
    last) take the weights in turn and share the words of all sources. A
    target stops at ``most`` times the source's words; what is over goes to
    the others by weight, until no target is above its limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.col("number"), F.lit(len(weights))).cast("int") + 1
    sources = numbered(totals, [F.col("source").asc_nulls_last()]).select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * F.lit(float(most))).alias("limit"),
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, settled = 0.0, False
    while not settled:
        full = F.col("weight") * F.lit(share) >= F.col("limit")
        at_limit, open_weight = sources.agg(
            F.sum(F.when(full, F.col("limit")).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")).otherwise(0.0))
        ).first()
        grown = (total - at_limit) / open_weight if open_weight else share
        settled, share = grown <= share * (1 + 1e-12), max(share, grown)
    return sources.select(
        "source", "source_size", F.least(F.col("weight") * F.lit(share), F.col("limit")).alias("target")
    )


def source_rates(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3) -> DataFrame:
    """One row per source with its target and how to repeat its documents.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. Returns ``source,
    source_size, target, whole`` (copies of every document), ``part`` (chance
    of one more) and ``seed`` (of the hash that draws it). Sources without a
    word have target and rate 0.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = stored(
        source_targets(sizes, weights, most)
        .withColumn("whole", F.floor(rate))
        .withColumn("part", rate - F.floor(rate)),
        "source-targets",
    )
    drawn = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
        .groupBy(targets["source"])
        .agg(*[F.sum(F.when(_drawn(k, F.col("part")), F.col("size")).otherwise(0)).alias(f"words_{k}") for k in range(SEEDS)])
    )
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"words_{k}") - wanted), F.lit(k).alias("seed")) for k in range(SEEDS)]))
    return stored(
        targets.alias("t")
        .join(drawn.alias("d"), F.col("t.source").eqNullSafe(F.col("d.source")))
        .select("t.*", best["seed"].alias("seed")),
        "source-rates",
    )


def document_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with ``copies`` (times the mix takes the row) and the columns of its source's rate."""
    rates = rates.withColumnRenamed("source", "_source")
    copies = F.col("whole") + _drawn(F.col("seed"), F.col("part")).cast("long")
    return docs.join(rates, docs["source"].eqNullSafe(rates["_source"])).drop("_source").withColumn("copies", copies)


def mix_report(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken`` (words the mix takes, repeats counted).

    Null and empty texts have size 0 and take nothing; a null source is a
    source of its own; an empty table gives an empty result. Other columns of
    ``docs`` are ignored.
    """
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    return document_copies(sizes, source_rates(sizes, weights, most)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with the same columns."""
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    rates = source_rates(sizes, weights, most).select("source", "whole", "part", "seed")
    keys = document_copies(docs.select(F.struct("*").alias("_row"), "doc_id", "source"), rates)
    return keys.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy")).select("_row.*")
