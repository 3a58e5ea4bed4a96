"""Mix sources to target weights by Poisson replication.

Every document appears a random number of times that follows a Poisson
distribution.  Its mean is the source's repetition rate: the size the source
should have in the mix over the size it has.  The random number comes from a
hash of the document and a seed, so a rerun gives the same mix, whatever the
partitioning.  The copies are then put into one global random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

STEP = 8.0
"""Largest mean that is inverted at once; a larger one is a sum of smaller draws."""
TERMS = 48
"""Counts looked at for one draw; the chance of a larger one at mean 8 is below 1e-20."""


def uniform(*parts: Column) -> Column:
    """A number from 0 up to 1 that depends on ``parts`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double")) / F.lit(float(1 << 53))


def poisson(mean: Column, *key: Column) -> Column:
    """Invert the Poisson distribution with ``mean`` at points hashed from ``key``.

    The count is the number of leading cumulative probabilities that the point
    has passed.  Means above ``STEP`` are split into equal draws and summed."""
    draws = F.greatest(F.ceil(mean / STEP), F.lit(1))
    part = mean / draws

    def draw(number: Column) -> Column:
        point = uniform(*key, number)
        zero = F.exp(-part)
        start = F.struct(zero.alias("p"), zero.alias("sum"), F.lit(0).alias("count"))

        def step(state: Column, k: Column) -> Column:
            p = state["p"] * part / k
            return F.struct(p.alias("p"), (state["sum"] + p).alias("sum"),
                            (state["count"] + (state["sum"] <= point).cast("int")).alias("count"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, step, lambda state: state["count"])

    return F.aggregate(F.sequence(F.lit(1), draws.cast("int")), F.lit(0),
                       lambda total, number: total + draw(number))


def tempered_weights(docs: DataFrame, source_col: str, size: Column, exponent: float) -> DataFrame:
    """Target weights that even out sources: each one's size to the power ``exponent``.

    Returns ``source, weight``; 1 keeps the sizes, 0 makes all sources equal."""
    return (docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("size"))
            .select("source", F.pow(F.col("size").cast("double"), F.lit(exponent)).alias("weight")))


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """Replicate documents so that each source gets its share of the characters.

    ``weights`` has ``source`` (null for documents without one) and ``weight``.
    The mix has about ``epochs`` times the characters of the sources that have
    a weight.  A source without a weight, or with one of zero or less, is left
    out.  Returns the columns of ``docs`` for every copy, in random order, with
    the copy's number in ``mix_copy`` (from 1), which replaces a column of that
    name.  A null text has no characters and is repeated like its source.  Rows
    that repeat an id and text are drawn alike.  An empty table gives no rows.
    """
    size = F.coalesce(F.length(text_col), F.lit(0))
    sizes = docs.groupBy(F.col(source_col).alias("_have")).agg(F.sum(size).alias("_size"))
    listed = sizes.join(weights.filter("weight > 0").groupBy("source").agg(F.sum("weight").alias("_weight")),
                        F.col("_have").eqNullSafe(F.col("source"))).drop("source")
    totals = listed.agg(F.sum("_size").alias("size"),
                        F.sum(F.when(F.col("_size") > 0, F.col("_weight"))).alias("weight")).first()
    # Stored, so that Spark knows its size and need not shuffle the texts to join a small table.
    rates = materialize(listed.select("_have", F.when(
        F.col("_size") > 0,
        F.col("_weight") / F.lit(totals["weight"] or 1.0) * F.lit(epochs * (totals["size"] or 0))
        / F.col("_size")).otherwise(F.lit(epochs)).alias("_rate")), "mix-rates")
    copies = poisson(F.col("_rate"), F.col(id_col), F.xxhash64(text_col), F.lit(seed))
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col), F.col("mix_copy"))
    return (docs.drop("mix_copy").join(rates, F.col(source_col).eqNullSafe(F.col("_have")))
            .withColumn("_copies", copies).filter("_copies > 0")
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .withColumn("_order", order)
            .repartitionByRange("_order").sortWithinPartitions("_order")
            .drop("_have", "_rate", "_copies", "_order"))
