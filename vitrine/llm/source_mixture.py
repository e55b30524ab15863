"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent from 0
(all sources alike) to 1 (as they are).  The exponent is found by bisection.
Each source then gives whole passes over its documents and a last part pass;
passes go through the source's blocks in a shuffled order, so budgets are spent
on block totals and only one block per source is cut between documents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import stored

BLOCK_TOKENS = 1_000_000


def source_weights(tokens: dict[str, int], entropy: float, most_repeats: float) -> dict[str, float]:
    """Weights that sum to 1, from the tokens of each source.

    The exponent is the largest that gives `entropy`, as a share of the greatest
    possible, but not so small that one source would be read more than
    `most_repeats` times as often as another.  Sources without tokens get none.
    """
    held = {s: n for s, n in tokens.items() if n > 0}
    total = sum(held.values())

    def at(exponent: float) -> dict[str, float]:
        raw = {s: (n / total) ** exponent for s, n in held.items()}
        return {s: w / sum(raw.values()) for s, w in raw.items()}

    def allowed(exponent: float) -> bool:
        """Whether the exponent is at least the one looked for."""
        weights = at(exponent)
        rates = [w / held[s] for s, w in weights.items()]
        spread = -sum(w * math.log(w) for w in weights.values())
        return max(rates) <= most_repeats * min(rates) and spread <= entropy * math.log(len(held))

    if len(held) < 2:
        return at(1.0)
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if allowed(middle) else (middle, high)
    return at(high)


def mixed(docs: DataFrame, entropy: float = 0.9, most_repeats: float = 4.0, seed: int = 7) -> DataFrame:
    """The documents as often as the mixture reads them, with the columns epoch and mix_position.

    Needs text and source; words count as tokens.  The budget is the smallest
    that reads every document at least once, so nothing is lost and small
    sources repeat, each text at most ceil(most_repeats) times.  mix_position
    runs from 0 to 1 for each source: read in its order, every stretch of the
    mixture has the target weights.  Documents without a source are a source;
    texts without words are read once per pass.  Repeated rows are read each.
    Columns of the input named epoch or mix_position are replaced.
    """
    docs = docs.drop("epoch", "mix_position")
    n_words = F.size(F.filter(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[ \t-\r]+"), lambda w: w != ""))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("of"),
        n_words.cast("long").alias("tokens"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias("draw"),
    )
    # The hash is cut into equal cells, a power of two of them for each source: its blocks.
    cells = stored(
        rows.groupBy("of", F.shiftright("draw", 43).alias("cell")).agg(F.sum("tokens").alias("tokens")), "source-cells"
    )
    sums = cells.groupBy("of").agg(F.sum("tokens").alias("tokens"))
    tokens = {r.of: r.tokens for r in sums.collect()}
    weights = source_weights(tokens, entropy, most_repeats)
    least = min((w / tokens[s] for s, w in weights.items()), default=1.0)
    passes = [(s, weights[s] / n / least if n else 1.0, min(20, max(0, math.ceil(math.log2(max(1, n / BLOCK_TOKENS)))))) for s, n in tokens.items()]
    # Written, so that Spark knows its size and need not deal the documents out by source.
    plan = stored(docs.sparkSession.createDataFrame(passes, "of string, passes double, bits int"), "source-passes")

    shift = F.lit(20) - F.col("bits")
    block = F.expr("shiftright(cell, 20 - bits)")
    order = F.xxhash64(F.lit(seed + 1), "of", "block")
    before = Window.partitionBy("of").orderBy(order, "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        cells.join(plan, "of")
        .groupBy("of", "passes", "bits", block.alias("block"))
        .agg(F.sum("tokens").alias("block_tokens"))
        .withColumn("earlier", F.coalesce(F.sum("block_tokens").over(before), F.lit(0)))
        .join(sums.withColumnRenamed("tokens", "source_tokens"), "of")
    )
    blocks = stored(blocks.drop("bits").join(plan.select("of", "bits"), "of"), "source-blocks")
    placed = (
        rows.join(plan.select("of", "bits"), "of")
        .withColumn("block", F.expr("shiftright(shiftright(draw, 43), 20 - bits)"))
        .drop("bits")
        .join(blocks, ["of", "block"])
    )
    # Inside a block the hash's own order stands for the share of the block before a document.
    width = F.pow(F.lit(2.0), F.lit(43) + shift)
    within = (F.col("draw") - F.col("block") * width) / width
    done = F.coalesce((F.col("earlier") + within * F.col("block_tokens")) / F.nullif("source_tokens", F.lit(0)), within)
    times = F.greatest(F.ceil(F.col("passes") - 1e-9 - done), F.lit(1)).cast("int")
    return (
        placed.withColumn("done", done)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), times - 1)))
        .select("row.*", "epoch", F.least((F.col("epoch") + F.col("done")) / F.col("passes"), F.lit(1.0)).alias("mix_position"))
    )
