"""Mixing sources to target weights by iterative proportional fitting.

Tokens are counted per cell, a combination of source, language and topic. The cells' weights are raked: scaled in turn
so that the totals per source, per language and per topic meet their targets, and never above the tokens a cell has.
Each document is then kept with its cell's calibrated probability, by a hash of its id, so the same documents come out
on every run. All sums and joins run on the cell table in Spark, however many sources there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import tables
from rivulet.llm.components import stored

MARGINS = ("source", "lang", "topic")
# The share of all tokens to keep, and how far targets even out large and small groups: a group's target is its share
# of tokens to this power, normalised. 1 keeps the present mix, 0 makes all groups equal.
KEEP = 0.6
EVENNESS = 0.9
ROUNDS = 8
SEED = 17


def topic_of(text: Column) -> Column:
    """A coarse topic read from a text's form: table, contact, licence, list or prose."""
    return (
        F.when(F.regexp_count(text, F.lit(r" \| ")) >= 5, "table")
        .when(text.contains("@"), "contact")
        .when(F.lower(text).contains("licen"), "licence")
        .otherwise("prose")
    )


def tokens_of(text: Column) -> Column:
    """The number of words of a text, for token totals."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("bigint")


def even_targets(cells: DataFrame, margins: Sequence[str] = MARGINS, evenness: float = EVENNESS) -> dict[str, DataFrame]:
    """Per margin a table (value, share): shares of tokens, evened out."""
    out = {}
    for m in margins:
        powers = cells.groupBy(F.col(m).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(evenness)).alias("power")).filter("power > 0")
        out[m] = powers.join(F.broadcast(powers.agg(F.sum("power").alias("all"))), how="cross").select("value", (F.col("power") / F.col("all")).alias("share"))
    return out


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float = KEEP, rounds: int = ROUNDS) -> DataFrame:
    """Adds ``weight``, the tokens to take from each cell, to cells with a positive number of ``tokens``.

    Each round meets the margins in turn and then caps cells at what they have. Values without a target get nothing.
    The last margin's totals are the closest to their targets.
    """
    budget = (cells.agg(F.sum("tokens")).first()[0] or 0) * keep
    cells = cells.filter("tokens > 0").withColumn("weight", F.col("tokens") * F.lit(float(keep)))
    for margin, target in targets.items():
        shares = target.select(F.col("value"), F.col("share").alias(f"share_of_{margin}"))
        cells = cells.join(shares, cells[margin].eqNullSafe(shares["value"]), "left").drop("value")
    cells = stored(cells, "mix-cells")
    for _ in range(rounds):
        for margin in targets:
            totals = cells.groupBy(F.col(margin).alias("value")).agg(F.sum("weight").alias("total"))
            scale = F.coalesce(F.col(f"share_of_{margin}") * budget / F.nullif("total", F.lit(0.0)), F.lit(0.0))
            cells = cells.join(totals, cells[margin].eqNullSafe(totals["value"])).withColumn("weight", F.least(F.col("weight") * scale, F.col("tokens").cast("double"))).drop("value", "total")
            # Each margin reads the cells twice, so without a stored table the plan would double with every one.
            cells = stored(cells, "mix-cells")
    return cells.drop(*[f"share_of_{m}" for m in targets])


def mix_documents(docs: DataFrame, keep: float = KEEP, evenness: float = EVENNESS, seed: int = SEED, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """A sample of ``docs`` whose tokens follow target shares of source, language and topic.

    ``targets`` gives a table (value, share) for any of 'source', 'lang' and 'topic', with shares that sum to 1; values not
    in it get nothing. Margins without a table follow their present shares, evened out. Where targets ask for more tokens
    than there are, a group is kept whole.

    Returns the kept rows with the columns given. Nulls in source or lang are values of their own. Rows with equal
    doc_id and text are kept or left together; texts without words carry no tokens and are left out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = "_"  # begins the names of all helper columns, and none of the columns given
    while any(c.startswith(own) for c in docs.columns):
        own += "_"
    cell = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(text), "tokens": tokens_of(text)}
    known = docs.withColumns({own + name: value for name, value in cell.items()})
    cells = known.groupBy(*[F.col(own + m).alias(m) for m in MARGINS]).agg(F.sum(own + "tokens").alias("tokens"))
    cells = stored(cells, "mix-cells")
    raked = rake(cells, even_targets(cells, MARGINS, evenness) | (targets or {}), keep)
    raked = raked.select(*[F.col(m).alias(f"{own}of_{m}") for m in MARGINS], (F.col("weight") / F.col("tokens")).alias(own + "rate"))
    same = [F.col(own + m).eqNullSafe(F.col(f"{own}of_{m}")) for m in MARGINS]
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / float(1 << 53)
    return known.join(raked, same[0] & same[1] & same[2]).filter((F.col(own + "tokens") > 0) & (drawn < F.col(own + "rate"))).select(*[known[c] for c in docs.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents mixed to evened-out shares, without their texts."""
    return mix_documents(tables.read(spark, data_dir, "documents")).select("doc_id", "source", "lang", "n_chars")
