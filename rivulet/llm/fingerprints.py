"""Text fingerprints from chains of content words that follow common words.

Articles, prepositions and other common words stand all over prose but hardly in menus and tables, so the words after
them mark what a text says. Each common word is an anchor; it and the next content words form one signature. The set of
a text's signatures is its fingerprint: equal for equal texts, and alike for texts that share passages. Sets are
partitioned by length, and only sets of the same or of neighbouring partitions are compared member by member, since
others can't be alike enough.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet import tables
from rivulet.functions.columns import let
from rivulet.llm.components import stored

# Common words of English, German, French and Spanish.
COMMON = tuple(
    "the of and to a in is that it for was on with be by as this are at from or not but have has had he she they we you i an "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es werden aus er hat dass sie nach wird bei "
    "de la le et les du une un est dans que qui pour sur par pas au plus avec il ce ne se sont aux "
    "el los las y del por con una su para al lo como más pero sus o".split()
)
CHAIN = 2
# A chain is looked for within so many words after its anchor.
REACH = 6
# Where no common word stands among so many before it, as in tables and at the start, any word is an anchor.
GAP = 8
# Less likeness than this counts as none.
LEAST = 0.1


def signatures(text: Column) -> Column:
    """The sorted set of 32-bit signatures of a text.

    A text of fewer than two words is one signature, whatever it is made of. An empty or null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    common = F.lit(0)

    def of(words: Column) -> Column:
        # Content words as numbers, common words as 0: the searches around a place then need no text.
        marked = F.transform(words, lambda w: F.when(w.isin(*COMMON), common).otherwise(F.hash(w)))
        return let(marked, lambda m: F.transform(anchors(m), lambda i: F.hash(F.get(words, i), chain(m, i))))

    # Single places are read with get, since slice would copy the whole array each time.
    chain = lambda m, i: F.slice(F.array_remove(F.array(*[F.get(m, i + k) for k in range(1, REACH + 1)]), common), 1, CHAIN)
    alone = lambda m, i: reduce(and_, [F.coalesce(F.get(m, i - k) != common, F.lit(True)) for k in range(1, GAP + 1)])
    anchors = lambda m: F.filter(F.sequence(F.lit(0), F.size(m) - 1), lambda i: (F.get(m, i) == common) | alone(m, i))
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    found = let(words, lambda w: F.when(F.size(w) > 1, of(w)).otherwise(F.array(F.hash(text))))
    return F.when(text == "", F.array().cast("array<int>")).otherwise(F.sort_array(F.array_distinct(found)))


def fingerprint(members: Column) -> Column:
    """A signature set as text: eight hexadecimal digits for each member, in order."""
    return F.array_join(F.transform(members, lambda m: F.lpad(F.hex(m.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def length_partition(members: Column, least: float = LEAST) -> Column:
    """The partition of a set by its length: sets two or more partitions apart are less alike than ``least``."""
    return F.floor(F.log(F.greatest(F.size(members), F.lit(1))) / -math.log(least))


def likeness(a: Column, b: Column, least: float = LEAST) -> Column:
    """The Jaccard similarity of two signature sets, 0 where it is under ``least``. Two empty sets are equal: 1."""
    shared = F.size(F.array_intersect(a, b))
    exact = let(shared, lambda n: n / (F.size(a) + F.size(b) - n))
    far = F.abs(length_partition(a, least) - length_partition(b, least)) > 1
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when(far, 0.0).otherwise(let(exact, lambda x: F.when(x >= least, x).otherwise(0.0)))


def following(rows: DataFrame) -> DataFrame:
    """Adds next_id and next_mark, those of the row that follows by (doc_id, mark); the last is followed by the first.

    Rows are dealt into ranges of the order. Each range is a window of its own, and only the first rows of the ranges
    are looked at together.
    """
    here = F.struct("doc_id", "mark")
    ranged = stored(rows.repartitionByRange("doc_id", "mark").withColumn("range", F.spark_partition_id()), "text-order")
    firsts = ranged.groupBy("range").agg(F.min(here).alias("first"))
    by_range = Window.orderBy("range")  # one row per range
    wrapped = F.coalesce(F.lead("first").over(by_range), F.first("first").over(by_range))
    firsts = firsts.select("range", wrapped.alias("after"))
    inside = F.lead(here).over(Window.partitionBy("range").orderBy("doc_id", "mark"))
    out = ranged.withColumn("next", inside).join(F.broadcast(firsts), "range").withColumn("next", F.coalesce("next", "after"))
    return out.select(*rows.columns, F.col("next.doc_id").alias("next_id"), F.col("next.mark").alias("next_mark"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints every text, the same text after an edit, and tells how alike they are.

    The edit replaces the last quarter of the characters by as many first ones of the next text by doc_id (the last
    text is followed by the first). Returns one row per input row: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next. Null texts count as empty and a null doc_id comes first. Rows with one
    doc_id are ordered by a hash of their text; exact repeats count as one text there. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("mark"), text.alias("text"))
    order = following(texts.select("doc_id", "mark", F.floor(F.length("text") / 4).alias("edit")).distinct())
    order = order.select(F.col("doc_id").alias("to_id"), F.col("mark").alias("to_mark"), "edit", "next_id", "next_mark")
    heads = texts.join(order, texts["doc_id"].eqNullSafe(order["next_id"]) & (texts["mark"] == order["next_mark"]))
    heads = heads.select("to_id", "to_mark", "edit", F.left("text", "edit").alias("head"), signatures(F.col("text")).alias("next_set"))
    heads = heads.groupBy("to_id", "to_mark").agg(*[F.first(c).alias(c) for c in ("edit", "head", "next_set")])
    rows = texts.join(heads, texts["doc_id"].eqNullSafe(heads["to_id"]) & (texts["mark"] == heads["to_mark"]))
    edited = F.concat(F.left("text", F.length("text") - F.col("edit")), "head")
    rows = rows.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"), "next_set",
                       let(F.struct(F.col("text").alias("text"), edited.alias("edited")), lambda t: F.struct(signatures(t["text"]).alias("own"), signatures(t["edited"]).alias("edited"))).alias("sets"))
    compared = lambda s: F.struct(fingerprint(s["own"]).alias("fingerprint"), fingerprint(s["edited"]).alias("edited_fingerprint"),
                                  likeness(s["own"], s["edited"]).alias("near_edited"), likeness(s["own"], F.col("next_set")).alias("near_next"))
    return rows.select("doc_id", "n_chars", "edited_sha256", let(F.col("sets"), compared).alias("f")).select("doc_id", "n_chars", "edited_sha256", "f.*")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all stored documents and of their edited texts."""
    return fingerprint_edits(tables.read(spark, data_dir, "documents"))
