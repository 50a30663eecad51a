"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole passes over a source (epochs) come first; what is left
of the budget is drawn by the rule of Efraimidis and Spirakis: every document gets an exponential
key whose rate is its quality weight, and the smallest keys are taken until their sizes fill the
budget. The keys come from a hash, so that reruns draw the same documents.

No source is sorted as a whole. A histogram of the keys finds the bucket in which the budget ends,
and only the documents of that bucket are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlens.session import stage

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>!]"
BUCKETS = 65_536


def word_count(text: Column) -> Column:
    """Words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def symbol_quality(text: Column, words: Column) -> Column:
    """A weight from 0.1 to 1 that falls as symbols per word rise."""
    per_word = F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)) / F.greatest(words, F.lit(1))
    return F.greatest(F.lit(0.1), 1 / (1 + per_word))


def keyed(docs: DataFrame, seed: int) -> DataFrame:
    """Adds _size, _key (the exponential key), _bucket (its place in the histogram) and _tie."""
    identity = F.xxhash64(F.lit(seed), F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")))
    uniform = (F.shiftrightunsigned(identity, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return (docs.withColumn("_size", word_count(F.col("text")))
            .withColumn("_tie", identity)
            .withColumn("_key", -F.log(uniform) / symbol_quality(F.col("text"), F.col("_size")))
            .withColumn("_bucket", F.floor(F.col("_key") / (1 + F.col("_key")) * BUCKETS)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float,
                   most_epochs: float) -> DataFrame:
    """Each source's budget in words.

    ``sizes`` has one row per source: source, source_size. Sources in binary order, null last, get
    the weights in turn and divide ``share`` times all words by them. No budget exceeds
    ``most_epochs`` times its source; the excess goes to the others by weight. With the sources
    ordered by the level at which they fill up, one running sum tells which are full.
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]),
                        (F.row_number().over(ordered) - 1) % len(weights) + 1)
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    most = F.col("source_size") * F.lit(float(most_epochs))

    def running(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(before), F.lit(0.0))

    level = (F.col("budget") - running(F.col("most"))) / (
        F.sum("weight").over(everything) - running(F.col("weight").cast("double")))
    return (sizes.withColumn("weight", turn).withColumn("most", most)
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(everything)
                        * F.lit(float(min(share, most_epochs))))
            .withColumn("level", level)
            .withColumn("open_level", F.min(F.when(F.col("level") <= F.col("full_at"),
                                                   F.struct("full_at", "level"))).over(everything))
            .select("source", "source_size", F.when(
                F.col("level") <= F.col("full_at"), F.col("open_level.level") * F.col("weight"))
                .otherwise(F.col("most")).alias("target")))


def mixing_plan(measured: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                most_epochs: float = 2.0) -> DataFrame:
    """One row per source: its size, target, whole epochs, and where the last pass ends.

    ``measured`` holds source, _size, _key, _bucket and _tie of every document. The last pass takes
    the buckets before ``cut_bucket`` and, in that bucket, the documents up to ``cut``. A document
    is taken whole if at least half of it fits, so a source misses its target by half a document
    at most.
    """
    histogram = measured.groupBy("source", "_bucket").agg(F.sum("_size").alias("words"))
    sizes = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_epochs)
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = (targets.withColumn("epochs", epochs.cast("long"))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("target")
                                              - F.col("epochs") * F.col("source_size"))))
    targets = stage(measured.sparkSession, targets, "mix-targets")
    same = measured["source"].eqNullSafe(F.col("of"))
    upto = Window.partitionBy("of").orderBy("_bucket")
    ends = (histogram.join(targets.withColumnRenamed("source", "of"),
                           histogram["source"].eqNullSafe(F.col("of")))
            .withColumn("through", F.sum("words").over(upto))
            .where(F.col("through") > F.col("rest"))
            .groupBy("of").agg(F.min(F.struct(
                "_bucket", (F.col("through") - F.col("words")).alias("before"), "rest")).alias("end"))
            .select("of", F.col("end._bucket").alias("cut_bucket"), "end.before", "end.rest"))
    ends = stage(measured.sparkSession, ends, "mix-ends")
    inside = Window.partitionBy("of").orderBy("_key", "_tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cuts = (measured.join(ends, same & (F.col("_bucket") == F.col("cut_bucket")))
            .withColumn("middle", F.col("before") + F.sum("_size").over(inside) - F.col("_size") / 2)
            .where((F.col("middle") <= F.col("rest")) & (F.col("rest") > 0))
            .groupBy("of").agg(F.max(F.struct("_key", "_tie")).alias("cut")))
    return (targets.withColumnRenamed("source", "of").alias("t")
            .join(ends.select(F.col("of").alias("e"), "cut_bucket"),
                  F.col("t.of").eqNullSafe(F.col("e")), "left")
            .join(cuts.withColumnRenamed("of", "c"), F.col("t.of").eqNullSafe(F.col("c")), "left")
            .select("t.of", "source_size", "target", "epochs", "cut_bucket", "cut"))


def copies() -> Column:
    """How often the mix takes a document joined with its source's plan."""
    drawn = (F.col("_bucket") < F.col("cut_bucket")) | (
        (F.col("_bucket") == F.col("cut_bucket")) & (F.struct("_key", "_tie") <= F.col("cut")))
    return F.col("epochs") + F.coalesce(drawn, F.lit(False)).cast("long")


def mix_report(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken.

    ``taken`` counts words, repeats included. A null or empty text has size 0 and is never drawn
    for more. A null source is a source of its own. Rows that repeat doc_id and text get the same
    decision. An empty table gives an empty result; other columns are ignored.
    """
    measured = stage(docs.sparkSession, keyed(docs.select("doc_id", "text", "source"), seed)
                     .drop("text"), "mix-keys")
    plan = stage(docs.sparkSession, mixing_plan(measured, **options), "mix-plan")
    return measured.join(plan, measured["source"].eqNullSafe(F.col("of"))).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target",
        (copies() * F.col("_size")).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, its columns unchanged."""
    measured = stage(docs.sparkSession, keyed(docs.select("doc_id", "text", "source"), seed)
                     .drop("text"), "mix-keys")
    plan = stage(docs.sparkSession, mixing_plan(measured, **options), "mix-plan")
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("doc"))
    return (keyed(rows, seed).join(plan, rows["source"].eqNullSafe(F.col("of")))
            .select("doc", F.explode(F.array_repeat(F.lit(0), copies().cast("int"))))
            .select("doc.*"))
