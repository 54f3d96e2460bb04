"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's
virtual finish time is the number of words its source has sent once the
document is through, divided by the source's target.  Serving all queues in
order of finish time keeps every source at the same share of its target, so
the mix can be cut at any total: documents are range-sorted by finish time over
all sources, and those within the word budget are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundline.llm.text import free_name, n_words
from refundline.operators.lineage import materialize
from refundline.operators.relational import expand_counts
from refundline.operators.sequence import running_sums
from refundline.sources.tables import read_table

# Weights that the sources take in turn, in order of their names.
WEIGHTS = (3, 1, 2)
# Words of the mix as a share of all words, and how often a document may appear.
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
SHUFFLE_SEED = 17


def source_targets(
    sizes: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Each source's ``source_size`` and ``target`` words, from rows with ``source`` and ``size``.

    Sources share the budget by weight.  None may exceed ``max_repeats`` times
    its size; what it can't use is shared among the others by weight.  The
    result is the level at which weight times level, cut at each source's limit,
    adds up to the budget.  Sources in order of limit per weight reach their
    limits in that order, so running sums give the level without iteration.
    NULL is a source of its own, after all names.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = per_source.withColumn("_last", F.col("source").isNull()).withColumn("_one", F.lit(1))
    ranked = running_sums(named, ["_last", "source"], {"_rank": "_one"})
    turn = (F.col("_rank") - 1) % len(weights) + 1
    limits = ranked.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("_weight"),
        (F.col("source_size") * float(max_repeats)).alias("_limit"),
    ).withColumn("_full_at", F.col("_limit") / F.col("_weight"))
    summed = materialize(running_sums(limits, ["_full_at", "source"], {"_limits": "_limit", "_weights": "_weight"}))
    whole = summed.agg(F.sum("source_size").alias("_words"), F.sum("_weight").alias("_all_weights"))
    # The level if exactly the sources before this one had reached their limits.
    level = (F.col("_words") * float(budget_share) - (F.col("_limits") - F.col("_limit"))) / (
        F.col("_all_weights") - (F.col("_weights") - F.col("_weight")))
    open_ = summed.join(F.broadcast(whole)).withColumn("_level", level).filter(F.col("_level") < F.col("_full_at"))
    reached = open_.agg(F.min_by("_level", F.struct("_full_at", "_limits")).alias("_level"))
    target = F.least(F.col("_limit"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit")))
    return summed.join(F.broadcast(reached)).select("source", "source_size", target.alias("target"))


def mix_plan(
    documents: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = SHUFFLE_SEED,
) -> DataFrame:
    """How often the mix takes each document: one row per document, with ``copies``.

    Returns doc_id, text_hash, size (words), source_size, target and copies
    (0 to ``max_repeats``).  Documents are taken whole, so a source misses its
    target by one document at most.  The shuffle depends on doc_id and text
    only, so reruns agree.  Rows equal in doc_id, source and text are one item
    with their sizes added: all of them are taken equally often.  Documents
    without words take nothing from the budget and are never taken.
    """
    sized = materialize(documents.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), n_words(F.col("text")).alias("size")))
    targets = materialize(source_targets(sized, weights, budget_share, max_repeats))
    items = sized.groupBy("doc_id", "source", "text_hash", "size").agg(F.count(F.lit(1)).alias("_rows"))
    items = items.withColumn("_words", F.col("size") * F.col("_rows"))
    items = items.withColumn("_shuffled", F.xxhash64("doc_id", "text_hash", F.lit(seed)))
    queued = running_sums(items, ["_shuffled", "doc_id", "text_hash"], {"_sent": "_words"}, group_cols=["source"])
    joined = queued.join(targets.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name")))
    served = joined.filter((F.col("size") > 0) & (F.col("target") > 0)).select(
        "doc_id", "source", "text_hash", "_words",
        F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("_pass"), "_sent", "source_size", "target",
    ).withColumn("_finish", (F.col("_pass") * F.col("source_size") + F.col("_sent")) / F.col("target"))
    total = running_sums(
        served.select("doc_id", "source", "text_hash", "_words", "_finish"),
        ["_finish", "source", "doc_id", "text_hash"], {"_total": "_words"})
    budget = targets.agg(F.round(F.sum("target")).alias("_budget"))
    taken = total.join(F.broadcast(budget)).filter(F.col("_total") <= F.col("_budget"))
    copies = taken.groupBy("doc_id", "source", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    copies = copies.select(*[F.col(c).alias(f"_t_{c}") for c in ("doc_id", "source", "text_hash")], "copies")
    same = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in ("doc_id", "source", "text_hash")]
    return joined.join(copies, same, "left").select(
        "doc_id", "source", "text_hash", "size", "source_size", "target", "_rows",
        F.coalesce("copies", F.lit(0)).cast("int").alias("copies"))


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, in the documents' own columns."""
    taken = free_name(documents, "taken")
    plan = mix_plan(documents.select("doc_id", "source", "text"), **options).filter("copies > 0").select(
        F.struct("doc_id", "source", "text_hash", "copies").alias(taken))
    item = F.col(taken)
    same = F.col("doc_id").eqNullSafe(item["doc_id"]) & F.col("source").eqNullSafe(item["source"]) & (F.xxhash64("text") == item["text_hash"])
    copies = F.explode(F.sequence(F.lit(1), item["copies"])).alias(taken)
    return documents.join(plan, same).select(*documents.columns, copies).drop(taken)


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted, beside its source's size and target."""
    plan = mix_plan(read_table(spark, tables_dir, "documents"))
    rows = expand_counts(plan, "_rows")
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
