"""Mixing sources to target weights.

A mix takes whole documents, some of them more than once, so that each source
gives a set number of words.  Documents are dealt into the same number of
blocks per source by a hash of their id.  A source gives all of its blocks as
often as its target allows, then a further run of blocks up to the target; the
last block is cut between two documents, and one more document that fits the
remaining gap best closes it.

The blocks that each source gives go to output shards by a splitting tree:
every node halves its room, and each source's part of the left half is drawn
from the multivariate hypergeometric distribution.  All quotas are therefore
exact, and the shards look like random draws from the whole mix.  Each shard
takes its own run of a source's blocks, so no block is given twice by
accident, and its documents are shuffled among themselves.

Everything is a function of the seed and the document ids: a rerun gives the
same mix.  Null sizes count as 0; documents without words, and all documents
of a source without words, are not taken.  A null source is a source of its
own.  Rows that repeat an id are taken alike.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.session import new_work_path
from rillet.sources.tables import read_table

PLACE_BITS = 62  # a document's place within its source: a hash of so many bits
BLOCK_BITS = 10  # of these, the bits that name its block
BLOCKS = 1 << BLOCK_BITS
TASK_BITS = 15  # of a shard's number that name the task that writes it, at most


def word_count(text: Column) -> Column:
    """The number of words, runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` stored in the shared work folder and read again: computed once,
    and of a size that Spark knows when it plans a join with it."""
    path = new_work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def source_targets(sources: DataFrame, cycle: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Adds ``target`` to a table of ``(source, source_size)``.

    Sources in order of their names, null last, weigh ``cycle`` in turn.  They
    share ``share`` times all sizes by weight; none gives more than ``most``
    times its size, and what that leaves is shared by the others.  The table
    has one row per source, few enough for the ordered windows here.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    by_room = Window.partitionBy(F.lit(0)).orderBy("room", F.col("source").asc_nulls_last())
    so_far = by_room.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return (
        sources
        .withColumn("weight", F.get(weights, ((F.row_number().over(by_name) - 1) % len(cycle)).cast("int")))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("rate", (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(so_far), F.lit(0.0)))
                    / F.sum("weight").over(from_here))
        .withColumn("full", F.col("room") <= F.col("rate"))
        .withColumn("rate", F.max(F.when(~F.col("full"), F.col("rate"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.col("rate") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def hypergeometric(population: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``marked`` items are among ``drawn`` ones taken at random
    from ``population``, by inversion of the uniform number ``u``.

    Only outcomes within nine standard deviations are summed; the others have
    a probability below 1e-17.
    """
    n, k, m = (x.cast("double") for x in (population, marked, drawn))
    mean = m * k / F.greatest(n, F.lit(1.0))
    spread = 9 * F.sqrt(mean * F.greatest(1 - k / F.greatest(n, F.lit(1.0)), F.lit(0.0))) + 2
    low = F.greatest(F.lit(0.0), m - (n - k), F.floor(mean - spread)).cast("long")
    high = F.least(m, k, F.ceil(mean + spread)).cast("long")

    def ratio(i: Column) -> Column:  # of the probabilities of i + 1 and i
        return (k - i) * (m - i) / ((i + 1) * F.greatest(n - k - m + i + 1, F.lit(1.0)))

    def total(ends: Column) -> Column:
        return F.aggregate(F.sequence(ends["low"], ends["high"]), F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum")),
                           lambda a, i: F.struct((a["p"] * ratio(i)).alias("p"), (a["sum"] + a["p"]).alias("sum")),
                           lambda a: a["sum"])

    def invert(ends: Column) -> Column:
        return F.aggregate(
            F.sequence(ends["low"], ends["high"]),
            F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"), ends["low"].alias("at")),
            lambda a, i: F.struct((a["p"] * ratio(i)).alias("p"), (a["sum"] + a["p"]).alias("sum"),
                                  F.when(a["sum"] + a["p"] < ends["aim"], i + 1).otherwise(a["at"]).alias("at")),
            lambda a: F.least(a["at"], ends["high"]))

    return let(F.struct(low.alias("low"), high.alias("high")),
               lambda e: let(F.struct(e["low"].alias("low"), e["high"].alias("high"), (total(e) * u).alias("aim")), invert))


def shard_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """``(source, shard, blocks)``: each source's ``blocks`` split among
    ``2 ** levels`` shards of equal room."""
    tree = quotas.groupBy().agg(F.array_sort(F.collect_list(F.struct(
        F.col("source").isNull().alias("last"), "source", F.col("blocks").alias("n")))).alias("sources")).select(
        F.lit(0).cast("long").alias("node"), "sources", F.transform("sources", lambda s: s["n"]).alias("counts"))
    for level in range(levels):
        draw = F.xxhash64(F.lit(seed), F.lit(level), "node")  # a random number for this node

        def give(a: Column, i: Column) -> Column:
            n = F.get(F.col("counts"), i)
            u = F.pmod(F.xxhash64(draw, i), F.lit(1 << 52)) / float(1 << 52)
            return let(hypergeometric(a["left"], n, a["open"], u), lambda x: F.struct(
                (a["left"] - n).alias("left"), (a["open"] - x).alias("open"), F.array_append(a["given"], x).alias("given")))

        whole = F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)
        first = F.aggregate(F.sequence(F.lit(0), F.size("counts") - 1),
                            F.struct(whole.alias("left"), F.floor(whole / 2).alias("open"),
                                     F.array().cast("array<long>").alias("given")), give, lambda a: a["given"])
        tree = tree.withColumn("first", first).select(
            "node", "sources", F.posexplode(F.array("first", F.zip_with("counts", "first", lambda n, x: n - x))).alias("side", "counts")
        ).select((F.col("node") * 2 + F.col("side")).alias("node"), "sources", "counts")
        if level == 9:  # the branches below grow in tasks of their own
            tree = tree.repartition("node")
    return tree.select(F.col("node").alias("shard"), F.explode(F.arrays_zip("sources", "counts")).alias("s")).select(
        "s.sources.source", "shard", F.col("s.counts").alias("blocks"))


def block_shards(plan: DataFrame, levels: int, bits: int, seed: int) -> DataFrame:
    """``(source, block, shards)``: where the blocks of a source go, of which
    there are ``2 ** bits``.  ``shards`` has an entry for each time that the
    source gives the block."""
    given = F.col("passes") * (1 << bits) + F.coalesce(F.shiftright("last", PLACE_BITS - bits) + 1, F.lit(0))
    runs = shard_quotas(plan.select("source", given.cast("long").alias("blocks")), levels, seed).where("blocks > 0")
    end = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard"))
    turns = runs.withColumn("end", end).select(
        "source", "shard", F.explode(F.sequence(F.col("end") - F.col("blocks"), F.col("end") - 1)).alias("turn"))
    return turns.groupBy("source", (F.col("turn") % (1 << bits)).alias("block")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("turn", "shard"))), lambda t: t["shard"]).alias("shards"))


def mix_plan(docs: DataFrame, id_col: str, source_col: str, size: Column, seed: int = 0, **weights) -> DataFrame:
    """One row per source: its size and target, and what its documents need to
    know to find their part in the mix."""
    rows = written(docs.select(F.col(source_col).alias("source"), place(id_col, seed).alias("place"), size.alias("size")), "mix-sizes")
    block = F.shiftright("place", PLACE_BITS - BLOCK_BITS)
    blocks = written(rows.groupBy("source", block.alias("block")).agg(F.sum("size").alias("words")), "mix-blocks")
    quotas = written(
        source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), **weights)
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mix-quotas")

    def same(other: str) -> Column:
        return F.col("source").eqNullSafe(F.col(other))

    in_order = Window.partitionBy("source").orderBy("block")
    cut = (
        blocks.withColumn("after", F.sum("words").over(in_order)).withColumn("before", F.col("after") - F.col("words"))
        .join(quotas.select(F.col("source").alias("q"), "rest"), same("q"))
        .where("before <= rest and rest < after").select("q", F.col("block").alias("cut"), (F.col("rest") - F.col("before")).alias("open"))
    )
    upto = Window.partitionBy("q").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    limits = written(
        rows.withColumn("block", block).join(cut, same("q") & (F.col("block") == F.col("cut")))
        .withColumn("filled", F.sum("size").over(upto))
        .groupBy("q", "cut", "open").agg(
            F.max(F.when(F.col("filled") <= F.col("open"), F.col("place"))).alias("last"),
            F.max(F.when(F.col("filled") <= F.col("open"), F.col("filled"))).alias("filled"))
        .select("q", "cut", F.coalesce("last", F.shiftleft("cut", PLACE_BITS - BLOCK_BITS) - 1).alias("last"),
                (F.col("open") - F.coalesce("filled", F.lit(0))).alias("gap")), "mix-limits")
    closing = (
        rows.join(limits, same("q")).where("place > last and abs(size - gap) < gap")
        .groupBy("q").agg(F.min_by("place", F.struct(F.abs(F.col("size") - F.col("gap")), "place")).alias("closing")))
    plan = (
        quotas.join(limits.select(F.col("q").alias("l"), "last"), same("l"), "left")
        .join(closing, same("q"), "left").drop("l", "q"))
    return written(plan, "mix-plan")


def place(id_col: str, seed: int) -> Column:
    """Where the document stands in the random order of its source."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << PLACE_BITS))


def mixed(docs: DataFrame, id_col: str, source_col: str, size: Column, seed: int = 0, shard_words: int = 1 << 22,
          **weights) -> tuple[DataFrame, int]:
    """A row for each row of ``docs``: its columns in the struct ``doc``, the
    plan of its source in the struct ``mix``, and in ``shards`` the output
    shard of each copy that the mix takes.  There are as many shards, a power
    of two, as give each about ``shard_words``; the document that closes a
    source's gap goes to the first of them.  The power comes second."""
    plan = mix_plan(docs, id_col, source_col, size, seed, **weights)
    levels = (int(plan.agg(F.sum("target")).first()[0] or 0) // shard_words).bit_length()
    bits = max(BLOCK_BITS, levels + 5)  # blocks are small beside a shard at any size of the mix
    dealt = written(block_shards(plan, levels, bits, seed), "mix-blocks-dealt").withColumnRenamed("source", "own")

    here = place("doc." + id_col, seed)
    once_more = F.coalesce((here <= F.col("mix.last")) | (here == F.col("mix.closing")), F.lit(False))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).join(
        plan.select(F.struct("*").alias("mix")), F.col("doc." + source_col).eqNullSafe(F.col("mix.source")), "left"
    ).select("doc", "mix", here.alias("place"), (F.col("mix.passes") + once_more.cast("long")).cast("int").alias("copies"))
    same = F.col("mix.source").eqNullSafe(F.col("own")) & (F.shiftright("place", PLACE_BITS - bits) == F.col("block"))
    return rows.join(dealt, same, "left").select("doc", "mix", "place", F.transform(
        F.array_repeat(F.lit(0), F.col("copies")), lambda _, turn: F.coalesce(F.get("shards", turn), F.lit(0))).alias("shards")), levels


def shards(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 0,
           **options) -> DataFrame:
    """The mix itself: the taken rows of ``docs``, repeated as often as they are
    taken, with the output ``shard`` of each.  A shard's rows lie together in
    random order: the columns of ``docs`` are in the struct ``doc``."""
    rows, levels = mixed(docs, id_col, source_col, word_count(F.col(text_col)), seed, **options)
    taken = (
        rows.select("doc", "place", F.posexplode("shards").alias("turn", "shard"))
        .select("doc", "shard", F.xxhash64(F.lit(seed + 1), "turn", "place").alias("order")))
    task = F.shiftright("shard", max(0, levels - TASK_BITS)).cast("int")  # shards are alike in size, so their tasks are too
    return (taken.repartitionById(1 << min(levels, TASK_BITS), task)
            .sortWithinPartitions("shard", "order").select("doc", "shard"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix with just the columns of ``docs``, shard by shard."""
    return shards(docs, **options).select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored document: its number of words, its source's size and
    target, how many words the mix takes from it, and to which shards."""
    docs = written(read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-input")
    rows, _ = mixed(docs, "doc_id", "source", F.col("size"))
    return rows.select(
        "doc.doc_id", "doc.size", F.col("mix.source_size").alias("source_size"), F.col("mix.target").alias("target"),
        (F.col("doc.size") * F.size("shards")).alias("taken"), "shards")
