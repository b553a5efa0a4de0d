"""Mixing sources to target weights by proportionate-fair scheduling.

Time is a row of slots, each for one block of documents, and goes in rounds. In
each round a source gets as many blocks as its weight. Sources with the same
number of blocks in a round form a class. A class due k blocks in K slots has
release times and deadlines for them: its i-th block may come from slot
i * K / k on and must come before slot (i + 1) * K / k. Of the blocks that may
come, the one due first takes the slot, so a class of m sources is always less
than one block away from its share. Within the class the sources take turns,
which leaves each at most (m - 1) / m of a block from an m-th of the class. So
each source is less than (m - 1) / m + 1 / m = 1 block away from its share,
whatever the number of sources.

Everything is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.storage import stored

#: Documents of one source that stay together.
BLOCK_ROWS = 16
#: Weight of the largest source where weights are not given.
LARGEST_WEIGHT = 10
#: Rows that are numbered together in one task, about.
SHARD_ROWS = 10_000

# Which class gets each slot of a round. ``dues`` has the blocks of every class in the round, ``slots`` is their sum and
# ``stride`` the square root of it: picks are gathered in lists of that length, as a list is copied whenever it grows.
_ROUND = """
aggregate(
  sequence(0L, slots - 1, stride),
  named_struct('done', transform(dues, d -> 0L), 'picks', cast(array() as array<array<struct<class:int,nth:bigint>>>)),
  (round, first) -> aggregate(
    sequence(first, least(first + stride, slots) - 1),
    named_struct('done', round.done, 'picks', cast(array() as array<struct<class:int,nth:bigint>>)),
    (state, slot) -> aggregate(
      array(array_min(transform(
        filter(sequence(0, size(dues) - 1), c -> state.done[c] < dues[c] and state.done[c] * slots div dues[c] <= slot),
        c -> named_struct('due', ((state.done[c] + 1) * slots + dues[c] - 1) div dues[c], 'class', c)
      )).class),
      state,
      (before, pick) -> named_struct(
        'done', transform(before.done, (n, c) -> if(c = pick, n + 1, n)),
        'picks', array_append(before.picks, named_struct('class', pick, 'nth', before.done[pick]))
      )
    ),
    state -> named_struct('done', state.done, 'picks', array_append(round.picks, state.picks))
  ),
  round -> flatten(round.picks)
)
"""


def _stretches(sizes: DataFrame) -> DataFrame:
    """``stretch`` (from 0), ``first_round`` and ``next_round`` of stretches in which all rounds are equal.

    Rounds change only where a source ends. Different ends belong to different
    sources, each with at least as many blocks as rounds, so B blocks make at most
    2 * sqrt(2 * B) + 1 stretches.
    """
    ends = F.array(F.lit(0).cast("long"), F.expr("blocks div weight"), F.col("rounds"))
    starts = sizes.select(F.explode(ends).alias("first_round")).distinct()
    in_order = Window.orderBy("first_round")
    return starts.select((F.row_number().over(in_order) - 1).alias("stretch"), "first_round", F.lead("first_round").over(in_order).alias("next_round"))


def _schedule(sizes: DataFrame, stretches: DataFrame) -> DataFrame:
    """The ``slot`` in a round of each ``part`` (block of a source in the round), per ``source`` and ``stretch``.

    Every row stands for at least one block, so there are never more rows than
    blocks. ``place`` is the slot among all slots that the part has in the first round of the stretch, and
    ``slots`` the distance to the next round.
    """
    ends = stretches.select(F.col("first_round").alias("rounds"), F.col("stretch").alias("end"))
    active = sizes.join(ends, "rounds").select("source", "blocks", "weight", F.explode(F.expr("sequence(0, end - 1)")).alias("stretch")).join(stretches, "stretch")
    active = active.withColumn("parts", F.expr("least(weight, blocks - weight * first_round)"))
    peers = Window.partitionBy("stretch", "parts")
    turns = active.select("source", "stretch", "parts", (F.row_number().over(peers.orderBy("source")) - 1).alias("turn"), F.count("*").over(peers).alias("members"))

    classes = active.groupBy("stretch", "first_round", "next_round", "parts").agg(F.count("*").alias("members"))
    rounds = classes.groupBy("stretch", "first_round", "next_round").agg(F.array_sort(F.collect_list(F.struct("parts", "members"))).alias("classes"))
    rounds = rounds.withColumn("dues", F.expr("transform(classes, c -> c.parts * c.members)")).withColumn("slots", F.expr("aggregate(dues, 0L, (n, d) -> n + d)"))
    earlier = Window.orderBy("first_round").rowsBetween(Window.unboundedPreceding, -1)
    rounds = rounds.withColumn("offset", F.coalesce(F.sum(F.expr("slots * (next_round - first_round)")).over(earlier), F.lit(0)))
    rounds = rounds.withColumn("stride", F.ceil(F.sqrt("slots"))).repartition("stretch")
    picks = rounds.select("stretch", "classes", "slots", "offset", F.posexplode(F.expr(_ROUND)).alias("slot", "pick"))
    picks = picks.select("stretch", F.expr("classes[pick.class].parts").alias("parts"), F.col("pick.nth").alias("nth"), (F.col("offset") + F.col("slot")).alias("place"), "slots")

    parts = turns.select("source", "stretch", "parts", "turn", "members", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
    parts = parts.withColumn("nth", F.col("part") * F.col("members") + F.col("turn"))
    return parts.join(picks, ["stretch", "parts", "nth"]).select("source", "stretch", "part", "place", "slots")


def mix_sources(docs: DataFrame, weights: Mapping[str, int] | None = None, source_col: str = "source", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows in mixed order, with ``mix_slot`` (of the row's block) and ``mix_position`` (of the row, ascending).

    ``weights`` are whole numbers from 1, as blocks in a round; sources that
    are not named get 1. Without ``weights``, a source's weight grows with the
    square root of its number of rows, up to LARGEST_WEIGHT. No row is dropped
    or repeated: when a source runs out, the others go on in proportion to
    their weights. Rows of a null source count as a source named ''. Within a
    source the order is pseudo-random, but the same on every run.
    """
    if weights and min(weights.values()) < 1:
        raise ValueError("weights must be 1 or more")
    rows = docs.withColumn("_source", F.coalesce(F.col(source_col).cast("string"), F.lit(""))).withColumn("_key", F.xxhash64(*docs.columns))
    shards = docs.count() // SHARD_ROWS + 1
    rows = rows.withColumn("_shard", F.pmod("_key", F.lit(shards)))
    in_shard = rows.groupBy("_source", "_shard").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("_source").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_starts = in_shard.select("_source", "_shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))

    sizes = in_shard.groupBy(F.col("_source").alias("source")).agg(F.sum("n").alias("n"))
    if weights is None:
        largest = F.max("n").over(Window.partitionBy())
        weight = F.ceil(F.sqrt(F.col("n") / largest) * LARGEST_WEIGHT)
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map().cast("map<string,int>")
        weight = F.coalesce(F.element_at(named, F.col("source")), F.lit(1)).cast("long")
    sizes = sizes.select("source", F.ceil(F.col("n") / block_rows).alias("blocks"), weight.alias("weight"))
    sizes = stored(sizes.withColumn("rounds", F.expr("(blocks + weight - 1) div weight")), "source-sizes")
    stretches = stored(_stretches(sizes), "equal-rounds")
    schedule = stored(_schedule(sizes, stretches), "schedule")

    numbered = rows.withColumn("_row", F.row_number().over(Window.partitionBy("_source", "_shard").orderBy("_key")) - 1)
    numbered = numbered.join(shard_starts, ["_source", "_shard"]).withColumn("_row", F.col("_row") + F.col("_start"))
    own_weight = sizes.select(F.col("source").alias("_source"), F.col("weight").alias("_weight"))
    numbered = numbered.join(own_weight, "_source").withColumn("_block", F.expr(f"_row div {block_rows}")).withColumn("_round", F.expr("_block div _weight"))

    # The stretch of a round is found by halving the list of all starts, whose length is bounded (see _stretches).
    starts = stretches.agg(F.array_sort(F.collect_list("first_round")).alias("_starts")).where("size(_starts) > 0")
    starts = starts.withColumn("_steps", F.expr("transform(sequence(int(log2(size(_starts))), 0), p -> shiftleft(1, p))"))
    stretch = F.expr("aggregate(_steps, 0, (k, step) -> if(get(_starts, k + step) <= _round, k + step, k))")
    numbered = numbered.crossJoin(F.broadcast(starts)).withColumn("_stretch", stretch).drop("_steps", "_starts")

    firsts = F.broadcast(stretches.select(F.col("stretch").alias("_stretch"), F.col("first_round").alias("_first")))
    plan = schedule.select(*[F.col(c).alias(f"_{c}") for c in schedule.columns])
    placed = numbered.withColumn("_part", F.col("_block") % F.col("_weight")).join(firsts, "_stretch").join(plan, ["_source", "_stretch", "_part"])
    slot = F.expr("_place + (_round - _first) * _slots")
    columns = [c for c in docs.columns if c not in ("mix_slot", "mix_position")]
    return placed.select(*columns, slot.alias("mix_slot"), (slot * block_rows + F.col("_row") % block_rows).alias("mix_position")).orderBy("mix_position")
