"""Graphs held as tables of links: groups of connected nodes, and where chains
of single steps end.

Every turn joins tables that shrink or stay as large as the graph. All are merged
where they lie: broadcasting the smaller ones would take each through the driver,
turn after turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintscope.sources.catalog import snapshot


def _stored(df: DataFrame) -> DataFrame:
    return snapshot(df, columnar=True)


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node of its group) for every node
    at an end of ``links``, whichever way the links point.

    Any type with an order will do; binary compares as unsigned bytes. A node
    linked only to itself is a group of its own. Links with a NULL end are ignored.

    Links are rewired in turns: every larger neighbour of a node is linked to
    the smallest one, then every smaller neighbour. In the end each node hangs
    on the smallest of its group. Turns grow with the logarithm of the group's
    size, not with the length of its chains, and a node with very many links is
    only ever aggregated.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    ends = _stored(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links, before = ends.where("a <> b"), None
    while (now := _state(links)) != before:
        before = now
        either = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = either.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = _stored(either.where("b > a").hint("merge").join(smallest, "a")
                         .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = _stored(larger.hint("merge").join(smallest, "a").where("b <> m")
                        .select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (nodes.hint("merge").join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def _double(steps: DataFrame) -> DataFrame:
    """Every node as many steps further as the node it has reached."""
    ahead = steps.select(F.col("node").alias("end"), F.col("end").alias("_end"), F.col("steps").alias("_steps"))
    return _stored(steps.hint("merge").join(ahead, "end", "left").select(
        "node", F.coalesce("_end", "end").alias("end"),
        (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"), F.col("_end").isNotNull().alias("open")))


def _follow(links: DataFrame) -> DataFrame:
    """Double the steps until only nodes on the way into a cycle are ``open``.

    While a chain with an end is longer than the steps taken, some node of it
    nearer to the end is done in every turn. So when a turn finishes none, the
    rest runs in circles.
    """
    steps = _stored(links.select("node", F.col("next").alias("end"), F.lit(1).cast("long").alias("steps")))
    left = None
    while True:
        steps = _double(steps)
        now = steps.where("open").count()
        if now in (0, left):
            return steps
        left = now


def chain_ends(links: DataFrame) -> DataFrame:
    """Where following ``next`` from every ``node`` of ``links`` leads.

    ``node`` is unique and neither column is NULL. ``end`` is the first node
    without a next one, ``steps`` the number of steps to it. A chain that runs
    into a cycle has ``in_cycle`` true, the cycle's smallest node as ``end``, and
    as ``steps`` those up to the first node on the cycle (0 from within it).
    Chains may have any length: steps are doubled in every turn.
    """
    steps = _follow(links)
    circling = steps.where("open").select("node", "end", "steps", "open")
    done = steps.where("not open").select("node", "end", "steps", F.lit(False).alias("in_cycle"))
    if circling.isEmpty():
        return done
    # After enough steps every chain is on its cycle, and the nodes reached are
    # just those on cycles. Until then they become fewer with each turn.
    before = None
    while (now := circling.select("end").distinct().count()) != before:
        before, circling = now, _double(circling)
    on_cycle = _stored(circling.select(F.col("end").alias("node")).distinct())
    inside = links.hint("merge").join(on_cycle, "node", "left_semi")
    smallest = _stored(connected_components(inside, "node", "next"))
    # Without the steps within cycles, the other chains end where they enter one.
    entering = _follow(links.hint("merge").join(circling, "node", "left_semi")
                       .hint("merge").join(on_cycle, "node", "left_anti"))
    entries = (entering.select("node", "end", "steps")
               .unionByName(on_cycle.select("node", F.col("node").alias("end"), F.lit(0).cast("long").alias("steps"))))
    return done.unionByName(
        entries.hint("merge").join(smallest.withColumnRenamed("node", "end"), "end")
        .select("node", F.col("component").alias("end"), "steps", F.lit(True).alias("in_cycle")))


def _least_source(links: DataFrame) -> DataFrame:
    """``node`` and ``least``, the smallest node that leads to it (or itself).

    What leads to a node's smallest source leads to the node too, so the ways
    looked along grow with every turn.
    """
    found = _stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .select("node", F.col("node").alias("least")))
    while True:
        sources = found.select(F.col("node").alias("a"), F.col("least").alias("source"))
        arriving = links.hint("merge").join(sources, "a").select(F.col("b").alias("node"), "source")
        further = (found.select("node", F.col("least").alias("a")).hint("merge").join(sources, "a")
                   .select("node", "source"))
        least = arriving.unionByName(further).groupBy("node").agg(F.min("source").alias("source"))
        after = _stored(found.hint("merge").join(least, "node").select(
            "node", F.least("least", "source").alias("least"), (F.col("source") < F.col("least")).alias("changed")))
        found = after.select("node", "least")
        if after.where("changed").isEmpty():
            return found


def circles(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``circle`` (the smallest node of its group) for every node from
    which ``links``, followed from ``a`` to ``b``, lead back to it.

    Two nodes are in one group exactly if each leads to the other. A node linked
    to itself is in a circle even if alone. Links with a NULL end are ignored.

    Nodes without a link in or without one out are removed until there are none.
    Of the rest, all nodes with the same smallest source are looked at together:
    those that lead back to it are its group, and the others go into the next turn.
    """
    every = _stored(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                    .where("a is not null and b is not null").distinct())
    found = every.select(F.col("a").alias("node"), F.col("b").alias("circle")).where("node = circle").limit(0)
    left, before = every.where("a <> b"), -1
    while (now := left.count()) > 0:
        if now != before:
            before = now
            left = _stored(left.hint("merge").join(left.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
                           .hint("merge").join(left.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
                           .select("a", "b"))
            continue
        first = _least_source(left)
        within = _stored(left
                         .hint("merge").join(first.select(F.col("node").alias("a"), F.col("least").alias("_a")), "a")
                         .hint("merge").join(first.select(F.col("node").alias("b"), F.col("least").alias("_b")), "b")
                         .where("_a = _b").select("a", "b"))
        last = _least_source(within.select(F.col("b").alias("a"), F.col("a").alias("b")))
        closed = _stored(first.hint("merge").join(last, ["node", "least"])
                         .select("node", F.col("least").alias("circle")))
        found = found.unionByName(closed)
        done = closed.select("node")
        left = _stored(within.hint("merge").join(done.withColumnRenamed("node", "a"), "a", "left_anti")
                       .hint("merge").join(done.withColumnRenamed("node", "b"), "b", "left_anti").select("a", "b"))
        before = -1
    ends = (every.hint("merge").join(found.select(F.col("node").alias("a"), F.col("circle").alias("_a")), "a", "left")
            .hint("merge").join(found.select(F.col("node").alias("b"), F.col("circle").alias("_b")), "b", "left"))
    return (ends.withColumn("circle", F.coalesce("_a", "a")).where(F.col("circle") == F.coalesce("_b", "b"))
            .select(F.explode(F.array("a", "b")).alias("node"), "circle").distinct())
