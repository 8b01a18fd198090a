"""The trie of conversation prefixes, with totals of every subtree.

Conversations that begin alike share a node for each common turn.  A prefix is
known by the exclusive-or of hashes of its turns, each hashed with its place.
That value builds up along a conversation in any grouping, so a very long one
is worked on in stretches, by many tasks.

Subtree totals come from contracting the tree in rounds, each of which

* rakes: leaves are removed, and their totals go to their parents;
* compresses: of each unary chain about every other node is removed.  Its own
  amounts go to its parent, which gets its only child.

Round ``r`` compresses nodes whose depth has bit ``r`` set and whose parent's
has not, so no two neighbours go at once, and a chain of ``n`` nodes is gone
after about ``log2(n)`` rounds.  Then the compressed nodes are put back, last
ones first: the total of each is its own amounts and its child's total.

Removed nodes tell their neighbours, and what a node is told is added up
within map tasks first, so a node with very many children is no burden.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.llm.storage import stored
from sessionmart.operators.numbering import number_rows

NODE = ["conv", "depth"]
STATE = [*NODE, "up", "leaves", "saved", "kids", "kid_conv", "kid_depth"]


def _xor(a: str, b: str) -> Column:
    return F.col(a).bitwiseXOR(F.col(b))


def prefix_hashes(turns: DataFrame, stretch: int) -> DataFrame:
    """Numbered turns as ``conv``, ``depth``, ``size`` of the text, and the hashes of the prefix with and without the turn."""
    rows = turns.select("conv", "depth", F.char_length("text").cast("long").alias("size"),
                        F.floor((F.col("depth") - 1) / stretch).alias("part"),
                        F.xxhash64("depth", "role", "text").alias("h1"), F.xxhash64("text", "role", "depth").alias("h2"))
    so_far = Window.partitionBy("conv", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("conv", "part").agg(F.bit_xor("h1").alias("s1"), F.bit_xor("h2").alias("s2"))
               .select("conv", "part", F.bit_xor("s1").over(before).alias("e1"), F.bit_xor("s2").over(before).alias("e2"))
               .where("part > 0"))
    return (rows.withColumn("p1", F.bit_xor("h1").over(so_far)).withColumn("p2", F.bit_xor("h2").over(so_far))
            .join(earlier, ["conv", "part"], "left").na.fill(0, ["e1", "e2"])
            .withColumn("p1", _xor("p1", "e1")).withColumn("p2", _xor("p2", "e2"))
            .select("conv", "depth", "size", "p1", "p2", _xor("p1", "h1").alias("q1"), _xor("p2", "h2").alias("q2")))


def _told(nodes: DataFrame, *messages: DataFrame) -> DataFrame:
    """``nodes`` with what ``messages`` for them add; of several parents the nearest to the root counts."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), messages, nodes)
    zero = lambda total, name: F.coalesce(total(name), F.lit(0)).alias(name)
    return rows.groupBy(*NODE).agg(F.min("up").alias("up"), *[zero(F.sum, c) for c in ("leaves", "saved", "kids")],
                                   *[zero(F.bit_xor, c) for c in ("kid_conv", "kid_depth")]).select(*STATE)


def _to_parent(gone: DataFrame, kids: int, kid_conv: Column, kid_depth: Column) -> DataFrame:
    return gone.select(F.col("up.conv").alias("conv"), F.col("up.depth").alias("depth"), "leaves", "saved",
                       F.lit(kids).cast("long").alias("kids"), kid_conv.alias("kid_conv"), kid_depth.alias("kid_depth"))


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of each node (``conv``, ``depth``) summed over its subtree, itself included.

    ``nodes`` has these columns and ``up``, the parent as a struct of
    ``depth`` and ``conv``, null for the root.  ``kids`` is the number of
    children, and ``kid_conv`` and ``kid_depth`` the exclusive-or of theirs.
    """
    total = [*NODE, "leaves", "saved"]
    bits = max(int(nodes.agg(F.max("depth")).first()[0] or 0).bit_length(), 1)
    known, compressed, turn = [], [], 0
    while nodes.where("up IS NOT NULL").take(1):
        leaf = F.col("up").isNotNull() & (F.col("kids") == 0)
        known.append((turn, nodes.where(leaf).select(*total)))
        nodes = stored(_told(nodes.where(~leaf), _to_parent(nodes.where(leaf), -1, F.col("conv"), F.col("depth"))), "raked")

        bit = lambda depth: F.shiftright(depth, turn % bits).bitwiseAND(1)
        unary = F.coalesce((F.col("kids") == 1) & (bit(F.col("depth")) == 1) & (bit(F.col("up.depth")) == 0), F.lit(False))
        gone = nodes.where(unary)
        if gone.take(1):
            compressed.append((turn, gone))
            nodes = stored(_told(
                nodes.where(~unary), _to_parent(gone, 0, _xor("conv", "kid_conv"), _xor("depth", "kid_depth")),
                gone.select(F.col("kid_conv").alias("conv"), F.col("kid_depth").alias("depth"), "up")), "compressed")
        turn += 1
    known.append((turn, nodes.select(*total)))
    for at, gone in reversed(compressed):
        below = reduce(DataFrame.unionByName, [k for when, k in known if when > at]).select(
            F.col("conv").alias("kid_conv"), F.col("depth").alias("kid_depth"), F.col("leaves").alias("kid_leaves"),
            F.col("saved").alias("kid_saved"))
        whole = gone.join(below, ["kid_conv", "kid_depth"]).select(
            *NODE, (F.col("leaves") + F.col("kid_leaves")).alias("leaves"), (F.col("saved") + F.col("kid_saved")).alias("saved"))
        known.append((at, stored(whole, "expanded")))
    return reduce(DataFrame.unionByName, [k for _, k in known])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
                role: str = "role", text: str = "text", stretch: int = 1000) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    A node is named by ``depth``, its number of turns, and ``key``, the
    smallest conversation that begins with these turns; ``parent`` is its
    parent's.  ``n_convs`` conversations begin so, and ``n_children`` nodes
    come next.  Over the node's subtree, ``n_leaves`` counts the childless
    nodes, and ``saved`` the characters that need not be stored or computed
    again: of each node's last text, once for every conversation but one.

    Ends have ``key``, the conversation, and its node as ``node`` and ``depth``.

    Turns are taken by ``order``, nulls first, then role and text; a null role
    or text is empty.  Turns with a null ``key`` are left out.
    ``conversations`` may name more of them in column ``key``: those without
    turns end at the root.  Without any conversation there is no root either.
    """
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("conv"), F.col(order).alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(name)
                                                                 for c, name in ((role, "role"), (text, "text"))])
    numbered = number_rows(rows, [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()], ["conv"], "depth")
    hashed = stored(prefix_hashes(numbered, stretch), "prefixes")
    last = hashed.groupBy("conv").agg(F.max(F.struct("depth", "p1", "p2")).alias("last")).select("conv", "last.*")
    if conversations is not None:
        named = conversations.select(F.col(key).alias("conv")).where("conv IS NOT NULL").distinct()
        last = last.join(named, "conv", "full").na.fill(0, ["depth", "p1", "p2"])
    last = stored(last, "conversation_ends")

    root = last.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("p1", "p2")], "conv", "n_convs",
        F.lit(0).cast("long").alias("size"), *[F.lit(None).cast("long").alias(c) for c in ("q1", "q2")])
    nodes = stored(root.unionByName(hashed.groupBy("depth", "p1", "p2").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("size", "q1", "q2")])), "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("p1").alias("q1"), F.col("p2").alias("q2"),
                         F.struct("depth", "conv").alias("up"))
    nodes = stored(nodes.join(above, ["depth", "q1", "q2"], "left").select(
        *NODE, "up", "n_convs", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), "p1", "p2"), "linked_nodes")

    children = nodes.where("up IS NOT NULL").groupBy("up").agg(
        F.count("*").alias("kids"), F.bit_xor("conv").alias("kid_conv"), F.bit_xor("depth").alias("kid_depth"))
    own = children.select("up.*", "kids", "kid_conv", "kid_depth")
    state = stored(nodes.join(own, NODE, "left").na.fill(0, ["kids", "kid_conv", "kid_depth"])
                   .withColumn("leaves", (F.col("kids") == 0).cast("long")), "tree")
    totals = subtree_totals(state.select(*STATE)).select(*NODE, F.col("leaves").alias("n_leaves"), F.col("saved").alias("total"))
    trie = state.join(totals, NODE).select(
        F.col("conv").alias(key), "depth", F.col("up.conv").alias("parent"), "n_convs", F.col("kids").alias("n_children"),
        "n_leaves", F.col("total").alias("saved"))
    ends = last.join(nodes.select("depth", "p1", "p2", F.col("conv").alias("node")), ["depth", "p1", "p2"]).select(
        F.col("conv").alias(key), "node", "depth")
    return trie, ends
