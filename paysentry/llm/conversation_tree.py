"""The prefix tree of conversations: which openings many of them share.

Turns become ids in columns by position, and a ROLLUP over these columns aggregates
every prefix in one pass. Longer conversations go on in further blocks of columns,
below the node that the block before ended in. A conversation that shares nothing
more needs no further blocks: the rest of it is a chain of nodes of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.ranking import with_running_totals
from paysentry.llm.storage import joined_by_frequency, stored

#: Turns in a block of columns.
WIDTH = 8
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
PATH = f"array_compact(array({', '.join(TURNS)}))"
ROOT = "root"


def _node(above: Column, path: Column) -> Column:
    """The id of the node that ``path``, an array of turn ids, leads to from ``above``."""
    return F.when(F.size(path) > 0, F.md5(F.concat_ws(" ", above, path).cast("binary"))).otherwise(above)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``id``, ``n_bytes`` and ``bytes_so_far`` of every turn.

    Turns are put in order of ``turn``, NULL first, and if equal by their content. Equal
    ids mean equal role and text; NULL counts as empty in both. The id ends with the
    number of bytes in the text. Turns without a conversation are left out.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    content = F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.concat_ws(":", content, F.octet_length(text)).alias("id"),
                                                     F.octet_length(text).cast("long").alias("n_bytes"), F.lit(1).cast("long").alias("one"))
    return with_running_totals(rows, "conv_id", ["turn", "id"], {"position": "one", "bytes_so_far": "n_bytes"}).drop("turn", "one")


def _sequences(placed: DataFrame, conversations: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """For each conversation its ``sequence`` of turns, and for each different sequence
    how many conversations have it, the smallest of them and its length."""
    checksum = F.md5(F.concat_ws(" ", "position", "id").cast("binary"))
    lane = lambda first: F.sum(F.conv(F.substr(checksum, F.lit(first), F.lit(15)), 16, 10).cast("decimal(38,0)"))
    own = placed.groupBy("conv_id").agg(F.max("position").alias("length"), F.concat_ws(" ", F.count("*"), lane(1), lane(16)).alias("sequence"))
    if conversations is not None:
        own = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(own, "conv_id", "left").select(
            "conv_id", F.coalesce("length", F.lit(0).cast("long")).alias("length"), F.coalesce("sequence", F.lit("none")).alias("sequence"))
    own = stored(own, "conversation_sequences")
    different = own.groupBy("sequence").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("length").alias("length"))
    return own, stored(different, "different_sequences")


def _rolled_up(rows: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` for every prefix of the turn columns below each ``above``, with its
    ``depth`` in the block. Columns that end early make no node of their own."""
    columns = ", ".join(TURNS)
    grouped = rows.sparkSession.sql(
        f"SELECT above, {columns}, {WIDTH} - bit_count(grouping_id()) AS depth, {aggregates} "
        f"FROM {{rows}} GROUP BY above, ROLLUP({columns})", rows=rows)
    return grouped.where(f"depth = size({PATH})")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node in which each conversation ends.

    ``turns`` has ``conv_id`` (a long), ``turn``, ``role`` and ``text``, ordered as
    ``numbered_turns`` says; ``conversations`` may list further ids without turns, which
    end in the root. A node is a different sequence of first turns, known by ``depth``
    and ``conv_id``, the smallest conversation that begins with it. Nodes have
    ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``, and over the
    node and all below it ``n_leaves`` (nodes without children) and ``saved_tokens``:
    the bytes of last turns that a cache of prefixes spares, once for each conversation
    but the first. The second table has ``conv_id``, ``node_conv_id`` and ``depth``.
    Without any conversation both are empty.
    """
    placed = numbered_turns(turns)
    placed = stored(placed, "numbered_turns")
    own, different = _sequences(placed, conversations)
    lengths = different.select("conv_id", "length")
    turn = F.struct(((F.col("position") - 1) % WIDTH).alias("at"), "id")
    blocks = joined_by_frequency(placed, lengths, ["conv_id"], "length").groupBy(
        "conv_id", F.floor((F.col("position") - 1) / WIDTH).alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    blocks = stored(blocks.select("conv_id", "block", *[F.get("turns", F.lit(i))["id"].alias(t) for i, t in enumerate(TURNS)]), "turn_columns")

    levels, chains, ends = [], [], []
    sequences = different.withColumn("above", F.lit(ROOT))
    while not sequences.isEmpty():
        rows = sequences.join(blocks.where(F.col("block") == len(levels)).drop("block"), "conv_id", "left")
        rows = stored(rows.withColumn("node", _node(F.col("above"), F.expr(PATH))), "open_sequences")
        nodes = _rolled_up(rows, "min(conv_id) AS conv_id, sum(n_convs) AS n_convs, count(*) AS n_sequences")
        path = F.expr(PATH)
        nodes = nodes.where("depth > 0" if levels else "true").withColumns({
            "node": _node(F.col("above"), path), "parent": F.when(F.col("depth") > 0, _node(F.col("above"), F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0))))),
            "saved": F.when(F.col("depth") > 0, (F.col("n_convs") - 1) * F.substring_index(F.element_at(path, -1), ":", -1).cast("long")).otherwise(0)})
        nodes = stored(nodes, "tree_nodes")
        deepest = (len(levels) + 1) * WIDTH
        ends.append(rows.where(F.col("length") <= deepest).select("sequence", "node"))
        longer = rows.where(F.col("length") > deepest).select("sequence", "conv_id", "n_convs", "length", F.col("node").alias("above"))
        last = nodes.where(F.col("depth") == WIDTH).select(F.col("node").alias("above"), "n_sequences")
        longer = stored(joined_by_frequency(stored(longer, "longer_sequences"), last, ["above"], "n_sequences"), "longer_sequences_by_node")
        chains.append(longer.where("n_sequences = 1").withColumn("from", F.lit(deepest)))
        levels.append(nodes)
        sequences = longer.where("n_sequences > 1").drop("n_sequences")
    if not levels:
        return _empty(turns)
    alone = stored(_chained(placed, reduce(DataFrame.union, chains)), "chained_nodes")
    shared = stored(_with_sums(levels, alone), "shared_nodes")
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    children = joined_by_frequency(stored(shared.where("parent IS NOT NULL"), "child_nodes"), parents.where("n_children > 0").withColumnRenamed(
        "n_children", "siblings"), ["parent"], "siblings")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    top = shared.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    found = top.select(columns).union(children.select(columns)).union(alone.select(columns))
    last = reduce(DataFrame.union, ends).join(shared.select("node", F.col("conv_id").alias("node_conv_id"), "depth"), "node").select(
        "sequence", "node_conv_id", "depth").union(reduce(DataFrame.union, chains).select("sequence", "conv_id", "length"))
    last = stored(last.join(different.select("sequence", "n_convs"), "sequence"), "sequence_ends")
    return found, joined_by_frequency(own, last, ["sequence"], "n_convs").select("conv_id", "node_conv_id", "depth")


def _empty(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    none = turns.sparkSession.createDataFrame([], ", ".join(f"{n} long" for n in names))
    return none, none.select("conv_id", F.col("parent_conv_id").alias("node_conv_id"), "depth")


def _chained(placed: DataFrame, chains: DataFrame) -> DataFrame:
    """Nodes below which a single sequence goes on, one for each further turn."""
    totals = placed.groupBy("conv_id").agg(F.max("bytes_so_far").alias("total"))
    chains = stored(chains.join(totals, "conv_id"), "chains")
    rows = joined_by_frequency(placed, chains, ["conv_id"], "length").where(F.col("position") > F.col("from"))
    return rows.select("conv_id", F.col("position").alias("depth"), F.col("conv_id").alias("parent_conv_id"), "n_convs",
                       (F.col("position") < F.col("length")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * (F.col("total") - F.col("bytes_so_far") + F.col("n_bytes"))).alias("saved_tokens"),
                       F.when(F.col("position") == F.col("from") + 1, F.col("above")).alias("above"))


def _with_sums(levels: list[DataFrame], alone: DataFrame) -> DataFrame:
    """All nodes of ``levels`` with their children and the sums over all nodes below,
    from the last block of columns to the first."""
    heads = alone.where("above IS NOT NULL").select(F.col("above").alias("node"), F.col("n_leaves").alias("leaves_below"), F.col("saved_tokens").alias("saved_below"))
    parents = reduce(DataFrame.union, [level.select("parent") for level in levels]).union(heads.select("node"))
    children = stored(parents.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")), "node_children")
    done, below = [], heads
    for number, nodes in reversed(list(enumerate(levels))):
        nodes = nodes.join(children, "node", "left").join(below, "node", "left").fillna(0, ["n_children", "leaves_below", "saved_below"])
        nodes = stored(nodes.withColumns({"leaf": F.col("leaves_below") + (F.col("n_children") == 0).cast("long"),
                                          "saved": F.col("saved") + F.col("saved_below")}), "nodes_with_children")
        sums = stored(_rolled_up(nodes, "sum(leaf) AS n_leaves, sum(saved) AS saved_tokens")
                      .withColumn("node", _node(F.col("above"), F.expr(PATH))), "sums_below")
        own = nodes.select("node", "parent", "conv_id", (F.col("depth") + number * WIDTH).cast("long").alias("depth"), "n_convs", "n_children")
        done.append(own.join(sums.select("node", "n_leaves", "saved_tokens"), "node"))
        if number:
            below = heads.union(sums.where("depth = 0").select("node", "n_leaves", "saved_tokens"))
    return reduce(DataFrame.union, done)


def id_digests(ends: DataFrame) -> DataFrame:
    """``node_conv_id``, ``depth`` and ``ends_sha256``: the SHA-256 of the ids of the
    conversations that end in a node, ascending and joined by commas.

    Ids stream through in order, so memory stays the same however many a node has.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        row = lambda: pa.RecordBatch.from_pydict({"node_conv_id": [node[0]], "depth": [node[1]], "ends_sha256": [hashed.hexdigest()]})
        for batch in batches:
            for *place, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if place != node:
                    if node is not None:
                        yield row()
                    node, hashed = place, hashlib.sha256(str(ids).encode())
                else:
                    hashed.update(b",%d" % ids)
        if node is not None:
            yield row()

    ordered = ends.select("node_conv_id", "depth", "conv_id").repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "conv_id")
    return ordered.mapInArrow(digest, "node_conv_id long, depth long, ends_sha256 string")
