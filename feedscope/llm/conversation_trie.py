"""Prefix trie of conversations: what many of them share from their first turn on.

A turn becomes an id of fixed length, so a conversation is one string of bytes
and its prefixes are cuts of that string.  Conversations are dealt into
containers by their first turn.  A container with too many of them bursts by
the turn that follows what all its members share, until every one is small.
Each task sorts its containers and sweeps them once into nodes.  Nodes above
the containers are partial sums of several tasks and are merged at the end.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from feedscope.llm.common import stored

#: Bytes of a turn id: the text's length in code points, then a digest of role and text.
LENGTH_BYTES, TURN_BYTES = 4, 20
#: A container with more rows than this bursts.
CONTAINER_ROWS = 500
#: Equal conversations are listed in rows of at most 2 ** ID_BITS ids.
ID_BITS = 12
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"


def prefix(path: Column | str, turns: Column | int) -> Column:
    """The first ``turns`` turns of a path."""
    return F.substring(path, F.lit(1), F.lit(turns).cast("int") * TURN_BYTES)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path) of the conversations that have turns, in order of turn, NULL first.

    Turns with the same number follow each other by role, then length and digest of the text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    turn_id = F.concat(F.lpad(F.hex(F.char_length(text)), 2 * LENGTH_BYTES, "0"), F.substring(digest, 1, 2 * (TURN_BYTES - LENGTH_BYTES)))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct("turn", role.alias("role"), turn_id.alias("id")).alias("at"))
    ordered = F.sort_array(F.collect_list("at"))["id"]
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


@F.pandas_udf(IntegerType())
def shared_turns(low: pd.Series, high: pd.Series) -> pd.Series:
    """Turns that two paths, and so all between them in sort order, begin with."""
    return pd.Series([len(os.path.commonprefix([a, b])) // TURN_BYTES for a, b in zip(low, high)], dtype="int32")


def contained(rows: DataFrame, container_rows: int) -> DataFrame:
    """Add ``cut``: a row's container holds all rows with the same first ``cut`` turns."""
    rows = rows.withColumn("cut", F.lit(1))
    while True:
        sizes = rows.groupBy(prefix("path", F.col("cut")).alias("head")).agg(
            F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high")
        )
        # Equal conversations cannot be told apart by a further turn.
        large = sizes.where((F.col("n") > container_rows) & (F.col("low") != F.col("high")))
        large = stored(large.select("head", (shared_turns("low", "high") + 1).alias("next_cut")))
        if large.isEmpty():
            return rows
        head = prefix(rows["path"], rows["cut"])
        rows = rows.join(large, head == large["head"], "left").drop("head")
        rows = stored(rows.withColumn("cut", F.coalesce("next_cut", "cut")).drop("next_cut"))


def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of sorted rows; those above a container are partial and carry their path as ``head``.

    A node is open while rows pass through it.  Its children wait in it for
    its smallest conversation; the children of a partial node are sent at once.
    """
    columns = ["head", "partial", *[c.split()[0] for c in NODE.split(", ")]]
    open_nodes, path, cut, out = [], None, 1, []

    def close() -> None:
        node, depth = open_nodes.pop(), len(open_nodes)
        partial, ends = depth < cut, node["ends"].hexdigest() if node["ends"] else None
        saved, leaves = node["saved"], node["leaves"]
        if not partial:
            saved += (node["n"] - 1) * int.from_bytes(path[(depth - 1) * TURN_BYTES :][:LENGTH_BYTES])
            leaves = leaves or 1
        row = [None, partial, node["conv_id"], depth, None, node["n"], node["children"], leaves, saved, ends]
        for child in node["waiting"]:
            child[4] = node["conv_id"]
            out.append(child)
        if partial:
            row[0] = path[: depth * TURN_BYTES]
            out.append(row)
            return
        parent = open_nodes[-1]
        parent["children"] += 1
        parent["leaves"] += leaves
        parent["saved"] += saved
        if depth == cut:
            row[0] = path[: (depth - 1) * TURN_BYTES]
            out.append(row)
        else:
            parent["waiting"].append(row)

    for batch in batches:
        for next_path, next_cut, conv_id, n, ids in zip(*[batch[c] for c in ("path", "cut", "conv_id", "n", "ids")]):
            if next_path != path:
                shared = 0 if path is None else 1 + len(os.path.commonprefix([path, next_path])) // TURN_BYTES
                while len(open_nodes) > shared:
                    close()
                path, cut = next_path, next_cut
                while len(open_nodes) <= len(path) // TURN_BYTES:
                    open_nodes.append({"conv_id": conv_id, "n": 0, "children": 0, "leaves": 0, "saved": 0, "ends": None, "waiting": []})
            for node in open_nodes:
                node["conv_id"] = min(node["conv_id"], conv_id)
                node["n"] += n
            last = open_nodes[-1]
            if last["ends"]:
                last["ends"].update(b",")
            else:
                last["ends"] = hashlib.sha256()
            last["ends"].update(ids.encode())
        yield pd.DataFrame(out, columns=columns, dtype=object)
        out.clear()
    while open_nodes:
        close()
    yield pd.DataFrame(out, columns=columns, dtype=object)


def merged(partial: DataFrame) -> DataFrame:
    """Whole nodes above the containers, with their path as ``head``."""
    nodes = partial.groupBy("head", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"),
    )
    text = F.conv(F.hex(F.substring("head", -TURN_BYTES, LENGTH_BYTES)), 16, 10).cast("long")
    own = F.when(F.col("depth") > 0, (F.col("n_convs") - 1) * text).otherwise(0)
    nodes = stored(nodes.withColumn("saved_tokens", F.col("saved_tokens") + own))
    # Every node counts in all nodes that it lies under, and in itself.
    under = nodes.select("*", F.explode(F.sequence(F.lit(0).cast("long"), "depth")).alias("top"))
    sums = under.groupBy(prefix("head", F.col("top")).alias("head")).agg(
        F.sum(F.when(F.col("depth") == F.col("top"), F.col("n_children")).when(F.col("depth") == F.col("top") + 1, 1).otherwise(0)).alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"),
    )
    return nodes.drop("n_children", "n_leaves", "saved_tokens").join(sums, "head")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container_rows: int = CONTAINER_ROWS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    A node is named by its depth and by its smallest conversation, ``conv_id``.
    ``saved_tokens`` is what its subtree stores only once: each text's length
    times the number of further conversations that pass it.  ``ends_sha256``
    is a digest of the ascending, comma-joined ids of the conversations that
    end there.  ``conversations`` lists ids that count even without turns.

    NULL roles and texts are empty; rows without a conversation id are left
    out; repeated rows are turns of their own; extra columns are ignored; no
    conversation at all gives an empty result.
    """
    paths = conversation_paths(turns)
    if conversations is not None:
        every = conversations.select("conv_id", F.lit(b"").alias("path")).where("conv_id is not null")
        paths = paths.unionByName(every).groupBy("conv_id").agg(F.max("path").alias("path"))
    ids = F.sort_array(F.collect_list("conv_id"))
    rows = paths.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("block")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.array_join(ids.cast("array<string>"), ",").alias("ids")
    )
    rows = contained(stored(rows), container_rows)
    sorted_rows = rows.repartition(prefix("path", F.col("cut"))).sortWithinPartitions("path", "block")
    swept = stored(sorted_rows.mapInPandas(sweep, f"head binary, partial boolean, {NODE}"))

    upper = stored(merged(swept.where("partial")))
    nothing = F.lit(hashlib.sha256().hexdigest())
    names = [c.split()[0] for c in NODE.split(", ")]
    parents = upper.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tops = swept.where("not partial and head is not null").drop("parent_conv_id", "partial").withColumn("parent", F.col("head"))
    above = F.when(F.col("depth") > 0, prefix("head", F.col("depth") - 1))
    linked = tops.unionByName(upper.withColumn("parent", above)).join(parents, "parent", "left")
    inner = swept.where("not partial and head is null")
    return inner.select(names).unionByName(linked.select(names)).withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
