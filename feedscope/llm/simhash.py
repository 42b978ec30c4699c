"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``MAX_BITS`` = 3 of 64 bits agree in at
least one of four 16-bit blocks, so each distinct fingerprint goes to the
tasks of its four block values; very frequent values are split by further
bits.  There a Gray-order hierarchical index finds the links: fingerprints
sorted by Gray rank lie beside similar ones, upper nodes hold the bits that
all their members share, and a node is dropped as soon as the differences
added up on the way down exceed the limit, or taken whole when they cannot
exceed it any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.common import documents_at, free_name, stored, text_of

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
FANOUT = 16
#: Codes that look for links at once, and rows a task gathers before it searches them.
STEP, HELD_ROWS = 4096, 1 << 16
#: Block values held by more distinct fingerprints than this are split by further bits.
HOT_CODES = 1 << 14
LOWER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half the shingles' hashes."""
    import xxhash

    found = text.encode().translate(LOWER_BYTES).split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*[found[i:] for i in range(words)])) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the order in which successive codes differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over codes sorted by key and Gray rank; only codes with equal keys can link.

    Each node keeps the bits that all its codes share and its parent does not
    already fix, and the range of its keys.
    """

    def __init__(self, keys: np.ndarray, codes: np.ndarray):
        self.keys, self.codes = keys, codes
        ones, zeros, low, high = codes, ~codes, keys, keys
        levels = [(ones | zeros, codes, low, high)]
        while len(ones) > FANOUT:
            starts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            low, high = low[starts], high[np.minimum(starts + FANOUT, len(high)) - 1]
            levels.append((ones | zeros, ones, low, high))
        self.levels = []
        for depth, (mask, pattern, low, high) in enumerate(levels):
            above = levels[depth + 1][0][np.arange(len(mask)) // FANOUT] if depth + 1 < len(levels) else np.uint64(0)
            # A node with several keys is never taken whole.
            free = np.where(low == high, np.bitwise_count(~mask).astype(np.int64), 65)
            self.levels.append((mask & ~above, pattern, free, low, high))

    def links(self, first: int, last: int, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links of the codes first..last-1 to later codes: pairs of positions.

        A node taken whole yields one pair for each of its members.
        """
        top = len(self.levels) - 1
        asked, nodes = np.arange(first, last), np.arange(len(self.levels[top][0]))
        query, node = np.repeat(asked, len(nodes)), np.tile(nodes, len(asked))
        spent = np.zeros(len(query), np.int64)
        for depth in range(top, -1, -1):
            mask, pattern, free, low, high = self.levels[depth]
            width, key = FANOUT**depth, self.keys[query]
            near = ((node + 1) * width > query + 1) & (low[node] <= key) & (key <= high[node])
            query, node, spent = query[near], node[near], spent[near]
            spent = spent + np.bitwise_count((self.codes[query] ^ pattern[node]) & mask[node])
            near = spent <= limit
            query, node, spent = query[near], node[near], spent[near]
            if depth == 0:
                yield query, node
                return
            whole = spent + free[node] <= limit
            for k in range(width if whole.any() else 0):
                member = node[whole] * width + k
                inside = member < len(self.codes)
                yield query[whole][inside], member[inside]
            query, node, spent = query[~whole], node[~whole], spent[~whole]
            below = len(self.levels[depth - 1][0])
            query, spent = np.repeat(query, FANOUT), np.repeat(spent, FANOUT)
            node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            inside = node < below
            query, node, spent = query[inside], node[inside], spent[inside]


def spread_least(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; ``least`` points at a smaller or equal member of the same set."""
    while len(a):
        a, b = least[a], least[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least != least[least]).any():
            least[:] = least[least]


def linked_sets(keys: np.ndarray, codes: np.ndarray, limit: int) -> np.ndarray:
    """For codes sorted by key and Gray rank, the first position of each one's linked set."""
    index, least = GrayIndex(keys, codes), np.arange(len(codes))
    for first in range(0, len(codes), STEP):
        for a, b in index.links(first, min(first + STEP, len(codes)), limit):
            spread_least(least, a, b)
    return least


def search_keys(codes: DataFrame, limit: int, hot: int) -> DataFrame:
    """(code, key) such that any two codes within the limit share a key.

    A key stands for the value of one of limit + 1 bit blocks.  Where more than
    ``hot`` codes hold a value, the bits outside its block are cut into
    limit + 1 parts as well, one of which a linked pair must share too.
    """

    def block(code: str, number: str, width: int) -> Column:
        return F.expr(f"shiftrightunsigned({code}, {number} * {width}) & {(1 << width) - 1 if width < 64 else -1}L")

    width = 64 // (limit + 1)
    numbers = F.explode(F.sequence(F.lit(0), F.lit(limit)))
    rows = codes.select("code", numbers.alias("block")).withColumn("value", block("code", "block", width))
    # At most (limit + 1) * 2^width values exist, and only the hot ones are sent to all tasks.
    often = rows.groupBy("block", "value").count().where(F.col("count") > hot).select("block", "value", F.lit(True).alias("hot"))
    rows = rows.join(F.broadcast(often) if width <= 16 else often, ["block", "value"], "left")
    plain = rows.where("hot IS NULL").select("code", F.xxhash64("block", "value").alias("key"))
    # Turned so that the shared block comes last.
    turned = F.expr(f"shiftrightunsigned(code, (block + 1) * {width}) | shiftleft(code, 64 - (block + 1) * {width})")
    split = rows.where("hot").select("code", "block", "value", turned.alias("turned"), numbers.alias("part"))
    part = block("turned", "part", max(1, (64 - width) // (limit + 1)))
    return plain.union(split.select("code", F.xxhash64("block", "value", "part", part)))


def near_links(codes: DataFrame, limit: int, hot: int = HOT_CODES) -> DataFrame:
    """Spanning links (a, b) between distinct codes within the limit.

    Tasks read their keys in order and hold only a few at a time.
    """

    def solve(keys: np.ndarray, codes: np.ndarray) -> pd.DataFrame:
        order = np.lexsort((gray_rank(codes), keys))
        keys, codes = keys[order], codes[order]
        least = linked_sets(keys, codes, limit)
        linked = least != np.arange(len(least))
        return pd.DataFrame({"a": codes[linked].view(np.int64), "b": codes[least[linked]].view(np.int64)})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append((batch["key"].to_numpy(np.int64), batch["code"].to_numpy(np.int64).view(np.uint64)))
            size += len(batch)
            if size >= HELD_ROWS:
                keys, codes = map(np.concatenate, zip(*held))
                # The last key may go on in the next batch.
                done = int(np.searchsorted(keys, keys[-1]))
                if done:
                    yield solve(keys[:done], codes[:done])
                held = [(keys[done:], codes[done:])]
                size = len(keys) - done
        if size:
            yield solve(*map(np.concatenate, zip(*held)))

    rows = search_keys(codes, limit, hot).repartition("key").sortWithinPartitions("key")
    return rows.select("key", "code").mapInPandas(search, "a bigint, b bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every linked id: the smallest id it can reach.

    Alternates two steps that hang nodes on their smallest neighbour until no
    link changes; rounds grow with the logarithm of the longest chain.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = stored(small.select("l.*").where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        seen = now


def row_key(docs: DataFrame) -> Column:
    """Digest of id and text; ids may repeat with different texts."""
    return F.md5(F.concat(F.coalesce(docs["doc_id"].cast("long").cast("string"), F.lit("")), F.lit(":"), text_of(docs)))


def linked_rows(docs: DataFrame, words: int, limit: int) -> DataFrame:
    """(doc_id, code, row, first) for each document; ``first`` is the first row of its near-duplicate group.

    Fingerprints are the nodes that links join.  Rows are ordered by doc_id,
    NULL last, then by fingerprint and key.
    """

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.array([simhash(t, words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "code": codes, "row": batch["row"]})

    texts = docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text"), row_key(docs).alias("row"))
    rows = stored(texts.mapInPandas(prints, "doc_id bigint, code bigint, row string"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "code", "row")
    codes = rows.groupBy("code").agg(F.min(order).alias("first"))
    found = components(near_links(codes.select("code"), limit))
    classes = codes.join(found.withColumnRenamed("id", "code"), "code", "left")
    classes = classes.select("code", "first", F.coalesce("component_id", "code").alias("component"))
    firsts = classes.groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(classes.select("code", "component").join(firsts, "component").drop("component"), "code")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, limit: int = MAX_BITS) -> DataFrame:
    """One row per document: its fingerprint and the smallest doc_id linked to it, directly or through others.

    Texts without words (NULL ones too) have fingerprint zero and link like any
    other.  Repeated rows are all returned.  Rows with a NULL id link like any
    other; a group without any id has a NULL component_id.  Extra columns are
    ignored; an empty table gives an empty result.
    """
    return linked_rows(docs, words, limit).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id; NULL ids come last.

    Of rows that repeat id and text one stays; NULL texts are empty; an empty table stays empty.
    """
    rows = stored(linked_rows(docs, SHINGLE_WORDS, MAX_BITS).select("row", (F.col("row") != F.col("first.row")).alias("gone")))
    gone = rows.where("gone").select("row").distinct()
    kept = docs.join(gone, row_key(docs) == gone["row"], "left_anti")
    repeated = rows.where("NOT gone").groupBy("row").count().where("count > 1").select("row")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, row_key(kept) == repeated["row"], "left_anti")
    key = free_name(kept, "row")
    again = kept.withColumn(key, row_key(kept)).join(repeated.withColumnRenamed("row", key), key, "left_semi")
    return once.unionByName(again.dropDuplicates([key]).drop(key))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(documents_at(spark, data_dir))
