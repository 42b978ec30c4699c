"""Document fingerprints by winnowing.

Every run of ``K`` words is hashed, and of each ``WINDOW`` successive hashes
the smallest is selected, the rightmost one on ties.  Two texts that share a
passage of ``K + WINDOW - 1`` words therefore share a selected hash.  The
position of each selected hash is kept, so a match can be located.  In scripts
written without spaces, every character counts as a word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.llm.common import documents_at, text_of
from feedscope.operators.ranks import with_range

K = 3
WINDOW = 8
#: A selected item is one bigint: 33 bits of hash above 30 bits of reversed position.
POSITION_BITS = 30
LAST_POSITION = (1 << POSITION_BITS) - 1
#: Characters of scripts written without spaces.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def words_of(text: Column) -> Column:
    """Words of a text: split at white space, and around each character of UNSPACED."""
    apart = F.regexp_replace(text, f"\\s*({UNSPACED})\\s*", " $1 ")
    return F.split(F.when(text.rlike(UNSPACED), apart).otherwise(text), r"\s+")


def winnow(text: Column, k: int = K, window: int = WINDOW) -> Column:
    """Selected items of a text, ascending by position of their window.

    The smaller item has the smaller hash, and among equal hashes the later
    position.  A text of fewer than ``k`` words has one run, the whole text.
    """
    words = words_of(text)

    def selected(found: Column) -> Column:
        runs = F.sequence(F.lit(1), F.greatest(F.size(found) - (k - 1), F.lit(1)))
        return F.transform(
            runs,
            lambda i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.slice(found, i, k)), 31), POSITION_BITS)
            + (F.lit(LAST_POSITION) - i),
        )

    def minima(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(items) - (window - 1), F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(items, i, window))))

    # transform over a one-element array binds a value once, so that no step is computed per element again.
    hashed = F.transform(F.array(words), selected)
    return F.element_at(F.transform(hashed, minima), 1)


def hashes_of(items: Column) -> Column:
    """The distinct hashes among selected items."""
    return F.array_distinct(F.transform(items, lambda x: F.shiftright(x, POSITION_BITS)))


def written(items: Column) -> Column:
    """Selected items as text: hash in hexadecimal, colon, 0-based word position."""
    return F.array_join(
        F.transform(
            items,
            lambda x: F.concat(
                F.lower(F.hex(F.shiftright(x, POSITION_BITS))),
                F.lit(":"),
                (F.lit(LAST_POSITION - 1) - x.bitwiseAND(LAST_POSITION)).cast("string"),
            ),
        ),
        " ",
    )


def likeness(a: Column, b: Column) -> Column:
    """Shared share of two sets of hashes, 0 to 1."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def with_next(docs: DataFrame, columns: list[str], derived: dict[str, Column]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next higher doc_id; the last row sees the first.

    Rows are cut into about sqrt(n) ranges of ids, each ordered by its own
    task.  A copy of the following range's first row closes each range.
    ``derived`` columns are added once the rows are dealt out, so they are not shuffled.
    """
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull())
    levels = max(1, math.ceil(math.log2(max(2, ids.count())) / 2))
    ranges = 2**levels
    cuts = ids.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges) or [0.0] * (ranges - 1)
    points = F.lit([int(c) for c in cuts]).cast("array<bigint>")

    def ranged(df: DataFrame) -> DataFrame:
        return with_range(df.withColumn("_cuts", points), F.col("doc_id"), "_cuts", levels).drop("_cuts")

    heads = ranged(ids).groupBy("_range").agg(F.min("doc_id").alias("head"))
    order = Window.orderBy("_range")  # one short row per range
    first = F.first("head").over(order)
    closing = heads.select(F.col("_range"), F.coalesce(F.lead("head").over(order), first).alias("head"))
    # One row for each range, so at most about sqrt(n) ids are sent to every task.
    edges = docs.join(F.broadcast(closing), docs["doc_id"] == closing["head"]).drop("head").withColumn("_edge", F.lit(1))
    rows = ranged(docs).withColumn("_edge", F.lit(0)).unionByName(edges).repartition("_range").withColumns(derived)
    following = Window.partitionBy("_range").orderBy("_edge", "doc_id", F.xxhash64("text"))
    return (
        rows.withColumns({f"next_{c}": F.lead(c).over(following) for c in columns})
        .where("_edge = 0")
        .drop("_edge", "_range")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and the same text with its last quarter replaced.

    The replacement is as many first characters of the next document in id
    order (all of it where that is shorter).  ``near_edited`` and
    ``near_next`` say how alike the text's fingerprint is to that of the
    edited text and of the next document.  NULL texts are empty and have the
    fingerprint of one empty word; rows that repeat an id follow each other in
    text-hash order; extra columns are ignored; an empty table gives an empty result.
    """
    own = docs.select("doc_id", text_of(docs).alias("text"))
    rows = with_next(own, ["text", "items"], {"items": winnow(F.col("text"))})
    n = F.char_length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), n - cut),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), cut),
    )
    rows = rows.select("doc_id", "items", "next_items", n.cast("long").alias("n_chars"), edited.alias("edited"))
    # A one-element array binds the edited text's items once for the three columns that read them.
    rows = rows.select("*", F.explode(F.array(winnow(F.col("edited")))).alias("edited_items"))
    hashes = hashes_of(F.col("items"))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("items")).alias("fingerprint"),
        written(F.col("edited_items")).alias("edited_fingerprint"),
        likeness(hashes, hashes_of(F.col("edited_items"))).alias("near_edited"),
        F.coalesce(likeness(hashes, hashes_of(F.col("next_items"))), F.lit(0.0)).alias("near_next"),
    )


def run_fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_edits(documents_at(spark, data_dir))
