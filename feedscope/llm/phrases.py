"""Phrase collocations: word sequences that occur together more than their parts suggest.

Each task counts phrases in a trie of word ids whose lower parts are hash
containers.  A full trie is written out subtree by subtree, each a run sorted
by phrase.  The task adds up its runs as Arrow tables, which take far less memory
than tries, and Spark merges those of all tasks in the partition of their first
two words.  There is one task for each core, however large the input, as every
further task would send most of the frequent phrases once more.

A phrase cannot be frequent unless all shorter ones inside it are.  So hashes
of all words and pairs are counted first, then those of triples whose pairs are
frequent, then those of fours whose triples are, and the trie takes only what is
left.  Frequent hashes reach the tasks as one bitmap of fixed size.  A rare
phrase that shares its bit with a frequent one is counted in vain, and the exact
counts drop it; for very large corpora, raise the least count with the size.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.llm.common import LOWER, UPPER, documents_at, stored, text_of

LONGEST = 4
#: A task writes its trie out at this many phrases or different words.
TRIE_PHRASES = 300_000
#: A container with more phrases than this bursts into one for each next word.
CONTAINER_PHRASES = 2_000
#: Phrases in one batch of a run.
BATCH_ROWS = 50_000
#: A task adds up its runs at this many bytes, and sends them on if more than half is left.
RUN_BYTES = 64 << 20
#: Texts are taken in blocks of about this many bytes, cut at the end of a piece.
BLOCK_BYTES = 1 << 20
#: Hashes that a task adds up before it sends them on.
HASHES_AT_ONCE = 4_000_000
#: Bits of a phrase's hash, of the bitmap's index, and of the part of it that one bitmap of Spark's aggregate holds.
HASH_BITS, INDEX_BITS, PART_BITS = 40, 27, 15
#: A hash and its count travel as one number; the count has the low bits.
COUNT_BITS = 23
#: Odd factors that spread words and phrases over all hashes; LETTER has an inverse modulo 2**64.
FIRST, NEXT, LETTER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), 0x100000001B3
#: Ends of pieces become line breaks and tabs become spaces; all are ASCII, so UTF-8 bytes can be mapped.
BYTES = bytes.maketrans((UPPER + "\t.,;:!?\r\x0b\x0c").encode(), (LOWER + " " + "\n" * 9).encode())


def blocks_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """(lang, block of lower-case text), with one line for each piece."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            data, start = b"\n".join(texts).translate(BYTES), 0
            while start < len(data):
                end = data.find(b"\n", start + BLOCK_BYTES)
                end = len(data) if end < 0 else end
                yield lang, data[start:end]
                start = end


class PhraseHashes:
    """Hashes of all phrases in a block, computed for all words at once."""

    def __init__(self) -> None:
        self.powers = self.inverse = np.ones(1, np.uint64)

    def of(self, lang: str, data: bytes, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For 1 to ``longest`` words from each word on: whether they are in one piece, and their hash."""
        chars = np.frombuffer(data, np.uint8)
        if len(self.powers) < len(chars):
            factors = np.full((2, len(chars)), LETTER, np.uint64)
            factors[1], factors[:, 0] = pow(LETTER, -1, 1 << 64), 1
            self.powers, self.inverse = np.cumprod(factors, axis=1, dtype=np.uint64)
        ends = chars == 10
        inside = (chars != 32) & ~ends
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if not len(starts):
            return [(np.zeros(0, bool), np.zeros(0, np.int64))] * longest
        words = np.add.reduceat(self.powers[: len(chars)] * (chars * inside), starts) * self.inverse[starts]
        joined = ~np.logical_or.reduceat(ends, starts)[:-1]
        found, together, hashes = [], np.ones(len(words), bool), np.full(len(words) + 1, zlib.crc32(lang.encode()), np.uint64)
        for length in range(1, longest + 1):
            hashes = hashes[:-1] * FIRST + words[length - 1 :] * NEXT
            hashes ^= hashes >> np.uint64(29)
            if length > 1:
                together = together[:-1] & joined[length - 2 :]
            found.append((together, (hashes * FIRST >> np.uint64(64 - HASH_BITS)).astype(np.int64)))
        return found


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    index = hashes >> HASH_BITS - INDEX_BITS
    return bits[index >> 3] >> (index & 7) & 1 == 1


class Burst(dict):
    """Trie node: next word id to a node or container; None to the count of the phrase that ends here."""


class PhraseTrie:
    """Counts of phrases, given as tuples of word ids."""

    def __init__(self) -> None:
        self.root, self.size = Burst(), 0

    def add(self, phrase: tuple[int, ...]) -> None:
        node = self.root
        for depth, word in enumerate(phrase, 1):
            child = node.get(word)
            if child is None:
                child = node[word] = {}
            if type(child) is dict:
                tail = phrase[depth:]
                if tail in child:
                    child[tail] += 1
                    return
                child[tail] = 1
                self.size += 1
                # Tails of one word would become containers of a single phrase.
                if len(child) > CONTAINER_PHRASES and len(tail) > 1:
                    node[word] = self.burst(child)
                return
            node = child
        self.size += None not in node
        node[None] = node.get(None, 0) + 1

    @staticmethod
    def burst(container: dict) -> Burst:
        node = Burst()
        for tail, n in container.items():
            if tail:
                node.setdefault(tail[0], {})[tail[1:]] = n
            else:
                node[None] = n
        return node

    def runs(self, words: list[bytes]) -> Iterator[list[tuple[bytes, int]]]:
        """Each first word's phrases and counts, sorted by phrase."""
        for first, subtree in self.root.items():
            found, open_nodes = [], [(words[first], subtree)]
            while open_nodes:
                start, node = open_nodes.pop()
                for key, n in node.items():
                    if type(node) is dict:
                        found.append((b" ".join([start, *[words[w] for w in key]]), n))
                    elif key is None:
                        found.append((start, n))
                    else:
                        open_nodes.append((start + b" " + words[key], n))
            found.sort()
            yield found


def rows_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_of(docs).cast("binary").alias("text"))


def frequent_hashes(docs: DataFrame, lengths: tuple[int, ...], least: int, shorter: np.ndarray) -> np.ndarray:
    """``shorter``, with the bits of phrases of these ``lengths`` added that occur ``least`` times.

    Phrases of three and more words count only if those one word shorter are marked in ``shorter``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, waiting, n = PhraseHashes(), [], 0

        def added() -> pd.DataFrame:
            hashes, times = np.unique(np.concatenate(waiting), return_counts=True)
            return pd.DataFrame({"counted": hashes << COUNT_BITS | np.minimum(times, (1 << COUNT_BITS) - 1)})

        for lang, data in blocks_of(batches):
            found = hasher.of(lang, data, max(lengths))
            for length in lengths:
                usable, hashes = found[length - 1]
                if length > 2:
                    fits = marked(shorter, found[length - 2][1])
                    usable = usable & fits[:-1] & fits[1:]
                waiting.append(hashes[usable])
                n += len(waiting[-1])
            if n > HASHES_AT_ONCE:
                yield added()
                waiting, n = [], 0
        if waiting:
            yield added()

    # Each task has added up its hashes already, so they are dealt out before Spark groups them.
    found = rows_of(docs).mapInPandas(count, "counted bigint").repartition(F.shiftright("counted", COUNT_BITS))
    n = F.col("counted").bitwiseAND((1 << COUNT_BITS) - 1)
    sums = found.groupBy(F.shiftright("counted", COUNT_BITS).alias("hash")).agg(F.sum(n).alias("n"))
    index = F.shiftright("hash", HASH_BITS - INDEX_BITS)
    part = F.bitmap_construct_agg(F.bitmap_bit_position(index % (1 << PART_BITS) + 1))
    parts = sums.where(F.col("n") >= least).groupBy(F.shiftright(index, PART_BITS).alias("at")).agg(part.alias("bits"))
    bits = shorter.reshape(-1, 1 << PART_BITS - 3).copy()
    for row in parts.toLocalIterator():
        bits[row["at"]] |= np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def added_up(runs: list[pa.Table]) -> pa.Table:
    """The runs as one, with each phrase once.

    Arrow needs several times a table's size to group it, so phrases are taken by their length.
    """
    rows = pa.concat_tables(runs)
    part = pc.bit_wise_and(pc.binary_length(rows["phrase"]), 15)
    parts = [rows.filter(pc.equal(part, i)).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")]) for i in range(16)]
    return pa.concat_tables(parts).rename_columns(["lang", "phrase", "n"])


def counted_by_task(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """What each task counts of the words and phrases that are marked as ``frequent``: (lang, phrase, n).

    The empty phrase stands for all words of a language.
    """

    columns = pa.schema({"lang": pa.string(), "phrase": pa.binary(), "n": pa.int64()})

    def written(lang: str, rows: list[tuple[bytes, int]]) -> pa.Table:
        return pa.table({"lang": [lang] * len(rows), "phrase": [p for p, _ in rows], "n": [n for _, n in rows]}, columns)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, totals, singles, tries, ids, runs = PhraseHashes(), Counter(), {}, {}, {}, []

        def spilled() -> Iterator[pa.Table]:
            words = list(ids)
            for lang, single in singles.items():
                rows = [(b"", totals[lang]), *sorted(single.items())]
                for run in tries[lang].runs(words):
                    rows += run
                    if len(rows) > BATCH_ROWS:
                        yield written(lang, rows)
                        rows = []
                yield written(lang, rows)
            for held in (totals, singles, tries, ids):
                held.clear()

        def sent(run: pa.Table) -> Iterator[pd.DataFrame]:
            for batch in run.to_batches(BATCH_ROWS):
                yield batch.to_pandas()

        def emptied() -> Iterator[pd.DataFrame]:
            for run in spilled():
                runs.append(run)
                if sum(r.nbytes for r in runs) > RUN_BYTES:
                    runs[:] = [added_up(runs)]
                    if runs[0].nbytes > RUN_BYTES // 2:
                        yield from sent(runs.pop())

        for lang, data in blocks_of(batches):
            words = data.split()
            usable, *longer = [together & marked(frequent, hashes) for together, hashes in hasher.of(lang, data, LONGEST)]
            totals[lang] += len(words)
            singles.setdefault(lang, Counter()).update(compress(words, usable.tolist()))
            trie = tries.setdefault(lang, PhraseTrie())
            for length, starts in enumerate(longer, 2):
                for start in np.flatnonzero(starts).tolist():
                    trie.add(tuple([ids.setdefault(w, len(ids)) for w in words[start : start + length]]))
            if sum(len(singles[x]) + tries[x].size for x in singles) > TRIE_PHRASES:
                yield from emptied()
        yield from emptied()
        if runs:
            yield from sent(added_up(runs))

    cores = docs.sparkSession.sparkContext.defaultParallelism
    return rows_of(docs).coalesce(cores).mapInPandas(count, "lang string, phrase binary, n bigint")


def counted(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Occurrences of the words and phrases that are marked as ``frequent``, and of the empty phrase: (lang, phrase, n)."""
    runs = counted_by_task(docs, frequent).withColumn("phrase", F.col("phrase").cast("string"))
    prefix = F.substring_index("phrase", " ", 2)
    rest = F.substring(F.col("phrase"), F.char_length(prefix) + 1, F.char_length("phrase"))
    runs = runs.select("lang", prefix.alias("prefix"), rest.alias("rest"), "n").repartition("lang", "prefix")
    sums = runs.groupBy("lang", "prefix", "rest").agg(F.sum("n").alias("n"))
    return sums.select("lang", F.concat("prefix", "rest").alias("phrase"), "n")


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """All phrases of up to LONGEST words that occur ``least`` times, and the empty phrase."""
    bits = np.zeros(1 << INDEX_BITS - 3, np.uint8)
    for lengths in ((1, 2), *[(n,) for n in range(3, LONGEST + 1)]):
        bits = frequent_hashes(docs, lengths, least, bits)
    return stored(counted(docs, bits).where((F.col("n") >= least) | (F.col("phrase") == "")))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to LONGEST words by how much they exceed their parts.

    Cut after its first words, a phrase that occurs a times has parts that
    occur l and r times; its score is the smallest floor(2000000 a / (l + r))
    over all cuts, the first cut on ties.  Phrases with fewer than ``least``
    occurrences are left out, and those of which four fifths lie inside one
    longer phrase.  Texts and phrases are compared with A-Z in lower case, and
    phrases end at punctuation.  NULL texts are empty; a NULL language is
    ``und``; repeated rows all count; extra columns are ignored; an empty
    table gives an empty result.
    """
    counts = frequent_phrases(docs, least)
    words = F.split("phrase", " ", -1)
    phrases = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    size = F.size("words")

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    # A phrase occurs at most as often as one it holds, so only phrases one word longer need a look.
    inner = phrases.where(size > 2).select("lang", F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    exact = "decimal(38,0)"
    inside = F.col("longer").cast(exact) * 100 >= F.col("a").cast(exact) * 80
    kept = phrases.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False)))

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    found = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    cuts = cuts.join(found, ["lang", "left"]).join(found.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr(f"cast(a as {exact}) * 2000000 div (cast(l as {exact}) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    totals = counts.where(F.col("phrase") == "").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of all documents."""
    return collocations(documents_at(spark, data_dir))
