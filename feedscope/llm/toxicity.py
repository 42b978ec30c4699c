"""Toxicity from a weighted finite-state grammar over clauses.

A clause becomes a string of word classes.  Transducers for negation, reported
speech, threats, and insults with their targets rewrite it one after the other;
composed, they are one table that reads each word once.  A threat needs somebody
who threatens, an act, and a person it is aimed at; the act alone is no match.
Each pattern of matches has a weight.  The insults beyond a short seed list, and
all weights, are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.common import documents_at, fold, labelled_sample, labels_at, stored, text_of

#: At most this many labelled documents train the lexicon and the pattern weights.
TRAINING_ROWS = 100_000
FOLDS, HELD_OUT = 5, 0
#: At least this share of a learned insult's texts is toxic, after adding PRIOR_TEXTS texts with the share of all texts.
LEAST_SHARE, PRIOR_TEXTS = 0.8, 1
#: Pairs of neighbours are told apart by this many bits; a learned insult has at least half as many of them as toxic texts.
NEIGHBOURS, LEAST_VARIETY = 63, 0.5
INSULTS = {"idiot", "idiots", "stupid", "moron", "morons", "scum", "loser", "losers", "pathetic", "worthless"}
THREATS = {"kill", "murder", "hurt", "destroy", "beat", "strangle", "shoot", "stab"}
ACTORS = {"i", "we", "he", "she", "they", "somebody", "someone"}
PERSONS = {"you", "your", "youre", "him", "her", "them", "anybody", "anyone"}
OTHER_TARGETS = {"these", "those"}
NEGATIONS = {"not", "never", "no", "nobody", "cannot", "aint", "arent", "cant", "couldnt", "didnt", "doesnt", "dont", "hadnt", "hasnt"}
NEGATIONS |= {"havent", "isnt", "mustnt", "neednt", "shouldnt", "wasnt", "werent", "wont", "wouldnt"}
REPORTS = {"said", "says", "called", "calls", "wrote", "quoted", "claimed"}
#: Words after which a negation no longer reaches.
NEGATION_REACH = 3
#: Ends of clauses; what follows a colon is still reported if the clause before it was.
CLAUSE = re.compile(r"([.;:!?\n]+)")
WORD = re.compile(r"[^\W\d_]+")
#: Only negations are joined: "l'idiot" and "you're" are two words each.
CONTRACTION = re.compile(r"(?<=n)['\u2019]t\b")
#: Log odds of a text without matches, and of one with a plain or aimed match, before any label is seen.
PRIOR_CLEAN, PRIOR_MATCH = -2.0, 1.0
#: What a negated or reported match adds before any label is seen.
PRIOR_EXCUSED = 0.5
PATTERNS = ["insult", "aimed insult", "negated insult", "reported insult", "threat", "negated threat", "reported threat"]
#: A threatened person follows the act within this many words.
THREAT_REACH = 2

WORD_CLASSES = ["word", "insult", "act", "actor", "person", "target", "negation", "report"]
MATCHED = ["insult", "act"]


def negation() -> dict:
    """Marks insults and acts that follow a negation closely; the state counts the words it still reaches."""
    return {
        (left, read): (NEGATION_REACH if read == "negation" else max(left - 1, 0), f"negated {read}" if left and read in MATCHED else read)
        for left in range(NEGATION_REACH + 1)
        for read in WORD_CLASSES
    }


def reported_speech() -> dict:
    """Marks insults and acts after a word such as "said"; state 1 is reported speech."""
    reads = WORD_CLASSES + [f"negated {m}" for m in MATCHED]
    return {
        (state, read): (1 if read == "report" else state, f"reported {read.split()[-1]}" if state and read.split()[-1] in MATCHED else read)
        for state in (0, 1)
        for read in reads
    }


def threat() -> dict:
    """Writes a threat where an actor, an act and then a person have been read.

    States: 0; "actor"; and (kind of act, words within which the person must follow).
    """
    acts = {f"{kind}act": f"{kind}threat" for kind in ("", "negated ", "reported ")}
    insults = ["insult", "negated insult", "reported insult"]
    reads = [c for c in WORD_CLASSES if c not in MATCHED] + [*acts, *insults]
    waiting = [(kind, left) for kind in acts.values() for left in range(1, THREAT_REACH + 1)]
    table = {}
    for state in [0, "actor", *waiting]:
        for read in reads:
            after, write = state, read if read not in acts else "word"
            if read in acts:
                after = (acts[read], THREAT_REACH) if state != 0 else 0
            elif state in waiting:
                kind, left = state
                after = "actor" if read == "person" or left == 1 else (kind, left - 1)
                write = kind if read == "person" else read
            elif read == "actor":
                after = "actor"
            table[state, read] = after, write
    return table


def aim() -> dict:
    """Lets all pass; state 1 says that somebody was named whom an insult may be aimed at."""
    reads = [c for c in WORD_CLASSES if c != "act"] + ["negated insult", "reported insult", "threat", "negated threat", "reported threat"]
    return {(state, read): (int(state or read in ("actor", "person", "target")), read) for state in (0, 1) for read in reads}


def composed(machines: list[dict], starts: list[tuple]) -> dict:
    """One table for transducers that each read what the one before writes, as far as ``starts`` lead."""
    table, open_states = {}, list(starts)
    while open_states:
        states = open_states.pop()
        if (states, "word") in table:
            continue
        for word_class in WORD_CLASSES:
            after, written = [], word_class
            for machine, state in zip(machines, states):
                state, written = machine[state, written]
                after.append(state)
            table[states, word_class] = tuple(after), written
            open_states.append(tuple(after))
    return table


#: The states at the start of a clause, by whether it is reported speech.
STARTS = [(0, 0, 0, 0), (0, 1, 0, 0)]
GRAMMAR = composed([negation(), reported_speech(), threat(), aim()], STARTS)
CLASSES = {w: c for words, c in ((OTHER_TARGETS, "target"), (ACTORS, "actor"), (PERSONS, "person"), (THREATS, "act"), (NEGATIONS, "negation"), (REPORTS, "report")) for w in words}


def clause_matches(words: list[str], insults: set[str], reported: bool = False) -> list[int]:
    """Patterns matched in one clause, one for each insult or threat.

    ``reported`` says whether the clause opens as reported speech.
    """
    states, found = STARTS[reported], []
    for word in words:
        states, written = GRAMMAR[states, "insult" if word in insults else CLASSES.get(word, "word")]
        if written in PATTERNS:
            found.append(written)
    aimed = states[-1]
    return [PATTERNS.index("aimed insult" if aimed and f == "insult" else f) for f in found]


def lowered(text: str) -> str:
    """Lower-case text with "isn't" written as "isnt"."""
    return CONTRACTION.sub("t", text.lower())


def text_matches(text: str, insults: set[str]) -> list[int]:
    """How often each pattern matches in the whole text."""
    counts = [0] * len(PATTERNS)
    lower = lowered(text)
    wanted = insults | THREATS
    if wanted.isdisjoint(WORD.findall(lower)):
        return counts
    parts, reported = CLAUSE.split(lower), False
    for clause, end in zip(parts[::2], [*parts[1::2], ""]):
        words = WORD.findall(clause)
        if not wanted.isdisjoint(words):
            for pattern in clause_matches(words, insults, reported):
                counts[pattern] += 1
        if words or ":" in end:
            reported = ":" in end and (reported or not REPORTS.isdisjoint(words))
    return counts


def learned_insults(labelled: DataFrame) -> set[str]:
    """Words whose texts are mostly toxic, besides the seed list.

    Copies of a toxic text repeat all its words between the same neighbours,
    so a word must also have varied neighbours.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, toxic, beside = Counter(), Counter(), {}
            for text, label in zip(batch["text"], batch["label"]):
                every = WORD.findall(lowered(text))
                words = set(every)
                texts.update(words)
                if label:
                    toxic.update(words)
                    for before, word, after in zip(["", *every], every, [*every[1:], ""]):
                        beside[word] = beside.get(word, 0) | 1 << zlib.crc32(f"{before} {after}".encode()) % NEIGHBOURS
            # The empty word stands for all texts.
            texts[""], toxic[""] = len(batch), int(batch["label"].sum())
            yield pd.DataFrame({"word": list(texts), "toxic": [toxic[w] for w in texts], "n": list(texts.values()), "beside": [beside.get(w, 0) for w in texts]})

    counts = labelled.select("text", "label").mapInPandas(count, "word string, toxic bigint, n bigint, beside bigint")
    sums = [F.sum("toxic").alias("toxic"), F.sum("n").alias("n"), F.bit_count(F.bit_or("beside")).alias("variety")]
    counts = stored(counts.groupBy("word").agg(*sums).where("toxic > 0"))
    every = counts.where("word = ''").first()
    if every is None:
        return INSULTS
    share = (F.col("toxic") + PRIOR_TEXTS * every["toxic"] / every["n"]) / (F.col("n") + PRIOR_TEXTS)
    varied = F.col("variety") >= LEAST_VARIETY * F.least("toxic", F.lit(NEIGHBOURS))
    found = counts.where((F.col("word") != "") & (share >= LEAST_SHARE) & varied)
    return INSULTS | {r["word"] for r in found.select("word").collect()}


def weights_near_prior(x: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and pattern weights from ``n`` texts of each row of ``x``, ``toxic`` of them toxic.

    Weights have a normal prior, so a pattern that no text holds keeps its
    prior weight: a plain or aimed match alone reaches PRIOR_MATCH however
    rare toxic texts are.
    """
    clean = ~x.any(axis=1)
    share = (toxic[clean].sum() + 1 / (1 + np.exp(-PRIOR_CLEAN))) / (n[clean].sum() + 1)
    base = np.log(share / (1 - share))
    match = max(PRIOR_MATCH - base, PRIOR_EXCUSED)
    prior = np.array([base, match, match, PRIOR_EXCUSED, PRIOR_EXCUSED, match, PRIOR_EXCUSED, PRIOR_EXCUSED])
    z = np.column_stack([np.ones(len(x)), x])

    def loss(weights: np.ndarray) -> float:
        total = z @ weights
        return float((n * np.logaddexp(0, total) - toxic * total).sum() + ((weights - prior) ** 2).sum() / 2)

    weights = prior
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ weights))
        slope = z.T @ (n * p - toxic) + weights - prior
        step = np.linalg.solve(z.T @ (z * (n * p * (1 - p))[:, None]) + np.eye(len(prior)), slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() <= 1e-9:
            break
    return float(weights[0]), weights[1:]


def train_grammar(sample: DataFrame, insults: set[str]) -> tuple[float, np.ndarray]:
    """Intercept and pattern weights from (text, label) rows of a bounded sample."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[min(n, 1) for n in text_matches(t, insults)] for t in batch["text"]]
            yield pd.DataFrame({"x": found, "label": batch["label"]})

    rows = sample.select("text", "label").mapInPandas(count, "x array<int>, label double")
    rows = rows.groupBy("x").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).orderBy("x").collect()
    x = np.array([r["x"] for r in rows], float).reshape(-1, len(PATTERNS))
    return weights_near_prior(x, np.array([r["toxic"] for r in rows], float), np.array([r["n"] for r in rows], float))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    Only the text enters a score; a pattern that matches again adds a tenth of
    its weight each time the count doubles.  NULL texts are empty and get the
    score of a text without matches; repeated rows are all returned; extra
    columns are ignored; an empty table gives an empty result.
    """
    sample = labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT, TRAINING_ROWS)
    insults = learned_insults(sample)
    intercept, weights = train_grammar(sample, insults)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals = []
            for text in batch["text"]:
                found = text_matches(text, insults)
                totals.append(intercept + sum(w * (1 + 0.1 * math.log2(n)) for w, n in zip(weights, found) if n))
            scores = 1 / (1 + np.exp(-np.array(totals, float)))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "held_out": batch["held_out"], "score": scores, "predicted": (scores >= 0.5).astype("int32")})

    rows = docs.select(F.col("doc_id").cast("long"), (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), text_of(docs).alias("text"))
    return rows.mapInPandas(score, "doc_id bigint, held_out boolean, score double, predicted int")


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_toxicity(documents_at(spark, data_dir), labels_at(spark, data_dir))
