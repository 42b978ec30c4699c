"""Personal data in texts: fixed patterns, and what weak supervision finds.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns
with checks.  For credentials, names, postal addresses and national ids no
labels exist, so regex, gazetteer and context labelers vote on candidate
spans.  Expectation-maximisation over the counts of all vote patterns estimates
how reliable each labeler is, and its posteriors train the span classifier that
decides, which also looks at the span itself and the words around it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.common import documents_at, text_of
from feedscope.llm.pii_candidates import address_votes, id_votes, name_votes

KINDS = ["email", "ip", "card", "phone", "secret", "name", "address", "id"]
#: A run of characters is taken whole, so a long text is read once.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+")
#: Openings of widely used access keys.
KEY_OPENINGS = ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_", "pk_", "xox", "eyJ", "AIza")
KEY_WORDS = re.compile(r"(?:key|token|secret|passw(?:or)?d|credential|auth)\W{0,6}$", re.I)
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
#: Any value given to a key word, however short.
KEYED = re.compile(r"(?<![A-Za-z])(?:api[_-]?key|key|token|secret|passw(?:or)?d|passwort|credentials?)[\"']?\s{0,3}([=:])\s{0,3}([\"']?)([^\s\"'<>,;]{4,})", re.I)


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the fixed patterns, by kind and then start."""
    found = [(0, *m.span()) for m in EMAIL.finditer(text) if m[1]] if "@" in text else []
    if re.search("[0-9]", text):
        found += [(1, *m.span()) for m in IP.finditer(text) if m[2] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() < 40 else ""
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def secret_votes(text: str) -> list[tuple[int, int, int]]:
    """(votes, start, end) of credential candidates; bit i is the vote of labeler i.

    The labelers: letters and digits mixed throughout (regex), a known key
    opening (gazetteer), a word such as "token" before it, and an assignment
    before it (both context).
    """
    found = []
    for m in CANDIDATE.finditer(text):
        value, before = m[0], text[max(0, m.start() - 24) : m.start()]
        mixed = len(re.findall(r"[A-Za-z][0-9]|[0-9][A-Za-z]", value)) >= 4
        votes = (mixed, value.startswith(KEY_OPENINGS), bool(KEY_WORDS.search(before)), bool(ASSIGNED.search(before)))
        found.append((sum(v << i for i, v in enumerate(votes)), *m.span()))
    taken = {start for _, start, _ in found}
    lower = text.lower()
    for m in KEYED.finditer(text) if any(w in lower for w in ("key", "token", "secret", "passw", "credential")) else ():
        value = m[3].rstrip(".!?)")
        if m.start(3) not in taken and len(value) >= 4:
            mixed = re.search("[0-9]", value) is not None and re.search("[A-Za-z]", value) is not None
            # After a colon, a plain word may be prose.
            assigned = m[1] == "=" or m[2] != "" or mixed
            found.append((mixed | value.startswith(KEY_OPENINGS) << 1 | 4 | assigned << 3, m.start(3), m.start(3) + len(value)))
    return sorted(found, key=lambda f: f[1])


LABELERS = 4
#: Labelers of names, addresses and ids.
OTHER_LABELERS = 3
#: Each feature of a span is hashed into this many buckets of its own.
BUCKETS, FEATURES = 256, 6
#: A feature seen this often has half its weight; rarer ones say less.
RARE = 10
BEFORE, AFTER = re.compile(r"(\w*)(\W*)$"), re.compile(r"\W*(\w*)")
RUNS = ((re.compile(r"[^\W\d_]*[^\W\d_A-Z][^\W\d_]*"), "a"), (re.compile("[A-Z]+"), "A"), (re.compile("[0-9]+"), "9"))


def candidate_votes(text: str) -> list[tuple[int, int, int]]:
    """(votes, start, end) of all candidates, by kind; the votes' bits from LABELERS on tell the kind, 0 for credentials."""
    others = [name_votes(text), address_votes(text), id_votes(text)]
    return secret_votes(text) + [(k << LABELERS | v, a, b) for k, found in enumerate(others, 1) for v, a, b in found]


def span_features(text: str, start: int, end: int) -> list[int]:
    """Buckets of what the classifier sees: the span's length, shape and first word, and the words and marks around it."""
    span, before = text[start:end], BEFORE.search(text[max(0, start - 24) : start])
    shape = span[:40]
    for run, sign in RUNS:
        shape = run.sub(sign, shape)
    opening = re.match(r"\w{0,12}", span)[0]
    seen = (str(len(span).bit_length()), shape, opening.lower(), before[1].lower(), before[2], AFTER.match(text[end : end + 24])[1].lower())
    return [i * BUCKETS + zlib.crc32(f.encode()) % BUCKETS for i, f in enumerate(seen)]


class SpanClassifier:
    """Decides on a candidate by its votes and by the features of the span and its surroundings.

    ``votes`` says how often each vote pattern occurs over the whole corpus,
    ``features`` how often each (pattern, feature) does.  The labelers'
    estimated reliabilities give every pattern a probability; with these as
    labels, the classifier learns which features real spans of a kind have.
    """

    def __init__(self, votes: dict[int, int], features: dict[tuple[int, int], int]):
        self.votes: dict[int, float] = {}
        self.features: dict[int, np.ndarray] = {}
        for kind in {p >> LABELERS for p in votes}:
            own = {p: n for p, n in votes.items() if p >> LABELERS == kind}
            real = posteriors(own, OTHER_LABELERS if kind else LABELERS)
            self.votes |= {p: float(np.log(q / (1 - q))) for p, q in real.items()}
            seen = np.zeros((2, FEATURES, BUCKETS))
            for (pattern, feature), n in features.items():
                if pattern in own:
                    seen[:, feature // BUCKETS, feature % BUCKETS] += n * (1 - real[pattern]), n * real[pattern]
            overall = (seen.sum(0) + 1) / (seen.sum((0, 2))[:, None] + BUCKETS)
            share = (seen + overall) / (seen.sum(2, keepdims=True) + 1)
            often = seen.sum(0) / (seen.sum(0) + RARE)
            self.features[kind] = (often * np.log(share[1] / share[0])).ravel()

    def accepts(self, votes: int, text: str, start: int, end: int) -> bool:
        """Whether the candidate is more likely real than not; one without any vote never is."""
        if votes not in self.votes or not votes & (1 << LABELERS) - 1:
            return False
        return self.votes[votes] + self.features[votes >> LABELERS][span_features(text, start, end)].sum() > 0


def posteriors(counts: dict[int, int], labelers: int, rounds: int = 200) -> dict[int, float]:
    """Probability that a candidate with each vote pattern is real, by expectation-maximisation over one kind's counts."""
    patterns = np.array(sorted(counts))
    votes = (patterns[:, None] >> np.arange(labelers) & 1).astype(float)
    n = np.array([counts[p] for p in sorted(counts)], float)
    share, hit, false, prior = 0.5, np.full(labelers, 0.8), np.full(labelers, 0.1), 10 + n.sum() / 10
    for _ in range(rounds):
        yes = share * np.prod(np.where(votes == 1, hit, 1 - hit), axis=1)
        no = (1 - share) * np.prod(np.where(votes == 1, false, 1 - false), axis=1)
        posterior = yes / (yes + no)
        # Prior counts keep labelers better than chance; they grow with the corpus, so its size alone changes no decision.
        share = ((n * posterior).sum() + 1) / (n.sum() + 2)
        hit = ((n * posterior) @ votes + 0.8 * prior) / ((n * posterior).sum() + prior)
        false = ((n * (1 - posterior)) @ votes + 0.1 * prior) / ((n * (1 - posterior)).sum() + prior)
    return dict(zip(patterns.tolist(), np.clip(posterior, 1e-9, 1 - 1e-9).tolist()))


def trained_classifier(docs: DataFrame) -> SpanClassifier:
    """Train the span classifier on the candidates of all texts.

    Only counts reach the driver: one for each vote pattern of a kind (40 in
    all) and bucket of a feature.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[tuple[int, int]] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for votes, start, end in candidate_votes(text):
                    seen[votes, -1] += 1
                    seen.update((votes, f) for f in span_features(text, start, end))
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["votes", "feature", "n"], dtype="int64")

    rows = docs.select(text_of(docs).alias("text")).mapInPandas(count, "votes bigint, feature bigint, n bigint")
    counts = {(r["votes"], r["feature"]): r["n"] for r in rows.groupBy("votes", "feature").agg(F.sum("n").alias("n")).collect()}
    return SpanClassifier({v: n for (v, f), n in counts.items() if f < 0}, {k: n for k, n in counts.items() if k[1] >= 0})


def all_spans(text: str, classifier: SpanClassifier) -> list[tuple[int, int, int]]:
    """The fixed patterns' spans and the accepted candidates, by kind and then start."""
    found = [(4 + (v >> LABELERS), a, b) for v, a, b in candidate_votes(text) if classifier.accepts(v, text, a, b)]
    return base_spans(text) + found


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts by kind, a digest of the fixed patterns' spans, and all spans.

    Positions count code points, ends exclusive.  NULL texts are empty and
    hold nothing; repeated rows are all returned; extra columns are ignored;
    an empty table gives an empty result.
    """
    classifier = trained_classifier(docs)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = all_spans(text, classifier)
                kinds = [s[0] for s in spans]
                base = written([s for s in spans if s[0] < 4])
                rows.append((*map(kinds.count, range(4)), hashlib.sha256(base.encode()).hexdigest(), written(spans)))
            out = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    schema = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text")).mapInPandas(find, schema)


def masked(text: str, classifier: SpanClassifier) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in angle brackets."""
    parts, end = [], 0
    for kind, start, stop in sorted(all_spans(text, classifier), key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` counted anew.

    NULL texts stay NULL; repeated rows all stay; an empty table stays empty.
    """
    classifier = trained_classifier(docs)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: masked(t, classifier), na_action="ignore")

    out = docs.withColumn("text", mask("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out


def run_find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(documents_at(spark, data_dir))
