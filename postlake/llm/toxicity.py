"""Toxicity scores from a weighted finite-state grammar over clauses."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import saved
from postlake.llm.samples import thinned
from postlake.session import ship_package

# Words that the grammar knows by role, in English, German, French and Spanish.
TARGETS = "you your youre yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre usted ustedes ti tus tú".split()
NEGATIONS = "not no never nobody isnt arent dont nicht kein keine nie niemals pas jamais aucun nunca jamás tampoco ningún".split()
REPORTS = "said says say wrote writes called quoted claimed sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó".split()
THREATS = "kill hurt destroy beat shoot stab töten umbringen verletzen schlagen tuer frapper blesser matar golpear herir".split()
ROLES = {word: role for role, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("threat", THREATS)) for word in words}

CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5, 6)

# One transducer for each kind of context: (state, word's role) -> next state.  Other roles keep the state.
CONTEXTS = {
    "target": {(0, "target"): 1},
    "negation": {(0, "negation"): 1, (1, "negation"): 0, (1, "insult"): 0, (1, "threat"): 0},
    "report": {(0, "report"): 1},
}
KINDS = ("insult", "aimed insult", "insult denied or reported", "threat", "threat denied or reported")


def composed(machines: Iterable[dict]) -> dict:
    """The product of transducers that read the same words: (states, role) -> (next states, kind of match)."""
    machines, table = list(machines), {}
    for states in product((0, 1), repeat=len(machines)):
        for role in ("target", "negation", "report", "threat", "insult"):
            after = tuple(m.get((s, role), s) for m, s in zip(machines, states))
            aimed, denied, reported = states
            kind = None
            if role == "insult":
                kind = 2 if denied or reported else 1 if aimed else 0
            elif role == "threat":
                kind = 4 if denied or reported else 3
            table[states, role] = after, kind
    return table


GRAMMAR = composed(CONTEXTS.values())


def stems(word: str) -> Iterator[str]:
    """Beginnings of a word by which its inflected forms are known, and the whole word with an end mark."""
    for n in STEM_LENGTHS:
        if len(word) > n:
            yield word[:n]
    yield word + "$"


class Grammar:
    """The composed transducer with a weighted lexicon of insult stems."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        parts = [re.escape(s[:-1]) + r"\b" if s.endswith("$") else re.escape(s) for s in sorted(lexicon)]
        self.trigger = re.compile(r"\b(?:" + "|".join(parts + [rf"{word}\b" for word in THREATS]) + ")")

    def features(self, text: str | None) -> list[float]:
        """Summed weights of the matches of each kind, damped by a logarithm, over all clauses of a text."""
        sums, low, end = [0.0] * len(KINDS), (text or "").lower(), 0
        for hit in self.trigger.finditer(low):
            if hit.start() < end:
                continue
            stop = CLAUSE_END.search(low, hit.start())
            start, end = max(low.rfind(mark, end, hit.start()) for mark in ".!?;:\n") + 1 or end, stop.start() if stop else len(low)
            states = 0, 0, 0
            for word in WORD.findall(low, start, end):
                weight = max((self.lexicon[s] for s in stems(word) if s in self.lexicon), default=0.0)
                role = "insult" if weight else ROLES.get(word)
                if role:
                    states, kind = GRAMMAR[states, role]
                    if kind is not None:
                        sums[kind] += weight or 1.0
        return [math.log1p(x) for x in sums]


def learn_lexicon(sample: DataFrame, least_share: float = 0.015, least_odds: float = 3.0, least_evidence: float = 15.0) -> dict[str, float]:
    """Stems that mark toxic documents, weighted by their log-odds.

    A stem counts once for each different text.  It must occur in ``least_share`` of the
    toxic texts, which bounds the lexicon, and be far likelier there than elsewhere, in
    enough texts (``least_evidence``: their number times the log-odds) to rule out chance;
    a longer stem is left out where a shorter one says the same.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for read in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(read.column(0).to_pylist(), read.column(1).to_pylist()):
                (toxic if label else clean).update({s for word in set(WORD.findall(text.lower())) for s in stems(word)})
            names = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[s] for s in names]), pa.array([clean[s] for s in names])], ["stem", "toxic", "clean"])

    texts = sample.where("text is not null").groupBy("text").agg(F.max("toxic").alias("toxic"))
    n_toxic, n_all = texts.agg(F.sum("toxic"), F.count("*")).first()
    if not n_toxic or n_toxic == n_all:
        return {}
    counts = texts.mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_all - n_toxic + 1))
    found = counts.where(F.col("toxic") >= max(2, least_share * n_toxic)).withColumn("odds", odds).where((F.col("odds") >= least_odds) & (F.col("odds") * F.col("toxic") >= least_evidence))
    lexicon: dict[str, float] = {}
    for row in sorted(found.collect(), key=lambda r: (len(r.stem), r.stem)):
        if not any(row.stem[:n] in lexicon for n in STEM_LENGTHS if n < len(row.stem)):
            lexicon[row.stem] = row.odds
    return lexicon


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 50) -> np.ndarray:
    """Weights and a constant, last, of a logistic regression (Newton's method)."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> DataFrame:
    """Per document: doc_id and score, from 0 to 1, higher for toxic text.

    ``labels`` (doc_id, toxic 0 or 1) are the rows to learn from; about ``sample`` of them
    at most give the insult stems and the weight of each kind of match.  All documents
    are scored by their whole text.  Null and empty texts hold no match; without toxic
    labels every score is 0; repeated rows are scored alike.
    """
    ship_package(docs.sparkSession)
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    labels = labels.where("toxic is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = thinned(labels, sample)
    known = saved(docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-sample")
    lexicon = learn_lexicon(known)
    if not lexicon:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(lexicon)
        for read in batches:
            rows = [grammar.features(text.as_py()) for text in read.column(1)]
            yield pa.RecordBatch.from_arrays([read.column(0), pa.array(rows, pa.list_(pa.float64()))], ["id", "x"])

    rows = known.selectExpr("cast(toxic as long) id", "text").mapInArrow(measure, "id long, x array<double>").collect()
    weights = fit_logistic(np.array([row.x for row in rows]), np.array([row.id for row in rows], float))
    logit = sum((F.col("x")[i] * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    return docs.mapInArrow(measure, "id long, x array<double>").select(F.col("id").alias("doc_id"), (1 / (1 + F.exp(-logit))).alias("score"))
