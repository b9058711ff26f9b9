"""Toxicity scores of texts restored from disguised spelling.

**Restoring.** Disguised words are read as a noisy channel: what was written came from plain
letters by look-alike characters (``1d10t``), separators (``i.d.i.o.t``, ``i d i o t``) and
repetition (``stuuupid``). The possible readings of a token form a lattice of letters, and a
Viterbi search picks the likeliest one under a character trigram model of the whole corpus.
A token of plain letters has one reading only and is kept.

**Scoring.** Word beginnings that are far more frequent in documents labelled toxic carry
weights (so an inflected form counts like its stem). A document's evidence is the weight of
its distinct restored words, of all their occurrences and of the strongest one, set against
the length of the text, since a long text holds some such words by chance. A logistic curve
fitted to the labels turns it into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.text import documents, fold, keeps_columns, slices, utf8
from sluice.session import stored
from sluice.sources.tables import read_table

#: Letters that a written character can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
LOOKALIKE_COST = -1.0
DROPPED_SEPARATOR_COST = -1.0
DROPPED_DIGIT_COST = -8.0
DROPPED_REPEAT_COST = -1.5
#: How many readings of a token's beginning are followed at once. Tokens of up to about 60
#: characters never have so many; the work for longer ones grows with their length only.
BEAM = 64

#: Three or more single characters with single spaces between them.
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
FRONT = re.compile(r"^[^\w@$!|+(€£]+")
LETTER_RUN = re.compile(r"([^\W\d_])\1\1")

TRAINING_LABELS = 20_000
SHORTEST_CUE, LONGEST_CUE = 3, 9
CACHED_TOKENS = 300_000
FOLDS = 3
REJECT_FROM = 0.7

#: Byte classes of the character model: 0 for everything between words, 1-26 for a-z, 27 for
#: letters outside ASCII.
CLASSES = bytes(b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if b >= 128 else 0 for b in range(256))


def letter_class(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else 27


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a character class after two others, from all texts."""

    def run(batches):
        seen = np.zeros(28**3, np.int64)
        for b in (part for batch in batches for part in slices(batch, "text")):
            for t in b.column(0):
                c = np.frombuffer(b"\0\0" + t.as_py().translate(CLASSES) + b"\0", np.uint8).astype(np.int32)
                seen += np.bincount((c[:-2] * 28 + c[1:-1]) * 28 + c[2:], minlength=28**3)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(28**3)), pa.array(seen)], ["gram", "n"])

    counted = docs.select(utf8(F.col("text")).alias("text")).mapInArrow(run, "gram long, n long")
    seen = np.zeros(28**3)
    for r in counted.groupBy("gram").agg(F.sum("n").alias("n")).collect():
        seen[r["gram"]] = r["n"]
    seen = seen.reshape(28, 28, 28) + 0.1
    return np.log(seen / seen.sum(axis=2, keepdims=True))


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest plain reading of one lower-case token."""
    token = FRONT.sub("", token)
    end = len(token)
    while end and not token[end - 1].isalnum():
        end -= 1
    token = token[:end]
    if not (LETTER_RUN.search(token) or not token.isalpha()) or not any(c.isalpha() for c in token):
        return token
    # state: last two character classes and the last letter; value: log probability, and the
    # letters as a chain of (letters before, letter)
    states = {(0, 0, ""): (0.0, None)}
    for c in token:
        after: dict[tuple, tuple] = {}

        def offer(state, value):
            if state not in after or value[0] > after[state][0]:
                after[state] = value

        for (a, b, last), (p, out) in states.items():
            if c.isalpha():
                readings, cost = c, 0.0
                if c == last:
                    offer((a, b, last), (p + DROPPED_REPEAT_COST, out))
            else:
                readings, cost = LOOKALIKES.get(c, ""), LOOKALIKE_COST
                offer((a, b, last), (p + (DROPPED_DIGIT_COST if c.isdigit() else DROPPED_SEPARATOR_COST), out))
                if b:
                    offer((b, 0, ""), (p + model[a, b, 0], (out, " ")))
            for x in readings:
                k = letter_class(x)
                offer((b, k, x), (p + cost + model[a, b, k], (out, x)))
        states = after if len(after) <= BEAM else dict(nlargest(BEAM, after.items(), key=lambda s: s[1][0]))
    _, chain = max(((p + model[a, b, 0], out) for (a, b, _), (p, out) in states.items()), key=lambda s: s[0])
    letters = []
    while chain:
        chain, letter = chain
        letters.append(letter)
    return "".join(reversed(letters)).strip()


def tokens_of(text: str) -> list[str]:
    """Lower-case tokens between white space, and each run of spaced-out letters as one more
    token, in which dots stand for the spaces: some may be the ends of words."""
    text = text.lower()
    return (text + " " + " ".join(m.replace(" ", ".") for m in SPACED.findall(text))).split()


class Readings(dict):
    """Token to the restored words in it; emptied when it holds too many tokens."""

    def __init__(self, model: np.ndarray):
        super().__init__()
        self.model = model

    def __missing__(self, token: str) -> list[str]:
        if len(self) > CACHED_TOKENS:
            self.clear()
        words = re.split(r"[\W_]+", restore(token, self.model))
        self[token] = words
        return words


def cues_of(word: str) -> list[str]:
    """The word's beginnings, and the whole word marked as such."""
    return [word[:n] for n in range(SHORTEST_CUE, min(LONGEST_CUE, len(word)) + 1)] + [word + "_"]


@dataclass
class Model:
    characters: np.ndarray
    cues: dict[str, float] = field(default_factory=dict)
    #: slopes of :meth:`Evidence.of`, then the offset
    curve: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0, -30.0)


class Evidence(dict):
    """Token to its (restored word, weight) pairs with a weight; mostly empty."""

    def __init__(self, model: Model):
        super().__init__()
        self.cues, self.readings = model.cues, Readings(model.characters)

    def __missing__(self, token: str) -> tuple:
        if len(self) > CACHED_TOKENS:
            self.clear()
        get = self.cues.get
        weighed = ((w, max((get(c, 0.0) for c in cues_of(w)), default=0.0)) for w in self.readings[token] if len(w) >= SHORTEST_CUE)
        self[token] = found = tuple(p for p in weighed if p[1] > 0)
        self.readings.clear()
        return found

    def of(self, text: str) -> list[float]:
        """Logs of the weight of distinct words and of all occurrences, the highest weight, and
        the log of the number of tokens; all 0 without evidence."""
        tokens = tokens_of(text)
        words, total = {}, 0.0
        for token, n in Counter(tokens).items():
            found = self[token]
            if found:
                words.update(found)
                total += n * sum(weight for _, weight in found)
        if not words:
            return [0.0] * 4
        return [math.log1p(sum(words.values())), math.log1p(total), max(words.values()), math.log(len(tokens))]


def _count_cues(sample: DataFrame, characters: np.ndarray, wanted: set | None) -> DataFrame:
    """In how many sampled documents each cue stands; only ``wanted`` cues if given."""
    shared = sample.sparkSession.sparkContext.broadcast((characters, wanted))

    def run(batches):
        model, only = shared.value
        readings = Readings(model)
        for b in (part for batch in batches for part in slices(batch, "text")):
            seen = Counter()
            for t in b.column("text"):
                words = {w for token in set(tokens_of(t.as_py())) for w in readings[token] if len(w) >= SHORTEST_CUE}
                cues = {c for w in words for c in cues_of(w)}
                seen.update(cues if only is None else cues & only)
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["cue", "n"])

    return sample.select("text").mapInArrow(run, "cue string, n long").groupBy("cue").agg(F.sum("n").alias("n"))


def fit_curve(x: np.ndarray, y: np.ndarray, rounds: int = 80) -> tuple[float, ...]:
    """Slopes and offset of a logistic curve over the columns of ``x``, by Newton's method with
    a weak prior."""
    m = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(m.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(m @ w, -30, 30)))
        step = np.linalg.solve(m.T @ (m * (p * (1 - p))[:, None]) + np.eye(len(w)) * 0.1, m.T @ (y - p) - 0.1 * w)
        w += np.clip(step, -4, 4)
    return tuple(w.tolist())


def train(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_LABELS) -> Model:
    """A model from ``labels`` (doc_id, toxic 0/1). The character model counts all ``docs``;
    the classifier is fitted on about ``sample`` labelled documents, chosen by a hash of their
    IDs, and all words that tell its classes apart count. Null labels are left out; a document labelled twice counts as toxic if any label is.
    """
    model = Model(character_model(docs))
    marks = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n = marks.count()
    if n > sample:
        marks = marks.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * sample / n))
    rows = stored(docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("text", "toxic"))
    toxic, clean = rows.filter(F.col("toxic") == 1), rows.filter(F.col("toxic") == 0)
    n_toxic, n_clean = toxic.count(), clean.count()
    if not n_toxic or not n_clean:
        return model
    least = max(3, n_toxic // 400)
    share = math.log(n_toxic / (n_toxic + n_clean))
    often = _count_cues(toxic, model.characters, None).filter(F.col("n") >= least)
    in_toxic = {r["cue"]: r["n"] for r in often.collect()}
    in_clean = {r["cue"]: r["n"] for r in _count_cues(clean, model.characters, set(in_toxic)).collect()}
    weights = {
        c: math.log((k + 0.5) / (n_toxic + 1)) - math.log((in_clean.get(c, 0) + 0.5) / (n_clean + 1)) for c, k in in_toxic.items()
    }

    def by_chance(c: str) -> float:
        """Log chance that so many of the cue's documents are toxic."""
        k, other = in_toxic[c], in_clean.get(c, 0)
        return math.lgamma(k + other + 1) - math.lgamma(k + 1) - math.lgamma(other + 1) + k * share

    # ten times as frequent in toxic documents, and not expected by chance among so many cues
    strong = [c for c, w in weights.items() if w > math.log(10) and by_chance(c) < -math.log(len(weights)) - 1]
    model.cues = {c: weights[c] for c in strong}
    judged = _apply(rows.select("toxic", "text"), model, "evidence").select("toxic", "evidence").toPandas()
    model.curve = fit_curve(np.stack(judged["evidence"]), judged["toxic"].to_numpy(float))
    return model


def _apply(docs: DataFrame, model: Model, name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at, names = docs.columns.index("text"), docs.columns

    def run(batches):
        evidence = Evidence(shared.value)
        for b in (part for batch in batches for part in slices(batch, "text")):
            found = [evidence.of(t.as_py() or "") for t in b.column(at)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found, pa.list_(pa.float64()))], [*names, name])

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(None).cast("array<double>")).schema)


@keeps_columns("text")
def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity`` between 0 and 1. Null and empty texts get the score of a text
    without evidence; a model without toxic or without clean labels scores all near 0."""
    *slopes, offset = model.curve
    scored = _apply(docs, model, "toxicity")
    height = sum((F.col("toxicity")[i] * slope for i, slope in enumerate(slopes)), F.lit(offset))
    return scored.withColumn("toxicity", 1 / (1 + F.exp(-height)))


@keeps_columns("text")
def drop_toxic(docs: DataFrame, model: Model, reject_from: float = REJECT_FROM) -> DataFrame:
    """``docs`` without those scored ``reject_from`` or more."""
    return score(docs, model).filter(F.col("toxicity") < reject_from).select(*docs.columns)


def labelled_model(spark, root: str, docs: DataFrame) -> Model:
    """A model from the stored labels outside the held-out fold."""
    labels = read_table(spark, root, "labels").filter(fold(F.col("doc_id"), FOLDS) != 1)
    return train(docs, labels.select("doc_id", "toxic"))


def document_toxicity(spark, root: str) -> DataFrame:
    """Every document's toxicity and whether it would be rejected."""
    docs = documents(spark, root).select("doc_id", "text")
    scored = score(docs, labelled_model(spark, root, docs))
    rejected = (F.col("toxicity") >= REJECT_FROM).cast("int")
    return scored.select("doc_id", (fold(F.col("doc_id"), FOLDS) == 1).alias("held_out"), F.col("toxicity").alias("score"), rejected.alias("predicted"))
