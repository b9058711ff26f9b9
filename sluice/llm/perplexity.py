"""Language-model scores of documents: the marginal likelihood over a subword lattice.

The vocabulary is that of a public subword tokenizer. Its pieces have unigram probabilities,
and a text can be cut into pieces in many ways; its score is the probability of all of them
together, from a forward recursion in log space over each word's lattice. The vocabulary
file's own scores (merge ranks) give the first probabilities, and expectation-maximisation
over every word of the training documents re-estimates them.

Beside it stands a smoothed word-unigram score from exact counts of every training word.

**Scale.** A word's values are worked out once, in a table of all distinct words. Documents
look up frequent words in a broadcast part of it, whose size is bounded because such a word
makes up at least ``1 / FREQUENT`` of all tokens. The remaining words are few, occur seldom,
and meet the table in an ordinary join, without hot keys.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.text import documents, fold, slices, utf8
from sluice.session import stored

FREQUENT = 1_000_000
ROUNDS = 2
CACHED_WORDS = 400_000
FOLDS = 5
MARK = "▁"
VOCABULARY_FILE = "piece_bpe_32k.model"


def vocabulary(path: str) -> tuple[list[str], np.ndarray]:
    """The file's ordinary pieces that lower-cased words can hold, and first log probabilities
    by Zipf's law over the ranks that the file scores them with."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    ordinary = (i for i in range(sp.get_piece_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)))
    pieces = [(p, -sp.get_score(i)) for i in ordinary if (p := sp.id_to_piece(i)) == p.translate(LOWER) and MARK not in p[1:]]
    weight = 1 / (np.array([r for _, r in pieces]) + 100)
    return [p for p, _ in pieces], np.log(weight / weight.sum())


LOWER = {c: c + 32 for c in range(65, 91)}


@dataclass
class Lattice:
    """Natural-log probabilities of the pieces, then of one byte of a character without a
    piece, then of the text's end."""

    pieces: list[str]
    scores: np.ndarray

    def __post_init__(self):
        self.tree: dict = {}
        for i, p in enumerate(self.pieces):
            node = self.tree
            for c in p:
                node = node.setdefault(c, {})
            node[0] = (float(self.scores[i]), i)

    @property
    def end(self) -> float:
        return float(self.scores[-1])

    def edges(self, word: str) -> list[tuple[int, int, float, int]]:
        """(from, to, score, piece) of every piece in the word, by starting place."""
        text, byte, tree, out = MARK + word, len(self.pieces), self.tree, []
        for i, c in enumerate(text):
            node = tree.get(c)
            if node is None or 0 not in node:
                out.append((i, i + 1, len(c.encode()) * float(self.scores[byte]), byte))
            j = i
            while node is not None:
                j += 1
                if 0 in node:
                    out.append((i, j, *node[0]))
                node = node.get(text[j]) if j <= len(word) else None
        return out

    def log_probability(self, word: str) -> float:
        forward = [-math.inf] * (len(word) + 2)
        forward[0] = 0.0
        for i, j, score, _ in self.edges(word):
            a, b = forward[j], forward[i] + score
            forward[j] = b if a == -math.inf else add_logs(a, b)
        return forward[-1]

    def expected(self, word: str, times: float, counts: list[float]) -> None:
        """Add how often each piece is expected in ``times`` occurrences of the word."""
        edges = self.edges(word)
        n = len(word) + 1
        forward, backward = [-math.inf] * (n + 1), [-math.inf] * (n + 1)
        forward[0] = backward[n] = 0.0
        for i, j, score, _ in edges:
            a, b = forward[j], forward[i] + score
            forward[j] = b if a == -math.inf else add_logs(a, b)
        total = forward[n]
        for i, j, score, piece in reversed(edges):
            after, b = score + backward[j], backward[i]
            backward[i] = after if b == -math.inf else add_logs(b, after)
            counts[piece] += times * math.exp(forward[i] + after - total)


def add_logs(a: float, b: float) -> float:
    """log(exp(a) + exp(b)) of two finite logs."""
    return a + math.log1p(math.exp(b - a)) if a > b else b + math.log1p(math.exp(a - b))


def count_tokens(docs: DataFrame, training: Column) -> DataFrame:
    """(token, n_train, n_all) of every distinct token in all documents. Counts are combined
    in each task before the shuffle."""

    def run(batches):
        train, other = Counter(), Counter()

        def flush():
            tokens = list(train | other)
            if tokens:
                n = np.fromiter((train[t] for t in tokens), np.int64, len(tokens))
                rest = np.fromiter((other[t] for t in tokens), np.int64, len(tokens))
                yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.binary()).cast(pa.string()), pa.array(n), pa.array(n + rest)], ["token", "n_train", "n_all"])
            train.clear()
            other.clear()

        for b in (part for batch in batches for part in slices(batch, "text")):
            for t, learn in zip(b.column(0), b.column(1).to_pylist(), strict=True):
                (train if learn else other).update(t.as_py().lower().split())
            if len(train) + len(other) > CACHED_WORDS:
                yield from flush()
        yield from flush()

    rows = docs.select(utf8(F.col("text")).alias("text"), training.alias("training"))
    return rows.mapInArrow(run, "token string, n_train long, n_all long").groupBy("token").agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all"))


def fit(tokens: DataFrame, texts: int, path: str, rounds: int = ROUNDS) -> Lattice:
    """Piece probabilities from the counted training tokens and the number of training texts."""
    pieces, first = vocabulary(path)
    lattice = Lattice(pieces, np.concatenate([first, [-8.0, -6.0]]))
    seen = tokens.filter(F.col("n_train") > 0).select("token", "n_train")
    for _ in range(rounds):
        shared = tokens.sparkSession.sparkContext.broadcast((pieces, lattice.scores))

        def run(batches, shared=shared):
            model = Lattice(*shared.value)
            counts = [0.0] * len(model.scores)
            for b in batches:
                for word, n in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                    model.expected(word, n, counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["piece", "n"])

        counts = np.full(len(lattice.scores), 0.01)
        expected = seen.mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        counts[expected["piece"]] += expected["n"]
        counts[-1] += texts
        scores = np.log(counts / counts.sum())
        scores[-2] -= math.log(256)
        lattice = Lattice(pieces, scores)
    return lattice


class Lookup(dict):
    """Token to its place in growing columns: base score, lattice score, known, and the hash
    of tokens that are not frequent."""

    def __init__(self, frequent: tuple[np.ndarray, ...]):
        super().__init__()
        self.frequent, self.new = frequent, []
        self.columns = [np.empty(0), np.empty(0), np.empty(0, bool), np.empty(0, np.int64), np.empty(0, bool)]

    def __missing__(self, token: bytes) -> int:
        self[token] = at = len(self)
        self.new.append(token)
        return at

    def places(self, tokens: list[bytes]) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
            self.columns = [c[:0] for c in self.columns]
        at = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        if self.new:
            h = np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in self.new), np.uint64, len(self.new)).view(np.int64)
            hashes, base, score, known = self.frequent
            i = np.minimum(np.searchsorted(hashes, h), max(len(hashes) - 1, 0))
            found = hashes[i] == h if len(hashes) else np.zeros(len(h), bool)
            if not len(hashes):
                i, base, score, known = np.zeros(len(h), np.int64), np.zeros(1), np.zeros(1), np.zeros(1, bool)
            more = [np.where(found, base[i], 0), np.where(found, score[i], 0), found & known[i], h, ~found]
            self.columns = [np.concatenate(x) for x in zip(self.columns, more, strict=True)]
            self.new = []
        return at


def _look_up(docs: DataFrame, frequent: tuple[np.ndarray, ...]) -> DataFrame:
    """Per document the sums over its frequent words and the hashes of the others."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches):
        lookup = Lookup(shared.value)
        for b in (part for batch in batches for part in slices(batch, "text")):
            lists = [t.as_py().lower().split() for t in b.column(2)]
            sizes = np.array([len(x) for x in lists], np.int64)
            at = lookup.places([t for x in lists for t in x])
            base, score, known, hashes, rare = (c[at] for c in lookup.columns)
            owner = np.repeat(np.arange(len(lists)), sizes)

            def total(x, owner=owner, n=len(lists)):
                return np.bincount(owner, weights=x, minlength=n)

            ends = np.concatenate(([0], np.cumsum(np.bincount(owner[rare], minlength=len(lists))))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0), b.column(1), pa.array(sizes), pa.array(total(known).astype(np.int64)), pa.array(total(base)), pa.array(total(score)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare])),
                ],
                ["doc_id", "_key", "n", "known", "base", "score", "rare"],
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("_key"), utf8(F.col("text")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, _key long, n long, known long, base double, score double, rare array<long>")


def score_documents(docs: DataFrame, training: Column, path: str, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document; the
    scores are log10 probabilities. ``training`` marks the documents to learn from, ``path``
    is the vocabulary file.

    A-Z are lower-cased; tokens are the words between white space and one end per text. Null
    counts as empty: the end alone. Repeated rows each get their row. Without training
    documents nothing is known, and the pieces keep their first probabilities.
    """
    tokens = stored(count_tokens(docs, training))
    texts = docs.filter(training).count()
    n, v, n_all = tokens.agg(F.sum("n_train"), F.count_if(F.col("n_train") > 0), F.sum("n_all")).first()
    n, v, n_all = (n or 0) + texts, v + (texts > 0), n_all or 0
    lattice = fit(tokens, texts, path, rounds if texts else 0)
    space = math.log10(n + 0.5 * (v + 1))
    shared = docs.sparkSession.sparkContext.broadcast((lattice.pieces, lattice.scores))

    def run(batches):
        model = Lattice(*shared.value)
        for b in batches:
            scores = [model.log_probability(t) / math.log(10) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), b.column(3), pa.array(scores, pa.float64())], ["h", "n_train", "n_all", "score"])

    words = tokens.select(F.xxhash64("token").alias("h"), "token", "n_train", "n_all").mapInArrow(run, "h long, n_train long, n_all long, score double")
    known = F.col("n_train") > 0
    words = stored(words.select("h", (F.log10(F.col("n_train") + 0.5) - space).alias("base"), "score", known.alias("known"), "n_all"))
    often = F.col("n_all") * FREQUENT >= n_all
    top = words.filter(often).select("h", "base", "score", "known").toArrow().sort_by("h")
    frequent = tuple(top.column(c).to_numpy() for c in ("h", "base", "score", "known"))

    looked = _look_up(docs, frequent)
    opened = looked.select("doc_id", "_key", "n", "known", "base", "score", F.posexplode_outer("rare").alias("pos", "h"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    # only a document's first row carries its sums; one without rare words gets a key of its own
    opened = opened.select(
        "doc_id", "_key", first.cast("long").alias("rows"),
        *[F.when(first, F.col(c)).otherwise(0).alias(c) for c in ("n", "known", "base", "score")],
        F.coalesce("h", F.xxhash64("doc_id", "_key")).alias("h"), F.col("h").isNotNull().alias("has"),
    )
    rare = words.filter(~often).select("h", F.col("base").alias("b"), F.col("score").alias("s"), F.col("known").cast("long").alias("k"), F.lit(True).alias("has"))
    joined = opened.join(rare, ["h", "has"], "left")

    def both(own: str, other: str) -> Column:
        return F.sum(F.col(own) + F.coalesce(F.col(other), F.lit(0)))

    sums = joined.groupBy("doc_id", "_key").agg(
        F.sum("rows").alias("rows"), F.sum("n").alias("n"), both("known", "k").alias("known"), both("base", "b").alias("base"), both("score", "s").alias("score")
    )
    end_base = math.log10(texts + 0.5) - space
    rows = F.col("rows")
    return sums.select(
        "doc_id",
        (F.col("n") / rows + 1).cast("long").alias("n_tokens"),
        (F.col("known") / rows + int(texts > 0)).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") / rows + end_base).alias("base_score"),
        (F.col("score") / rows + lattice.end / math.log(10)).alias("score"),
        F.explode(F.sequence(F.lit(1).cast("long"), rows)).alias("_copy"),
    ).drop("_copy")


def document_scores(spark, root: str, path: str | None = None) -> DataFrame:
    """Every document's log10 probability, learned outside the held-out fold. ``path`` is the
    vocabulary file, by default the one in the folder that TOKENIZER_DIR names."""
    docs = documents(spark, root).select("doc_id", "text")
    held_out = fold(F.col("doc_id"), FOLDS) == 1
    scored = score_documents(docs, ~held_out, path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
