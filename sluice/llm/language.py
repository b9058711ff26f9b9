"""Language identification: known words first, then ever shorter letter groups.

A model holds, per language, the log frequency of known words and of the letter groups (up
to ``GRAMS`` letters, word ends marked) in them. A text's languages are scored word by word.
A known word counts with its frequencies; an unknown one with the mean over its longest
letter groups that any language knows, backing off from long groups to single letters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.text import documents, fold, keeps_columns, slices

UNKNOWN = "und"
TRAINING_DOCUMENTS = 20_000
MODEL_WORDS = 100_000
LEAST_WORDS = 1_000
GRAMS = 5
CACHED_WORDS = 300_000
FOLDS = 5

#: Words are runs of letters (and letter-like numbers, which the letter test below ignores).
WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    """``rows[words[w]]`` and ``rows[grams[n][g]]`` are log frequencies per language."""

    languages: list[str]
    words: dict[str, int]
    grams: list[dict[str, int]]
    rows: np.ndarray

    def word_row(self, word: str) -> np.ndarray:
        at = self.words.get(word)
        if at is not None:
            return self.rows[at]
        marked = f"_{word}_"
        for n in range(GRAMS, 0, -1):
            known = self.grams[n]
            found = [known[g] for i in range(len(marked) - n + 1) if (g := marked[i : i + n]) in known]
            if found:
                return self.rows[found].mean(axis=0)
        return np.zeros(len(self.languages))


class Scorer(dict):
    """Word to row number of a growing table; emptied when it holds too many words."""

    def __init__(self, model: Model):
        super().__init__()
        self.model, self.table = model, np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        at = len(self)
        if at == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[at] = self.model.word_row(word)
        self[word] = at
        return at

    def predict(self, text: str | None) -> tuple[str, float]:
        words = WORDS.findall(text.lower()) if text else []
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0
        if len(self) > CACHED_WORDS:
            self.clear()
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        scores = np.bincount(at, minlength=len(self)) @ self.table[: len(self)] if len(at) > len(self) else self.table[at].sum(axis=0)
        best = int(np.argmax(scores))
        return self.model.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def train(labelled: DataFrame, sample: int = TRAINING_DOCUMENTS, max_words: int = MODEL_WORDS) -> Model:
    """A model of the languages in ``labelled`` (doc_id, text, lang), from about ``sample`` of
    its documents, chosen by a hash of their IDs. Each language has an equal part of the sample,
    or all its documents if they are fewer. The ``max_words`` most frequent (language, word) pairs
    are kept, and each language's ``LEAST_WORDS`` first ones in any case, so that rare languages
    are learned as well. The model holds a number per word and language, so languages must be few. Rows without text or language are left out."""
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    part = max(sample // max(len(sizes), 1), 1)
    large = [x for lang, n in sizes.items() if n > part for x in (F.lit(lang), F.lit(int(1_000_000 * part / n)))]
    if large:
        limit = F.coalesce(F.try_element_at(F.create_map(*large), F.col("lang")), F.lit(1_000_000))
        rows = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit)
    words = rows.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("gram"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = words.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n")).withColumn("place", place)
    order = [F.col("place") > LEAST_WORDS, F.desc("n"), "lang", "gram"]
    counts = ranked.orderBy(*order).limit(max(max_words, LEAST_WORDS * len(sizes))).drop("place").toPandas()
    languages = sorted(counts["lang"].unique())
    tables = [{} for _ in range(GRAMS + 1)]
    code = {lang: i for i, lang in enumerate(languages)}
    for lang, word, c in counts.itertuples(index=False):
        tables[0].setdefault(word, np.zeros(len(languages)))[code[lang]] += c
        marked = f"_{word}_"
        for size in range(1, GRAMS + 1):
            for i in range(len(marked) - size + 1):
                tables[size].setdefault(marked[i : i + size], np.zeros(len(languages)))[code[lang]] += c
    out, numbered = [], []
    for table in tables:
        at = sum(map(len, numbered))
        numbered.append({g: at + i for i, g in enumerate(table)})
        if table:
            seen = np.array(list(table.values()))
            out.append(np.log((seen + 0.5) / (seen.sum(axis=0) + 0.5 * len(table))))
    return Model(languages, numbered[0], numbered, np.concatenate(out) if out else np.zeros((0, 0)))


@keeps_columns("text")
def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the model's probability of that language.
    Texts that are null or have no letter are ``und`` with score 0, as is everything when the
    model knows no language. Equal scores go to the first language by name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def run(batches):
        scorer = Scorer(shared.value)
        at = names.index("text")
        for b in (part for batch in batches for part in slices(batch, "text")):
            found = [scorer.predict(t.as_py()) for t in b.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*names, "lang_pred", "score"],
            )

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(run, schema)


def document_languages(spark, root: str) -> DataFrame:
    """Every document's language, learned from the labelled documents outside the held-out fold."""
    docs = documents(spark, root)
    held_out = fold(F.col("doc_id"), FOLDS) == 0
    model = train(docs.filter(~held_out).select("doc_id", "text", "lang"))
    return predict(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
