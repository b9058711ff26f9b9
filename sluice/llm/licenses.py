"""Licence scans with a positional index of rare licence words.

Each licence template is a short passage. The corpus tells how rare each template word is
(its document frequency); a template's rarest words are its postings. In every file, each
place of such a word proposes where the template would start, and proposals are counted by
that relative position. Where enough postings agree, the template's mandatory key phrase is
verified word by word.

All of it is array functions on the file's own row: files are not shuffled, and the only
table that leaves Spark is the document frequency of the template words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.text import documents, keeps_columns

#: Words of letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``words`` is the passage; ``key`` (a part of it, the whole if empty) must stand in the
    file exactly; ``agree`` is the share of the postings that must meet at one position.
    A ``base`` template is a bare licence name."""

    label: str
    words: str
    key: str = ""
    agree: float = 1.0
    base: bool = False

    @property
    def tokens(self) -> list[str]:
        return self.words.split()

    @property
    def key_tokens(self) -> list[str]:
        return (self.key or self.words).split()

    @property
    def key_offset(self) -> int:
        t, k = self.tokens, self.key_tokens
        return next(i for i in range(len(t)) if t[i : i + len(k)] == k)


#: Licence names and characteristic sentences of common licence texts, as plain words.
TEMPLATES = (
    Template("mit", "mit license", base=True),
    Template("apache", "apache license", base=True),
    Template("gpl", "general public license", base=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person obtaining a copy", 0.6),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms with or without modification", 0.6),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "distribute this software for any purpose with or without fee", 0.6),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu", "redistribute it and or modify it under the terms of the gnu", 0.6),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl", "mozilla public license"),
    Template("epl", "eclipse public license"),
    Template("cc-by", "licensed under cc by"),
    Template("cc-by", "creative commons attribution"),
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa"),
    Template("unlicense", "free and unencumbered software released into the public domain"),
)

POSTINGS = 4


def file_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def document_frequency(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each of the given words stands."""
    seen = docs.select(F.explode(F.array_distinct(F.filter(file_words(F.col("text")), lambda w: w.isin(vocabulary)))).alias("w"))
    return {r["w"]: r["n"] for r in seen.groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect()}


def postings(template: Template, frequency: dict[str, int], n: int = POSTINGS) -> list[tuple[str, int]]:
    """The ``n`` rarest (word, position) of a template; a word that stands in it twice is
    listed at its first place."""
    places: dict[str, int] = {}
    for i, w in enumerate(template.tokens):
        places.setdefault(w, i)
    return sorted(places.items(), key=lambda p: (frequency.get(p[0], 0), p[1]))[:n]


def _starts(hits: Column, words: Column, template: Template, listed: list[tuple[str, int]]) -> Column:
    """Where the template starts in the file: positions that enough postings propose and the
    key phrase confirms."""
    def proposals(word: str, place: int) -> Column:
        return F.transform(F.filter(hits, lambda h: h["w"] == word), lambda h: h["i"] - place)

    proposed = F.flatten(F.array(*[proposals(w, p) for w, p in listed]))
    need = max(1, round(template.agree * len(listed)))
    at, key = template.key_offset, template.key_tokens
    phrase = F.array(*[F.lit(k) for k in key])

    def confirmed(s: Column) -> Column:
        return (s + at >= 0) & (F.slice(words, F.greatest(s + at + 1, F.lit(1)), len(key)) == phrase)

    candidates = F.array_distinct(proposed)
    if need > 1 and len(key) < len(template.tokens):
        candidates = F.filter(candidates, lambda s: F.size(F.filter(proposed, lambda p: p == s)) >= need)
    return F.filter(candidates, confirmed)


@keeps_columns("text")
def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """``docs`` with ``n_words``, ``base_starts`` (sorted word positions of bare licence names,
    from 0), ``base_labels`` and ``labels`` (sorted distinct arrays) and ``score``, the number
    of words in the longest confirmed template over that number plus two (0 without any).

    Null and empty texts have no words and no labels. Repeated rows each stay.
    """
    vocabulary = sorted({w for t in templates for w in t.tokens})
    frequency = document_frequency(docs, vocabulary)
    listed = [postings(t, frequency) for t in templates]
    rare = sorted({w for ps in listed for w, _ in ps})

    numbered = F.transform(F.col("_words"), lambda w, i: F.when(w.isin(rare), F.struct(i.alias("i"), w.alias("w"))))
    rows = docs.withColumn("_words", file_words(F.col("text")))
    rows = rows.withColumn("_hits", F.filter(numbered, lambda h: h.isNotNull()))
    names = [f"_t{i}" for i in range(len(templates))]
    found = rows.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        *[_starts(F.col("_hits"), F.col("_words"), t, ps).alias(n) for n, t, ps in zip(names, templates, listed, strict=True)],
    )

    def labels(chosen) -> Column:
        each = [F.when(F.size(n) > 0, F.lit(t.label)) for n, t in chosen]
        return F.array_sort(F.array_distinct(F.array_compact(F.array(*each))))

    pairs = list(zip(names, templates, strict=True))
    base = [(n, t) for n, t in pairs if t.base]
    longest = F.greatest(F.lit(0), *[F.when(F.size(n) > 0, len(t.tokens)).otherwise(0) for n, t in pairs])
    return found.select(
        *docs.columns,
        "n_words",
        F.array_sort(F.concat(*[F.col(n) for n, _ in base])).alias("base_starts"),
        labels(base).alias("base_labels"),
        labels(pairs).alias("labels"),
        (longest / (longest + 2)).alias("score"),
    )


def document_licenses(spark, root: str) -> DataFrame:
    """Per document: licence names found, where, and the labels of every licence text."""
    found = scan_licenses(documents(spark, root).select("doc_id", "text"))
    starts = F.col("base_starts")
    return found.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.get(starts, F.lit(0)).cast("long").alias("first_word"),
        F.get(starts, F.size(starts) - 1).cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("score").cast("double").alias("score"),
    )
