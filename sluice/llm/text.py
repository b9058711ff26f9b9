"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

from functools import wraps

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.sources.tables import read_table

#: ASCII white space, as a character class body for Java and Python patterns.
SPACES = r"\x20\x09-\x0D"

#: Byte table that lower-cases A-Z and turns every other ASCII character that is neither a
#: letter nor a digit into a space; bytes of non-ASCII characters stay. ``split()`` after it
#: gives the words ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` of the lower-cased text.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: CRC-32 of its ID as text, modulo ``folds``. A null ID counts as
    empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def utf8(text: Column) -> Column:
    """The text's bytes; null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")


def documents(spark, root: str) -> DataFrame:
    """The stored documents (doc_id, text, lang, source, n_chars)."""
    return read_table(spark, root, "documents")


def slices(batch, column: str, max_bytes: int = 4 << 20):
    """``batch`` in runs of rows whose ``column`` holds about ``max_bytes`` at most, so that
    what a task derives from the texts stays small; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = held = 0
    for i, n in enumerate(sizes.tolist()):
        if i > start and held + n > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(sizes):
        yield batch.slice(start)


def keeps_columns(*needed: str):
    """Decorator for an operator on documents that reads the ``needed`` columns: all others
    pass through it under names of their own, so no name of theirs can clash with its work.
    A column that the operator adds replaces an input column of that name."""

    def wrap(operator):
        @wraps(operator)
        def run(docs: DataFrame, *args, **settings) -> DataFrame:
            inner = {c: c if c in needed else f"_in{i}" for i, c in enumerate(docs.columns)}
            out = operator(docs.select(*[F.col(f"`{c}`").alias(n) for c, n in inner.items()]), *args, **settings)
            new = [c for c in out.columns if c not in inner.values()]
            taken = {c.lower() for c in new}
            return out.select(*[F.col(n).alias(c) for c, n in inner.items() if c.lower() not in taken], *new)

        return run

    return wrap
