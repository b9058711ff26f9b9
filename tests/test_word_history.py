"""A count for every token as a stream, against a plain count over made-up lines."""

import random
from collections import Counter

import pytest

from sluice.plans import words
from sluice.streaming import words as stream
from tests import landing, tables


@pytest.mark.parametrize("cuts", [[], [1, 2, 17, 40]])
def test_every_token_is_counted_once(spark, tmp_path, cuts):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["the", "the", "the", "a", "b", "", "é"]) for _ in range(rng.randrange(9))) for _ in range(60)]
    seen, want = Counter(), set()
    for i, text in enumerate(texts):
        for pos, word in enumerate(text.split(" ")):
            if word:
                seen[word] += 1
                want.add((i, pos, word, seen[word]))
    land, base = str(tmp_path / "in"), str(tmp_path / "job")
    rows = [(i, "f", text) for i, text in enumerate(texts)]
    edges = [0, *cuts, len(rows)]
    chunks = [rows[a:b] for a, b in zip(edges, edges[1:])]
    landing.write_chunks(land, chunks[:3], landing.LINE_ARROW)
    stream.start_word_history(spark, land, base).awaitTermination()
    if chunks[3:]:
        stream.compact_history_counts(spark, base)
        landing.write_chunks(land, chunks[3:], landing.LINE_ARROW, start=3)
        stream.start_word_history(spark, land, base).awaitTermination()

    def emitted():
        return sorted(map(tuple, stream.word_history(spark, base).select("line_id", "pos", "word", "count").collect()))

    assert emitted() == sorted(want)
    stream.count_every_token(spark.createDataFrame(chunks[-1], "line_id bigint, file_name string, line string"), len(chunks) - 1, base)
    assert emitted() == sorted(want)
    assert {r.word: r["count"] for r in stream.current_counts(spark, f"{base}/counts").collect()} == seen
    tables.lines(spark, str(tmp_path), "text_lines", texts)
    assert sorted(map(tuple, words.word_count_history(spark, str(tmp_path)).collect())) == sorted(want)
