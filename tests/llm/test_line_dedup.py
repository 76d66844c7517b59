import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from libris.llm import line_dedup
from tests.llm.brute_force import ascii_lower, spaced_words

SCHEMA = "doc_id long, text string"


def expected_lines(texts):
    """Every line compared with every other."""
    lines = [(d, n, frozenset(spaced_words(ascii_lower(line))))
             for d, text in sorted(texts.items()) for n, line in enumerate((text or "").split("\n"))]
    lines, out = [line for line in lines if line[2]], {}
    for i, (doc, no, words) in enumerate(lines):
        first = next((d, n) for d, n, w in lines if w == words)
        similar = {w for _, _, w in lines if w != words and 100 * len(w & words) >= line_dedup.PERCENT * len(w | words)}
        kept = first == (doc, no) and not any(w in similar for _, _, w in lines[:i])
        out[doc, no] = (*first, len(similar), kept)
    return out


def found_lines(spark, texts):
    rows = line_dedup.similar_lines(spark.createDataFrame(list(texts.items()), SCHEMA)).collect()
    return {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no, r.n_links, r.kept) for r in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_links_match_a_comparison_of_all_lines(spark, seed):
    rng = random.Random(seed)
    bases = [[f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.choice([1, 3, 8, 20, 45]))] for _ in range(25)]
    texts = {}
    for doc in range(40):
        lines = []
        for _ in range(rng.randrange(1, 5)):
            words = list(rng.choice(bases))
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
            lines.append(" ".join(words))
        texts[doc * 7] = "\n".join(lines)
    assert found_lines(spark, texts) == expected_lines(texts)


def test_a_crowded_word_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_WEIGHT", 1000)
    rng = random.Random(3)
    common = [f"w{i}" for i in range(12)]
    texts = {doc: " ".join([*common, *rng.sample(["x", "y", "z", "u", "v"], rng.randrange(4))]) for doc in range(120)}
    assert found_lines(spark, texts) == expected_lines(texts)


def test_odd_texts_and_removed_lines(spark):
    words = " ".join(f"w{i}" for i in range(2000))
    texts = {1: None, 2: "", 3: "\n \n", 4: f"a b\n{words}\nB a", 5: f"{words} more\n\nnew line", 6: "b\ta"}
    assert found_lines(spark, texts) == expected_lines(texts)
    documents = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], f"{SCHEMA}, line_no string")
    left = line_dedup.without_repeated_lines(documents)
    assert left.columns == documents.columns
    assert {r.doc_id: r.text for r in left.collect()} == {
        1: None, 2: "", 3: "\n \n", 4: f"a b\n{words}", 5: "\nnew line", 6: ""}


def test_empty_table(spark):
    assert line_dedup.similar_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_crowded_words_are_compared_in_little_memory():
    """Nine million pairs of lines meet at one word."""
    lines = np.arange(3000)
    same = {name: np.zeros(3000, np.int32) for name in ("x", "y", "own", "other", "place", "line_no")}
    rows = pa.RecordBatch.from_pydict({"word": lines * 0, "doc_id": lines, "words": np.full(3000, 9, np.int32),
                                       "signature": lines % 2 * -1, **same})
    tracemalloc.start()
    try:
        found = sum(batch.num_rows for batch in line_dedup._promising(iter([rows])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 3000 and peak < 100_000_000
