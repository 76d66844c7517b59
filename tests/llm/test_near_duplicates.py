import random

import numpy as np
import pytest

from libris.llm import near_duplicates as nd
from libris.llm.components import connected_components
from libris.llm.text_hashing import shingle_sets
from tests.llm.brute_force import components, shingles

SCHEMA = "doc_id long, text string"


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def check(spark, texts):
    """Compare with a comparison of all pairs."""
    rows = {r.doc_id: r for r in nd.near_duplicates(spark.createDataFrame(list(texts.items()), SCHEMA)).collect()}
    sets = {i: shingles(t) for i, t in texts.items()}
    expected = components(sorted(texts), lambda a, b: similar(sets[a], sets[b]))
    assert {i: r.component_id for i, r in rows.items()} == expected
    assert {i: r.n_shingles for i, r in rows.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == r.component_id) for i, r in rows.items())


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    texts = {}
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(40, 160))]
        for _ in range(rng.randrange(1, 9)):
            texts[len(texts) * 3 + 1] = edited(rng, base, rng.randrange(0, 8))
    check(spark, texts)


def test_odd_texts(spark):
    long_text = " ".join(f"w{i}" for i in range(30_000))
    check(spark, {5: None, 6: "", 7: " \n\t ", 8: "One two", 9: "one  TWO", 10: "one two three", 11: "É b c d e f",
                  12: "é b c d e f", 13: long_text, 14: long_text + " end", 15: "a\x0bb\x0cc d e f", 16: "a b c d e f"})


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_ROWS", 7)
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 900)
    rng = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    check(spark, {i: edited(rng, base, rng.randrange(0, 9)) for i in range(60)})


def test_empty_table_and_extra_columns(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, "a b c", 7, "x"), (2, "a b c", 8, None)],
                                 "doc_id long, text string, component_id int, bucket string")
    kept = nd.distinct_documents(rows)
    assert kept.columns == rows.columns and [tuple(r) for r in kept.collect()] == [(1, "a b c", 7, "x")]


@pytest.mark.parametrize("similarity", [0.3, 0.75, 0.95])
def test_estimate_is_close_to_the_similarity(similarity):
    texts, shared = [], round(400 * similarity)
    for n in range(200):
        common = [f"c{n}.{i}" for i in range(shared)]
        texts += [" ".join(common + [f"{side}{n}.{i}" for i in range((400 - shared) // 2)]).encode() for side in "ab"]
    sets = shingle_sets(texts, 1)
    registers, sizes = nd.sketch(sets), np.array([len(s) for s in sets], float)
    found = nd.estimate_similarity(registers[::2], registers[1::2], sizes[::2], sizes[1::2])
    assert abs(found.mean() - similarity) < 0.02 and found.std() < 0.06


def test_sketch_of_a_union_is_the_larger_of_each_register():
    a, b = shingle_sets([b"one two three four", b"three four five six seven"], 1)
    union = np.union1d(a, b)
    ra, rb, both = nd.sketch([a, b, union])
    assert (np.maximum(ra, rb) == both).all()


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, 100: 100, 101: 100}
