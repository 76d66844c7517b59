import math
import random

from pyspark.sql import functions as F

from libris.llm import jobs, vector_codes, vector_search
from libris.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors(count, width=8):
    """Vectors around a few centres, with repeated, null and infinite ones among them."""
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.choice([1, 2, None])) for i in range(count)]
    rows[7] = (7, rows[3][1], 1)
    return rows + [(count, None, 1), (count + 1, [None] * width, 1), (count + 2, [math.nan] * width, 2),
                   (count + 3, [math.inf] * width, 2), (3, rows[3][1], 1)]


def whole(spark, rows, scale):
    table = whole_vectors(spark.createDataFrame(rows, SCHEMA), scale)
    return table, [(r.vec_id, list(r.components)) for r in table.collect()]


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def brute_force_codebooks(vectors, parts=4, size=256, rounds=4):
    width = len(vectors[0][1]) // parts
    first = sorted(dict(vectors).items())[:size]
    books = []
    for part in range(parts):
        cut = slice(part * width, (part + 1) * width)
        entries, points = [v[cut] for _, v in first], [v[cut] for _, v in vectors]
        for _ in range(rounds):
            members = [[] for _ in entries]
            for p in points:
                members[min(range(len(entries)), key=lambda e: (squared(p, entries[e]), e))].append(p)
            entries = [[sum(c) // len(m) for c in zip(*m)] if m else old for old, m in zip(entries, members)]
        books.append(entries)
    return books


def test_codes_name_the_nearest_entries(spark):
    table, vectors = whole(spark, made_up_vectors(330), 1024)
    books = vector_codes.train_codebooks(table)
    expected = brute_force_codebooks(vectors)
    assert books.entries.tolist() == expected
    codes = vector_codes.encoded(table.withColumn("error", F.lit("old")), books)
    assert codes.columns == ["vec_id", "label", "code", "error"]
    restored = {r.vec_id: r.components for r in vector_codes.decoded(codes, books).collect()}
    found = codes.collect()
    assert len(found) == len(vectors)
    whole_of = dict(vectors)
    for r in found:
        cut = [whole_of[r.vec_id][2 * p:2 * p + 2] for p in range(4)]
        nearest = [min(range(256), key=lambda e: (squared(cut[p], expected[p][e]), e)) for p in range(4)]
        assert list(r.code) == nearest and r.error == squared(whole_of[r.vec_id], restored[r.vec_id])


def test_vectors_of_other_lengths_and_without_ids(spark):
    rows = [(1, [1.0, 2.0, 3.0, 4.0, 5.0], 1), (2, [1.0], None), (3, [], 1), (None, [9.0, 9.0], 1)]
    table, _ = whole(spark, rows, 1)
    books = vector_codes.train_codebooks(table)
    assert books.entries.shape == (4, 3, 2)
    assert vector_codes.encoded(table, books).count() == 4
    found = vector_search.top_inner_products(table, F.col("vec_id") == 1, 5).collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 1), (1, 2, 3, 0)]


def test_no_vectors(spark):
    table, _ = whole(spark, [(1, None, 1)], 1)
    books = vector_codes.train_codebooks(table)
    assert vector_codes.encoded(table, books).count() == 0
    assert vector_search.top_inner_products(table, F.lit(True), 5).count() == 0


def test_search_finds_the_largest_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 90)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    monkeypatch.setattr(vector_search, "OPENING", 16)
    table, vectors = whole(spark, made_up_vectors(400), 256)
    found = vector_search.top_inner_products(table, F.col("vec_id") % 5 == 0, 5).collect()
    expected = []
    for query, (query_id, asked) in enumerate(vectors):
        if query_id % 5 == 0:
            scores = [(-sum(a * b for a, b in zip(asked, v)), i) for n, (i, v) in enumerate(vectors) if n != query]
            expected += [(query_id, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:5])]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_very_large_components_stay_exact(spark):
    big = float(2 ** 30)
    table, _ = whole(spark, [(1, [big, 1.0], 1), (2, [big, 2.0], 1), (3, [big, 3.0], 1)], 1)
    found = vector_search.top_inner_products(table, F.col("vec_id") == 1, 2).collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 2 ** 60 + 3), (1, 2, 2, 2 ** 60 + 2)]


def test_error_is_summed_over_equal_labels(spark, tmp_path):
    rows = made_up_vectors(300)[:-1]  # without the repeated id
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()}
    found = jobs.compressed_vectors(spark, str(tmp_path)).collect()
    assert len(found) == 300 and {len(r.code) for r in found} == {8}
    for label in (1, 2, None):
        same = [r for r in found if labels[r.vec_id] == label]
        assert {r.label_error for r in same} == {sum(r.error for r in same)}
