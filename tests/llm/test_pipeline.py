import random

import corpus_pipeline
from libris.llm.token_shards import default_tokenizer
from tokenizers import Tokenizer

SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "yb": ["schl", "ung", "ei", "ber"]}


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)

    def text(lang, words):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(words))

    rows = [(i, text(lang, 60), lang, f"s{i % 3}", 1) for i, lang in enumerate(["xa", "yb"] * 30)]
    passage = text("xa", 20)
    rows += [(100, rows[0][1], "xa", "s0", 1), (101, rows[1][1] + " more", "yb", "s1", 1), (102, "1 2 3", None, "s0", 1),
             (103, None, "xa", None, 1), (104, f"{text('xa', 20)} {passage}", "xa", "s2", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids) and not {100, 101, 102, 103, 104} & set(ids) and len(set(ids)) > 20
    # Sources weigh 1, 2 and 3, and a document is repeated at most three times.
    taken = [sum(i % 3 == s for i in ids) for s in range(3)]
    assert taken == [10, 20, 30] and max(map(ids.count, ids)) <= 3
    tokenizer, texts, start = Tokenizer.from_file(default_tokenizer()), {r[0]: r[1] for r in rows}, 0
    for r in found:
        assert (r.start, r.n_tokens) == (start, len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids) + 1)
        start += r.n_tokens
