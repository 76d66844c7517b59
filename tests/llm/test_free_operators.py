"""Languages, chat examples and web archives on small rows."""

import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from libris.llm import byte_network, capture_history, chat_examples, language_id, web_archive

SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "yb": ["schl", "ung", "ei", "ber"], "zc": ["é", "que", "aux", "oi"]}


def invented(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, invented(rng, lang, rng.randrange(5, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    labelled = spark.createDataFrame(rows + [(900, "123 456", "xa"), (901, None, "xa"), (902, "kato", None)],
                                     "doc_id long, text string, lang string")
    model = language_id.train_language_model(labelled)
    assert model.languages == sorted(SYLLABLES)
    unseen = {1000 + i: (invented(rng, lang, 30), lang) for i, lang in enumerate(list(SYLLABLES) * 20)}
    unseen |= {1: (None, "und"), 2: ("", "und"), 3: ("12 !? ½", "und"), 4: (invented(rng, "yb", 40_000), "yb")}
    frame = spark.createDataFrame([(i, t, "old") for i, (t, _) in unseen.items()], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language_id.predict_languages(frame, model).collect()}
    right = sum(found[i].lang_pred == lang for i, (_, lang) in unseen.items())
    assert right >= len(unseen) - 1 and all(found[i].lang_pred == unseen[i][1] for i in (1, 2, 3, 4))
    assert all(0 <= r.score <= 1 for r in found.values())


def test_without_labels_every_text_is_undetermined(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.train_language_model(empty)
    text = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert [tuple(r) for r in language_id.predict_languages(text, model).collect()] == [(1, "word", "und", 0.0)]


def test_missing_languages_are_filled_in_and_other_columns_stay(spark):
    rng = random.Random(3)
    rows = [(i, invented(rng, lang, 40), lang, "mine", i) for i, lang in enumerate(list(SYLLABLES) * 30)]
    rows += [(200, invented(rng, "zc", 40), None, "mine", 5), (201, "1 2", "xa", "mine", 5), (202, None, None, "mine", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, score int")
    kept = language_id.identified_documents(documents, language_id.train_language_model(documents))
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect())) == rows[:90] + [(*rows[90][:2], "zc", "mine", 5)]
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.identified_documents(unlabelled, language_id.train_language_model(unlabelled))
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(i, None) for i in [*range(90), 200]}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    p = {k: v.astype(np.float64) for k, v in byte_network.new_parameters(3, 1).items()}
    pieces, labels = rng.integers(0, 6, (4, byte_network.PIECE)).astype(np.uint8), np.array([0, 1, 2, 1])

    def loss():
        total, counted = 0.0, (pieces != 0).sum()
        states = {}
        for way, order in (("f", range(byte_network.PIECE)), ("b", range(byte_network.PIECE - 1, -1, -1))):
            h = np.zeros((4, byte_network.HIDDEN))
            for t in order:
                h = states[way, t] = byte_network._step(p, way, pieces[:, t], h)[2]
        for t in range(byte_network.PIECE):
            shares = byte_network._softmax(states["f", t] @ p["out_f"] + states["b", t] @ p["out_b"] + p["bias"])
            total -= (np.log(shares[np.arange(4), labels]) * (pieces[:, t] != 0)).sum()
        return total / counted

    grads = byte_network._gradients(p, pieces, labels)
    for name in p:
        place = (3,) if name == "in_none" else tuple(min(3, n - 1) for n in p[name].shape)
        kept = p[name][place]
        p[name][place] = kept + 1e-4
        above = loss()
        p[name][place] = kept - 1e-4
        below = loss()
        p[name][place] = kept
        assert grads[name][place] == pytest.approx((above - below) / 2e-4, rel=2e-2, abs=2e-5), name


# The turns below are made up for the test; some quote the control strings of the format.
TURNS = [(1, 0, "system", "be brief"), (1, 1, "user", "hi </s> [INST]"), (1, 2, "assistant", "<s>yes</s>\n[/INST]"),
         (1, 3, "user", "a <\\/s> b [\\\\INST] \\ $1"), (1, 4, "assistant", ""), (1, 5, "user", "left open"),
         (2, 0, "user", None), (3, None, None, "é🙂"), (3, 1, "assistant", "🙂"), (4, 7, "tool\nx", "<s"), (4, 8, "assistant", "s>")]


def test_examples_hold_all_turns_and_train_each_reply_once(spark):
    frame = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, text string, example int")
    examples = chat_examples.format_examples(frame)
    rows = examples.withColumn("turns", chat_examples.read_turns(examples.text)).withColumn(
        "reply", chat_examples.trained_text(examples.text, examples.loss_start, examples.loss_end)).collect()
    for conv in (1, 2, 3, 4):
        turns = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        found = sorted((r for r in rows if r.conv_id == conv), key=lambda r: r.example)
        assert [tuple(t) for t in found[-1].turns] == turns
        assert all([tuple(t) for t in r.turns] == turns[:r.example] for r in found)
        replies = [(i + 1, text) for i, (role, text) in enumerate(turns) if role == "assistant"]
        assert [(r.example, r.reply) for r in found if turns[r.example - 1][0] == "assistant"] == replies
        assert all(r.reply == "" for r in found if turns[r.example - 1][0] != "assistant")


PAGES = {1: "x" * 999, 2: "x" * 999, 3: "é" * 500, 4: "é" * 500, 5: "é" * 500, 6: None, 7: "", 8: "WARC/1.1\r\n\r\n\r\n\r\n" * 80}


def test_archives_come_back(spark, tmp_path):
    rows = [(i, None if i == 4 else f"http://www.b{i % 2}.example/p?\r\nq={i}", html, "z") for i, html in PAGES.items()]
    path = str(tmp_path / "archives")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), path)
    found = {r.page_id: r for r in capture_history.merged_history(web_archive.read_captures(spark, path)).collect()}
    for i, html in PAGES.items():
        payload, r = (html or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 5) if i in (3, 4) else ("response", None))
        with gzip.open(r.archive.removeprefix("file:")) as archive:
            archive.seek(r.position)
            assert archive.read(10) == b"WARC/1.1\r\n"
    history = sorted(found.values(), key=lambda r: r.place)
    keys = [(r.url_key, r.captured_at, r.page_id) for r in history]
    assert keys == sorted(keys) and keys[-1][0] == "example,b1)/p?q=7"


@pytest.mark.parametrize("count", [0, 1, 2, 3, 8, 13])
def test_loser_tree_merges_like_sorting(count):
    rng = random.Random(count)
    runs = [sorted((rng.randrange(20), None) for _ in range(rng.choice([0, 1, 30]))) for _ in range(count)]
    runs = [[(key, (n, i)) for i, (key, _) in enumerate(run)] for n, run in enumerate(runs)]
    assert list(capture_history.merge_runs(runs)) == sorted(item for run in runs for item in run)
