"""Identify the language of texts with a recurrent network over bytes.

The network is trained on pieces of a bounded sample of labelled documents. Every byte of a
text then gets language probabilities, and their mean over the whole text decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from libris.llm.byte_network import PIECE, Parameters, label_pieces, train
from libris.llm.text_hashing import chunks

#: Label of texts without letters.
UNDETERMINED = "und"
#: Labelled documents per language that training reads at most, each as a whole.
SAMPLE_DOCUMENTS = 300


@dataclass(frozen=True)
class LanguageModel:
    """The languages learned and the parameters of the network."""

    languages: list[str]
    parameters: Parameters

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and its mean probability for texts that are not empty."""
        pieces, counts = _pieces(texts)
        sums = np.add.reduceat(label_pieces(self.parameters, pieces), np.cumsum(counts) - counts)
        shares = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
        return shares.argmax(axis=1), shares.max(axis=1)


def _pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts cut into rows of ``PIECE`` bytes, the last of each padded with 0, and rows per text."""
    padded = [text + bytes(-len(text) % PIECE) for text in texts]
    return (np.frombuffer(b"".join(padded), np.uint8).reshape(-1, PIECE),
            np.array([len(text) // PIECE for text in padded]))


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from doc_id, text and lang; rows without a letter or a language teach nothing.

    At most ``SAMPLE_DOCUMENTS`` whole documents per language are read, chosen by a hash of their id.
    Of documents that share an id and a language, one is read. Without any, every text is
    undetermined.
    """
    known = labelled.where(F.col("lang").isNotNull() & has_letter("text")).select(
        "lang", F.xxhash64(F.lit("language sample"), "doc_id").alias("draw"), "text")
    chosen = (known.select("lang", "draw")
              .withColumn("rank", F.dense_rank().over(Window.partitionBy("lang").orderBy("draw")))
              .where(F.col("rank") <= SAMPLE_DOCUMENTS).select("lang", "draw").distinct())
    sample = (known.join(F.broadcast(chosen), ["lang", "draw"]).groupBy("lang", "draw").agg(F.min("text").alias("text"))
              .orderBy("lang", "draw").select("lang", "text").collect())
    languages = sorted({row.lang for row in sample})
    if not languages:
        return LanguageModel([], {})
    pieces, counts = _pieces([row.text.encode("utf-8", "replace") for row in sample])
    labels = np.repeat([languages.index(row.lang) for row in sample], counts)
    return LanguageModel(languages, train(pieces, labels, len(languages)))


def has_letter(text: str) -> Column:
    return F.col(text).rlike(r"\p{L}")


def predict_languages(documents: DataFrame, model: LanguageModel, lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add lang_pred and score (0 to 1) to documents, whose other columns are kept as they are.

    ``lang`` and ``score`` may name the new columns otherwise; older ones of these names go.

    Only the text is looked at, all of it. A null text or one without a letter is
    ``UNDETERMINED`` with score 0.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in chunks(batch.column("text").to_pylist()):
                rows = batch.slice(first, len(part))
                known = [i for i, text in enumerate(rows.column("text").to_pylist())
                         if model.languages and text and any(map(str.isalpha, text))]
                names, scores = [UNDETERMINED] * len(part), np.zeros(len(part))
                if known:
                    best, share = model.predict([part[i] for i in known])
                    scores[known] = share
                    for i, label in zip(known, best):
                        names[i] = model.languages[label]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names), pa.array(scores)],
                                                 names=[*rows.schema.names, lang, score])

    kept = documents.drop(lang, score)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return kept.mapInArrow(predicted, f"{schema}, `{lang}` string, `{score}` double")


def identified_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that have a language, with all their columns as they are.

    Where ``lang`` is null, the predicted language takes its place; without anything to learn from it
    stays null. Only texts without letters go. A low score marks a short text or a mix of
    languages, which is no reason to drop it.
    """
    lettered = documents.where(has_letter("text"))
    if not model.languages:
        return lettered
    found = predict_languages(lettered, model, "__lang", "__score")
    return found.withColumn("lang", F.coalesce("lang", "__lang")).select(*documents.columns)
