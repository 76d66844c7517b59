"""Token ids of a corpus in searchable shards.

Documents are tokenized in ascending order of doc_id and packed into shards of about
``SHARD_TOKENS`` ids. A shard is one wavelet matrix with the ids and lengths of its documents,
stored compressed as one row of a Parquet table, so Spark's writers and readers handle it on any
file system and a lost task is simply run again.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from libris.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 18

SHARDS = ("part int, shard long, n_tokens long, doc_ids binary, lengths binary, tokens binary")

#: White space with the word after it. Byte-level tokenizers never join a word with white space
#: that follows it, so these pieces can be encoded one by one. Separator controls (0x1C-0x1F)
#: count as white space in Python but not in the tokenizer's own rules.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: White space before a space, or a NUL. In texts without them, the spaces alone begin pieces.
_SPACED = re.compile(r"\s |\0")
#: Pieces that a worker remembers, about 250 MB.
_KEPT_PIECES = 1_000_000


def _pieces(text: str) -> list[str]:
    return _PIECE.findall(text) if _SPACED.search(text) or text[:1] == " " else text.replace(" ", "\0 ").split("\0")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Encoder:
    """Encodes texts piece by piece and remembers pieces, most of which recur."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.bits = max(self.tokenizer.get_vocab_size() - 1, 1).bit_length()
        #: Bytes that each token stands for; the vocabulary spells every byte as one character.
        self.token_bytes = np.zeros(1 << self.bits, np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.token_bytes[i] = len(token)
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Encode pieces. Those from white space to a word's end can be encoded as one text."""
        joined = [piece for piece in new if piece[:1].isspace() and not piece[-1:].isspace()
                  and not "\x1c" <= piece[0] <= "\x1f"]
        single = list(set(new).difference(joined))
        self.known.update((piece, ids.tobytes()) for piece, ids in zip(single, self._ids(single)))
        for first in range(0, len(joined), 2000):
            part = joined[first:first + 2000]
            ids = self._ids(["".join(part)])[0]
            ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(p.encode()) for p in part])) + 1
            data, start = ids.tobytes(), 0
            for piece, end in zip(part, (4 * ends).tolist()):
                self.known[piece] = data[start:end]
                start = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [_pieces(text) if text else [] for text in texts]
        if len(self.known) > _KEPT_PIECES:
            self.known.clear()
        self._learn(list(set().union(*pieces).difference(self.known)))
        ids_of = self.known.__getitem__
        return [b"".join(map(ids_of, found)) for found in pieces]


_encoders: dict[str, _Encoder] = {}


def _pack(part: int, shard: int, doc_ids: list[int], ids: list[bytes], bits: int) -> pa.RecordBatch:
    tokens = np.frombuffer(b"".join(ids), "<u4")
    matrix = WaveletMatrix.build(tokens.astype(np.uint16) if bits <= 16 else tokens, bits)
    lengths = np.array([len(i) // 4 for i in ids], "<i8")
    return pa.RecordBatch.from_arrays([
        pa.array([part], pa.int32()), pa.array([shard], pa.int64()), pa.array([len(tokens)], pa.int64()),
        pa.array([np.array(doc_ids, "<i8").tobytes()], pa.binary()), pa.array([lengths.tobytes()], pa.binary()),
        pa.array([matrix.to_bytes()], pa.binary())],
        names=["part", "shard", "n_tokens", "doc_ids", "lengths", "tokens"])


def write_shards(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Tokenize all documents, end each with ``end_id``, and write the shards to ``path``.

    Reads doc_id and text; a null text is empty and yields the end id alone. Rows that share a
    doc_id follow each other. ``tokenizer`` is a file of a byte-level tokenizer at the same path
    on every machine, by default that of ``default_tokenizer``.
    """
    tokenizer = tokenizer or default_tokenizer()
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, _Encoder(tokenizer))
        part, shard, doc_ids, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                encoded = encoder.encode(rows.column("text").to_pylist())
                for doc_id, found in zip(rows.column("doc_id").to_pylist(), encoded):
                    doc_ids.append(doc_id)
                    ids.append(found + end)
                    size += len(found) // 4 + 1
                    if size >= SHARD_TOKENS:
                        yield _pack(part, shard, doc_ids, ids, encoder.bits)
                        shard, doc_ids, ids, size = shard + 1, [], [], 0
        if doc_ids:
            yield _pack(part, shard, doc_ids, ids, encoder.bits)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARDS).write.option("compression", "zstd").parquet(path)


def _starts(shards: DataFrame) -> DataFrame:
    """Tokens before each shard. There is one thin row per shard, so one task adds them up."""
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the shards: doc_id, start (tokens before it), n_tokens, ids_crc32.

    The checksum covers the document's ids as little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, lengths = (np.frombuffer(row[c], "<i8") for c in ("doc_ids", "lengths"))
                tokens = memoryview(WaveletMatrix.from_bytes(row["tokens"]).values().astype("<u4").tobytes())
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(tokens[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), lengths.tolist())]
                size = len(doc_ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(size, row["part"], np.int32)), pa.array(np.full(size, row["shard"], np.int64)),
                    pa.array(doc_ids), pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["part", "shard", "doc_id", "place", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARDS).parquet(path)
    rows = shards.mapInArrow(unpack, "part int, shard long, doc_id long, place long, n_tokens long, ids_crc32 long")
    return rows.join(_starts(shards), ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_places(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token in the corpus: its place, counted over all documents."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = WaveletMatrix.from_bytes(row["tokens"]).places(token)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(places), row["part"], np.int32)),
                    pa.array(np.full(len(places), row["shard"], np.int64)), pa.array(places.astype(np.int64))],
                    names=["part", "shard", "place"])

    shards = spark.read.schema(SHARDS).parquet(path)
    found = shards.mapInArrow(search, "part int, shard long, place long")
    return found.join(_starts(shards), ["part", "shard"]).select((F.col("before") + F.col("place")).alias("place"))
