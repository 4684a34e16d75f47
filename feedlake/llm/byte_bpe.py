"""Byte-level BPE token ids by tree reduction, equal to encoding each text in one piece.

A text is halved down to short leaves. Leaves are encoded on their own, and neighbours are joined
by encoding again only a window around their border. The window grows on both sides until it ends
at a place where the split pattern must break whatever surrounds it; as merges never cross such a
break, the tokens outside the window are then final. Decoding joins byte strings up the same kind
of tree. Very long texts thus need no more than one leaf's working memory besides their ids.

Defined results for odd input: a null or empty text has no tokens and decodes to no bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlake.llm.tables import read_table

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
# No alternative of the pattern continues a letter with a non-letter, a digit with a non-digit or
# a visible character with white space, so a match always ends there.
SURE_BREAK = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=\S)(?=\s)")
LEAF_CHARS = 4096
LEAF_TOKENS = 4096
FIRST_WINDOW = 32


class TreeCodec:
    """Encodes and decodes with one vocabulary of byte strings and their merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                 leaf_chars: int = LEAF_CHARS):
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                                          special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def encode_list(self, text: str) -> list[int]:
        """The ids as a list, which short texts are encoded to anyway."""
        return self.encoding.encode_ordinary(text) if len(text) <= self.leaf_chars else self.encode(text).tolist()

    def _leaf(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), dtype=np.uint32)

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf_chars:
            return self._leaf(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle),
                          self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int,
              left: np.ndarray, right: np.ndarray) -> np.ndarray:
        low, high = self._break_before(text, start, middle), self._break_after(text, middle, end)
        if low == high:
            return np.concatenate([left, right])
        keep = len(left) - self._tokens_in(left[::-1], text[low:middle])
        skip = self._tokens_in(right, text[middle:high])
        return np.concatenate([left[:keep], self._leaf(text[low:high]), right[skip:]])

    @staticmethod
    def _break_before(text: str, start: int, middle: int) -> int:
        """The last sure break at or before ``middle``, or ``start``."""
        size = FIRST_WINDOW
        while middle - size > start:
            # One character on either side of the window lets breaks at its edges be seen.
            found = [m.start() for m in SURE_BREAK.finditer(text, middle - size, middle + 1)]
            if found:
                return found[-1]
            size *= 2
        found = [m.start() for m in SURE_BREAK.finditer(text, start, middle + 1)]
        return max([start, *found])

    @staticmethod
    def _break_after(text: str, middle: int, end: int) -> int:
        """The first sure break at or after ``middle``, or ``end``."""
        found = SURE_BREAK.search(text, middle, end)
        return found.start() if found else end

    def _tokens_in(self, tokens: np.ndarray, text: str) -> int:
        """How many of the first ``tokens`` spell ``text``."""
        size = len(text.encode())
        if not size:
            return 0
        # A token has at least one byte, so that many tokens are enough.
        return int(np.searchsorted(np.cumsum(self.token_bytes[tokens[:size]]), size)) + 1

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token, a space and its rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines.splitlines() if line.strip())}


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes) -> TreeCodec:
    return TreeCodec(read_ranks(vocabulary))


def _with_column(df: DataFrame, name: str, kind: T.DataType, column) -> DataFrame:
    """Add a column that ``column(batch)`` makes as an Arrow array, batch by batch."""
    schema = T.StructType([*[f for f in df.schema if f.name != name], T.StructField(name, kind)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [n for n in batch.schema.names if n != name]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], column(batch)],
                                             names=[*kept, name])

    return df.mapInArrow(add, schema)


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text",
                 ids: str = "token_ids") -> DataFrame:
    """Add the array of token ids of every whole text.

    The driver reads the vocabulary file, about 1 MB, and sends it to the workers once, so only
    the driver needs the file.
    """
    vocabulary = _vocabulary(docs.sparkSession, vocabulary_path)

    def encoded(batch: pa.RecordBatch) -> pa.Array:
        codec = _codec(vocabulary.value)
        found = [codec.encode(value.as_py() or "") for value in batch.column(text)]
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        flat = np.concatenate([*found, np.zeros(0, np.uint32)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return _with_column(docs, ids, T.ArrayType(T.IntegerType()), encoded)


def decode_ids(docs: DataFrame, vocabulary_path: str, ids: str = "token_ids",
               decoded: str = "decoded") -> DataFrame:
    """Add the bytes that every array of token ids spells."""
    vocabulary = _vocabulary(docs.sparkSession, vocabulary_path)

    def spelled(batch: pa.RecordBatch) -> pa.Array:
        codec = _codec(vocabulary.value)
        return pa.array([codec.decode(x) for x in _id_arrays(batch.column(ids))], pa.binary())

    return _with_column(docs, decoded, T.BinaryType(), spelled)


def _vocabulary(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _id_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    offsets, flat = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield flat[start:end]


def document_tokens(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts of every whole text of ``documents``, with digests of ids and decoded text."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = encode_texts(docs, path).select("doc_id", "token_ids")

    def id_digest(batch: pa.RecordBatch) -> pa.Array:
        return pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest()
                         for x in _id_arrays(batch.column("token_ids"))], pa.string())

    decoded = decode_ids(_with_column(tokens, "ids_sha256", T.StringType(), id_digest), path)
    return decoded.selectExpr("doc_id", "cast(size(token_ids) as long) n_tokens", "ids_sha256",
                              "sha2(decoded, 256) decoded_sha256")
