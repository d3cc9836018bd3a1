"""Alignment of two tokenizers over a corpus: which of their tokens cover the same text.

Both token sequences of a text spell the same bytes, so each token covers a byte range.
Every token points to the token farthest to the right that shares a byte with it.
Following these pointers, doubled until nothing moves, leads each token to the last token
of its group; groups are the smallest stretches that both tokenizers cut off alike.

Texts are handled in blocks.  A block lists its distinct pairs of overlapping ids once,
with their number; the sums over the corpus come back to the block the same way.  So a
pair found in every document crosses the cluster once a block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from leafscore.llm.bpe import Codec, default_tokenizer
from leafscore.llm.tables import load, materialise
from leafscore.llm.words import block_number, packed, text_blocks, unpacked

_LOW = (1 << 32) - 1
RESULTS = {
    "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "n_best": "long", "count_sum": "long", "groups": "string"
}


def default_piece_tokenizer() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class ByteTokens(Codec):
    """A byte-level tokenizer that reads special tokens in a text as plain text."""

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(f" {text}", disallowed_special=())

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encode(text) for text in texts]

    def spelling(self) -> list[bytes]:
        """The bytes of every token id."""
        return [self._bytes.get(i, b"") for i in range(max(self._bytes) + 1)]


class PieceTokens:
    """A sentencepiece model; it puts a space before each text by itself."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self._model.encode(texts, num_threads=1)]

    def spelling(self) -> list[bytes]:
        model = self._model
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return [
            bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]


class Pair:
    """Two tokenizers with the spelling of their tokens."""

    def __init__(self, path_a: str, path_b: str):
        self.tokenizers = ByteTokens(path_a), PieceTokens(path_b)
        spellings = [t.spelling() for t in self.tokenizers]
        self.spelling = [pa.array(s, pa.binary()) for s in spellings]
        self.lengths = [np.array([len(x) for x in s]) for s in spellings]
        self.types = [np.min_scalar_type(len(s)) for s in spellings]
        # How a token is written in a list of groups: A ids end in "," or "|", B ids in "," or ";".
        self.written = pa.array(
            [f"{i}{mark}" for s, marks in zip(spellings, (",|", ",;")) for i in range(len(s)) for mark in marks], pa.binary()
        )

    def encode(self, texts: list[str]) -> list[list[np.ndarray]]:
        """Both token sequences of each text; empty where they do not spell the text."""
        both = []
        for tokenizer, spelling, lengths in zip(self.tokenizers, self.spelling, self.lengths):
            ids = tokenizer.encode_all(texts)
            both.append((ids, [_spelled(spelling, lengths, i, text) for i, text in zip(ids, texts)]))
        (a, a_right), (b, b_right) = both
        none = np.empty(0, np.int64)
        good = [bool(text) and x and y for text, x, y in zip(texts, a_right, b_right)]
        return [[i if ok else none for i, ok in zip(ids, good)] for ids in (a, b)]


def _spelled(spelling: pa.Array, lengths: np.ndarray, ids: np.ndarray, text: str) -> bool:
    wanted = f" {text}".encode()
    if lengths[ids].sum() != len(wanted):
        return False
    return bytes(memoryview(spelling.take(pa.array(ids)).buffers()[2])[: len(wanted)]) == wanted


@lru_cache(maxsize=2)
def pair(path_a: str, path_b: str) -> Pair:
    """The tokenizers of two files, loaded once per Python process."""
    return Pair(path_a, path_b)


def group_ends(end_a: np.ndarray, end_b: np.ndarray) -> np.ndarray:
    """For each token, A's before B's, the last B token of its group (counted among B's).

    The arguments are the byte places where tokens end, over the same bytes.
    """
    n = len(end_a)
    to_b = n + np.searchsorted(end_b, end_a)  # the B token over an A token's last byte
    to_a = np.searchsorted(end_a, end_b)
    successor = np.concatenate((to_b, np.where(end_a[to_a] > end_b, to_a, n + np.arange(len(end_b)))))
    while True:
        further = successor[successor]
        if np.array_equal(further, successor):
            return successor - n
        successor = further


def links(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A token and a B token that share a byte."""
    start_a = np.concatenate(([0], end_a[:-1]))
    first, last = np.searchsorted(end_b, start_a, side="right"), np.searchsorted(end_b, end_a)
    count = last - first + 1
    a = np.repeat(np.arange(len(end_a)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count - first, count)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64)


def _keys(own: Pair, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where tokens end, the A token of each link, and the link's pair of ids as one number."""
    end_a, end_b = np.cumsum(own.lengths[0][a]), np.cumsum(own.lengths[1][b])
    link_a, link_b = links(end_a, end_b)
    return end_a, end_b, link_a, (a[link_a] << 32) | b[link_b]


def _packed_ids(ids: np.ndarray, kind: np.dtype) -> bytes:
    """Token ids compressed, all first bytes before all second ones: frequent ids are small numbers."""
    return zstandard.compress(ids.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes()) if len(ids) else b""


def _unpacked_ids(data: bytes, kind: np.dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data) if data else b"", np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _encoder(paths: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pair(*paths)
        for number, batch in enumerate(text_blocks(batches)):
            a, b = own.encode(batch["text"].to_pylist())
            keys, counts = np.unique(_keys(own, _joined(a), _joined(b))[3], return_counts=True)
            counted = [{"ids": k, "n": n} for k, n in zip(keys.tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc"],
                    *[pa.array([_packed_ids(i, t) for i in ids], pa.binary()) for ids, t in zip((a, b), own.types)],
                    pa.array([block_number(number)] * batch.num_rows, pa.int64()),
                    pa.array([counted] + [None] * (batch.num_rows - 1), _PAIRS),
                ],
                names=["doc", "a", "b", "block", "pairs"],
            )

    return run


_PAIRS = pa.list_(pa.struct([("ids", pa.int64()), ("n", pa.int64())]))


def _written(own: Pair, a: np.ndarray, b: np.ndarray, last: np.ndarray, docs: np.ndarray) -> list[str]:
    """The groups of each document as text; ``docs`` tells how many tokens each one has."""
    group_a, group_b = last[: len(a)], last[len(a) :]
    # A's tokens stand before B's of the same group.
    place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
    final_a = np.append(group_a[1:] != group_a[:-1], True)[: len(a)]
    final_b = np.append(group_b[1:] != group_b[:-1], True)[: len(b)]
    order = np.empty(len(a) + len(b), np.int64)
    order[place_a] = 2 * a + final_a
    order[place_b] = 2 * (len(own.lengths[0]) + b) + final_b
    text = own.written.take(pa.array(order))
    ends = np.frombuffer(text.buffers()[1], np.int32)[np.concatenate(([0], np.cumsum(docs)))].tolist()
    letters = memoryview(text.buffers()[2] or b"")
    return [str(letters[i : max(i, j - 1)], "ascii") for i, j in zip(ends, ends[1:])]


def _per_document(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between the places ``ends``."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return np.diff(sums[ends], prepend=0)


def _aligner(paths: tuple[str, str]):
    def run(docs: pa.Table, totals: pa.Table) -> pa.Table:
        own = pair(*paths)
        ids = [[_unpacked_ids(x.as_py(), t) for x in docs[name]] for name, t in zip("ab", own.types)]
        n_a, n_b = (np.array([len(i) for i in side], np.int64) for side in ids)
        a, b = map(_joined, ids)
        end_a, end_b, link_a, keys = _keys(own, a, b)
        last = group_ends(end_a, end_b)
        order = np.argsort(totals["ids"].to_numpy())
        place = order[np.searchsorted(totals["ids"].to_numpy(), keys, sorter=order)]
        links_end = np.searchsorted(link_a, np.cumsum(n_a))
        final = last[len(a) :] == np.arange(len(b))
        values = [
            n_a,
            n_b,
            _per_document(final, np.cumsum(n_b)),
            _per_document(np.ones(len(keys)), links_end),
            _per_document(totals["best"].to_numpy()[place], links_end),
            _per_document(totals["total"].to_numpy()[place], links_end),
            _written(own, a, b, last, n_a + n_b),
        ]
        return pa.table({"doc": docs["doc"]} | dict(zip(RESULTS, values)))

    return run


def align(docs: DataFrame, path_a: str, path_b: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the text column replaced by how the tokens of two tokenizers match.

    ``path_a`` is a byte-level file of the tokenizers library, ``path_b`` a sentencepiece
    model.  Adds the numbers of tokens ``n_a`` and ``n_b``, of groups and of links (pairs of
    overlapping tokens); ``n_best``, the links whose pair of ids is the most frequent in the
    corpus for its B id, ties included; ``count_sum``, the links' corpus-wide counts summed;
    and ``groups``, such as ``17,4|902;5|6,7``: A ids, a bar, B ids, groups parted by ``;``.

    A null or empty text, and one that a tokenizer does not spell out again byte by byte, has
    no tokens: zeros and an empty string.  Repeated rows each count.  Columns of ``docs`` that
    have one of the new names are replaced.
    """
    others = [c for c in docs.columns if c not in [text_col, *RESULTS]]
    paths = path_a, path_b
    rows = docs.select(
        packed(docs, others).alias("doc"), F.coalesce(docs[text_col], F.lit("")).alias("text")
    )
    doc_type = rows.schema["doc"].dataType.simpleString()
    encoded = materialise(
        rows.mapInArrow(_encoder(paths), f"doc {doc_type}, a binary, b binary, block long, pairs array<struct<ids:long,n:long>>"),
        "token-pairs",
    )
    listed = encoded.select("block", F.inline("pairs"))
    totals = listed.groupBy("ids").agg(F.sum("n").alias("total"))
    # At most one row per A id for each B id.
    most = F.max("total").over(Window.partitionBy(F.col("ids").bitwiseAND(F.lit(_LOW))))
    totals = totals.withColumn("best", (F.col("total") == most).cast("long"))
    found = listed.select(F.col("block").alias("of_block"), "ids").join(totals, "ids")
    tokens = encoded.select("block", "doc", "a", "b")
    result = tokens.groupBy("block").cogroup(found.groupBy("of_block")).applyInArrow(
        _aligner(paths), f"doc {doc_type}, " + ", ".join(f"{name} {kind}" for name, kind in RESULTS.items())
    )
    return result.select(*unpacked("doc", others), *RESULTS)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level tokens of each document match its sentencepiece tokens."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align(docs, default_tokenizer(), default_piece_tokenizer())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", *[c for c in RESULTS if c != "groups"], digest.alias("groups_sha256"))
