"""Byte-pair encoding and decoding of documents.

Texts up to ``PIECE_CHARS`` are encoded as a whole where they are read.  A longer one is
halved until its pieces are that small, the pieces are encoded in parallel tasks, and the
token sequences are joined up the tree again.  The tokens around a join may differ from
those of the whole text, so a window around it is encoded anew and widened until it
reproduces the tokens at both of its ends; beyond them nothing can change, because which
neighbouring tokens a byte-pair encoding allows depends on those tokens alone.

Token ids travel as binary, four little-endian bytes each.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.llm.tables import bound_arrow_batches, load

PIECE_CHARS = 32_768
WINDOW_TOKENS = 32  # tokens on each side of a join that the first window covers
AGREEING_TOKENS = 8  # tokens that must come out the same at each end of a window

# How byte-level vocabularies split text into words before merging.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder for a byte-level BPE file of the tokenizers library.

    Special tokens written out in a text become their ids, as that library does it.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE")
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special
        )
        self._bytes = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")

    def _starts_inside_character(self, token: int) -> bool:
        return self._bytes[token][0] & 0xC0 == 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of two texts put together, from their own encodings."""
        width = WINDOW_TOKENS
        while True:
            start, end = max(0, len(left) - width), min(len(right), width)
            while start > 0 and self._starts_inside_character(int(left[start])):
                start -= 1
            while end < len(right) and self._starts_inside_character(int(right[end])):
                end += 1
            old = np.concatenate((left[start:], right[:end]))
            new = self.encode(self.decode(old))
            n = AGREEING_TOKENS
            if (start == 0 or np.array_equal(new[:n], left[start:][:n])) and (
                end == len(right) or np.array_equal(new[-n:], right[:end][-n:])
            ):
                return np.concatenate((left[:start], new, right[end:]))
            width *= 2

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """The encoding of a text from those of its pieces, joined pairwise up the tree."""
        while len(parts) > 1:
            parts = [self.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]


@lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    """The codec of a file, loaded once per Python process."""
    return Codec(path)


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """The text halved until no piece is longer than ``size``."""
    if len(text) <= size:
        return [text]
    middle = len(text) // 2
    return pieces(text[:middle], size) + pieces(text[middle:], size)


def encode_text(text: str, path: str, size: int = PIECE_CHARS) -> np.ndarray:
    """A whole text's token ids, by pieces if it is long."""
    own = codec(path)
    return own.join_all([own.encode(piece) for piece in pieces(text, size)])


def _replaced(batch: pa.RecordBatch, column: str, new: dict[str, pa.Array]) -> pa.RecordBatch:
    rest = {c: batch[c] for c in batch.schema.names if c != column}
    return pa.RecordBatch.from_pydict(rest | new)


def _encoded(own: Codec, sequences: list[np.ndarray], decoded: bool) -> dict[str, pa.Array]:
    """The columns that token sequences give: ``ids``, and on request the ``text`` they decode to."""
    columns = {"ids": pa.array([ids.astype("<u4").tobytes() for ids in sequences], pa.binary())}
    return columns | ({"text": pa.array([own.decode(ids) for ids in sequences], pa.string())} if decoded else {})


def _encoder(path: str, decoded: bool = False):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            yield _replaced(batch, "text", _encoded(own, [own.encode(t.as_py()) for t in batch["text"]], decoded))

    return run


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                parts = pieces(batch["text"][i].as_py(), size)
                same = pa.array([i] * len(parts))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].take(same), batch["row"].take(same), pa.array(range(len(parts)), pa.int32()), pa.array(parts)],
                    names=["doc", "row", "part", "text"],
                )

    return run


def _joiner(path: str, decoded: bool):
    def run(parts: pa.Table) -> pa.Table:
        parts = parts.take(np.argsort(parts["part"].to_numpy()))
        own = codec(path)
        ids = own.join_all([np.frombuffer(x.as_py(), dtype="<u4") for x in parts["ids"]])
        return pa.table({"doc": parts["doc"].slice(0, 1)} | _encoded(own, [ids], decoded))

    return run


def encode(
    docs: DataFrame, path: str, text_col: str = "text", size: int = PIECE_CHARS, decoded: bool = False
) -> DataFrame:
    """``docs`` with the text column replaced by ``token_ids`` (binary); a null text counts as empty.

    With ``decoded`` the text column stays and holds what the ids decode to, worked out
    where the ids are, so that documents and ids cross to Python once.
    """
    bound_arrow_batches(docs.sparkSession)
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(
        F.struct(*[docs[c] for c in others], F.lit(None).alias("_")).alias("doc"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
    )
    doc_type = rows.schema["doc"].dataType.simpleString()
    result = f"doc {doc_type}, ids binary" + ", text string" * decoded
    short = rows.where(F.length("text") <= size).mapInArrow(_encoder(path, decoded), result)
    long = rows.where(F.length("text") > size).withColumn("row", F.monotonically_increasing_id())
    parts = long.mapInArrow(_cut(size), f"doc {doc_type}, row long, part int, text string").repartition("row", "part")
    parts = parts.mapInArrow(_encoder(path), f"doc {doc_type}, row long, part int, ids binary")
    joined = parts.groupBy("row").applyInArrow(_joiner(path, decoded), result)
    return short.unionByName(joined).select(
        *[F.col("doc")[c].alias(c) for c in others],
        F.col("ids").alias("token_ids"),
        *[F.col("text").alias(text_col)] * decoded,
    )


def decode(encoded: DataFrame, path: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with the token ids replaced by the ``text`` they stand for."""
    bound_arrow_batches(encoded.sparkSession)
    others = [c for c in encoded.columns if c != ids_col]
    rows = encoded.select(
        F.struct(*[encoded[c] for c in others], F.lit(None).alias("_")).alias("doc"), encoded[ids_col].alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            texts = [own.decode(np.frombuffer(x.as_py() or b"", dtype="<u4")) for x in batch["ids"]]
            yield _replaced(batch, "ids", {"text": pa.array(texts, pa.string())})

    doc_type = rows.schema["doc"].dataType.simpleString()
    texts = rows.mapInArrow(run, f"doc {doc_type}, text string")
    return texts.select(*[F.col("doc")[c].alias(c) for c in others], "text")


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text they decode to."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, default_tokenizer(), decoded=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
