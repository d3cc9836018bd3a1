"""Benchmark passages in training documents: find them, cut them out or drop the documents.

Every run of ``WINDOW`` words of a benchmark item is a window, compared without regard to
case and punctuation; a shorter item is one window.  The set of all windows is sent to
every task.  A task hashes each window of its documents with one rolling hash, looks the
hashes up in the set, and compares the words of every hit.

The set sent out holds at most ``WINDOWS_AT_ONCE`` windows, whatever the benchmark's size:
a larger benchmark is searched for in several passes over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.llm.tables import load, materialise
from leafscore.llm.words import Words, find_words, lower, packed, text_blocks, text_bytes, unpacked

WINDOW = 10
WINDOWS_AT_ONCE = 100_000
# Everything but a-z, 0-9 and characters beyond ASCII.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_SPANS = "array<struct<first_word:long,end_word:long,start:long,end:long>>"
_FOUND = f"n_words long, spans {_SPANS}, items array<string>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


class WindowSet(NamedTuple):
    """Windows of benchmark items: sorted hashes by number of words, and the items of each window."""

    hashes: dict[int, np.ndarray]
    items: dict[bytes, set[str]]


class _Text:
    """The words of texts, each followed by one space, and hashes of runs of them."""

    def __init__(self, data: np.ndarray, words: Words):
        self.words = words
        self.at = np.cumsum(words.length + 1) - words.length - 1
        self.data = np.full(len(words.letters) + len(words.start), ord(" "), np.uint8)
        inside = np.ones(len(self.data), bool)
        inside[self.at + words.length] = False
        self.data[inside] = words.letters
        powers = np.full(len(self.data) + 1, _FACTOR)
        powers[0] = 1
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(np.cumprod(powers)[:-1] * self.data)))
        powers[1:] = _INVERSE
        self._inverse = np.cumprod(powers)

    def windows(self, size: int) -> np.ndarray:
        """The first word of every run of ``size`` words within one text."""
        first = np.arange(max(0, len(self.at) - size + 1))
        return first[self.words.text[first] == self.words.text[first + size - 1]]

    def places(self, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        last = first + size - 1
        return self.at[first], self.at[last] + self.words.length[last]

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._inverse[start]


def _text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, _Text]:
    data, borders = text_bytes(texts)
    data = lower(data)
    return data, borders, _Text(data, find_words(data, borders, SEPARATORS))


def _item_windows(ids: Sequence[str | None], texts: Sequence[str], window: int) -> Iterator[tuple[int, int, bytes, str | None]]:
    """(words, hash, text, item id) of every window of some items."""
    text = _text(pa.array(texts, pa.string()))[2]
    counts = np.bincount(text.words.text, minlength=len(texts))
    for size in range(1, window + 1):
        first = text.windows(size)
        n = counts[text.words.text[first]]
        first = first[(n >= size) if size == window else (n == size)]
        start, end = text.places(first, size)
        owners = text.words.text[first].tolist()
        for a, b, key, i in zip(start.tolist(), end.tolist(), text.hashes(start, end).tolist(), owners):
            yield size, key, text.data[a:b].tobytes(), ids[i]


def window_sets(benchmark: DataFrame, item_col: str, text_col: str, window: int, limit: int) -> Iterator[WindowSet]:
    """The windows of all items, in sets of at most ``limit``."""
    hashes, items = defaultdict(set), {}
    rows = benchmark.select(benchmark[item_col].cast("string"), benchmark[text_col]).dropna(subset=[text_col]).distinct()
    for some in batched(rows.toLocalIterator(), 256):
        for size, key, gram, owner in _item_windows(*zip(*some), window):
            if gram not in items and len(items) == limit:
                yield _window_set(hashes, items)
                hashes, items = defaultdict(set), {}
            hashes[size].add(key)
            items.setdefault(gram, set()).update([owner] if owner is not None else [])
    yield _window_set(hashes, items)


def _window_set(hashes: dict[int, set[int]], items: dict[bytes, set[str]]) -> WindowSet:
    return WindowSet({size: np.array(sorted(keys), np.uint64) for size, keys in hashes.items()}, items)


def _known(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``hashes`` occur in the sorted array ``known``."""
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return known[place] == hashes


def _spans(covered: np.ndarray, data: np.ndarray, borders: np.ndarray, words: Words) -> dict[int, list[dict[str, int]]]:
    """Covered words as spans by text: word numbers and characters, both from the start of the text."""
    if not covered.any():
        return {}
    same = np.zeros(len(covered), bool)
    same[1:] = covered[:-1] & (words.text[1:] == words.text[:-1])
    first = np.flatnonzero(covered & ~same)
    same = np.append(same[1:], False) & np.append(covered[1:], False)
    last = np.flatnonzero(covered & ~same)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    spans = defaultdict(list)
    for i, j in zip(first.tolist(), last.tolist()):
        text = int(words.text[i])
        word, begin = int(np.searchsorted(words.text, text)), characters[borders[text]]
        start, end = int(characters[words.start[i]] - begin), int(characters[words.end[j]] - begin)
        spans[text].append({"first_word": i - word, "end_word": j + 1 - word, "start": start, "end": end})
    return spans


def _cut(text: str, spans: list[dict[str, int]]) -> str:
    at = [0, *(place for span in spans for place in (span["start"], span["end"])), len(text)]
    return "".join(text[a:b] for a, b in zip(at[::2], at[1::2]))


def _search(known: WindowSet, batch: pa.RecordBatch, cut: bool) -> pa.RecordBatch:
    data, borders, text = _text(batch["text"])
    words = text.words
    change = np.zeros(len(words.start) + 1, np.int64)
    first_word = np.searchsorted(words.text, np.arange(batch.num_rows))
    items = defaultdict(set)
    for i, (spans, owners) in enumerate(zip(batch["spans"], batch["items"])):
        if len(spans):
            items[i].update(owners.as_py())
            for span in spans.as_py():
                change[first_word[i] + span["first_word"]] += 1
                change[first_word[i] + span["end_word"]] -= 1
    for size, hashes in known.hashes.items():
        first = text.windows(size)
        start, end = text.places(first, size)
        hit = np.flatnonzero(_known(text.hashes(start, end), hashes))
        for i, a, b in zip(first[hit].tolist(), start[hit].tolist(), end[hit].tolist()):
            owners = known.items.get(text.data[a:b].tobytes())
            if owners is not None:
                change[i] += 1
                change[i + size] -= 1
                items[int(words.text[i])].update(owners)
    spans = _spans(np.cumsum(change)[:-1] > 0, data, borders, words)
    rows = range(batch.num_rows)
    columns = {
        "doc": batch["doc"],
        "missing": batch["missing"],
        "n_words": pa.array(np.bincount(words.text, minlength=batch.num_rows), pa.int64()),
        "spans": pa.array([spans.get(i, []) for i in rows], batch.schema.field("spans").type),
        "items": pa.array([sorted(items[i]) if i in items else [] for i in rows], batch.schema.field("items").type),
        "text": batch["text"],
    }
    if cut and spans:
        columns["text"] = pa.array(
            [_cut(t.as_py(), spans[i]) if i in spans else t.as_py() for i, t in enumerate(batch["text"])], pa.string()
        )
    return pa.RecordBatch.from_pydict(columns)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    limit: int = WINDOWS_AT_ONCE,
    cut: bool = False,
) -> DataFrame:
    """``docs`` with the benchmark passages that occur in each text.

    Adds ``n_words``, ``spans`` (covered words and characters, ends exclusive, without
    overlaps) and ``items`` (sorted ids, as text, of the items that the passages are from).
    With ``cut`` the passages are taken out of the texts.

    A null text has no words and stays null.  Repeated rows each keep their own result; columns of
    ``docs`` that have one of the new names are replaced.  An item without words, or without
    text, matches nothing; one without an id marks words but is not listed.
    """
    names = ["n_words", "spans", "items"]
    others = [c for c in docs.columns if c not in [text_col, *names]]
    rows = docs.select(
        packed(docs, others).alias("doc"),
        docs[text_col].isNull().alias("missing"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
        F.array().cast(_SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    doc_type = rows.schema["doc"].dataType.simpleString()
    sets = window_sets(benchmark, item_col, item_text_col, window, limit)
    known = next(sets)
    while known is not None:
        following = next(sets, None)
        sent = docs.sparkSession.sparkContext.broadcast(known)

        def search(batches: Iterator[pa.RecordBatch], sent=sent, last=following is None) -> Iterator[pa.RecordBatch]:
            for batch in text_blocks(batches):
                yield _search(sent.value, batch, cut and last)

        rows = rows.mapInArrow(search, f"doc {doc_type}, missing boolean, {_FOUND}, text string")
        # Stored between passes, so that no task holds two sets.
        rows = rows if following is None else materialise(rows, "benchmark-pass")
        known = following
    return rows.select(
        *unpacked("doc", others),
        F.when(~F.col("missing"), F.col("text")).alias(text_col),
        *names,
    )


def remove_passages(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.5, **options) -> DataFrame:
    """``docs`` without benchmark passages.

    A document loses the passages; one with more than ``max_share`` of its words in them goes.
    """
    found = find_passages(docs, benchmark, cut=True, **options)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.where(hit <= max_share * F.col("n_words")).select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and a digest of the items they are from."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return find_passages(docs, load(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
