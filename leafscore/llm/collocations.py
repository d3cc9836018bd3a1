"""Collocations: phrases whose words occur together more often than apart.

Words get numbers, and phrases of two and three word numbers are counted in quotient
filters (:mod:`leafscore.llm.phrase_filter`): one for each block of texts, cut into ranges
of shuffled keys, and merged range by range.  Words too rare to be part of a frequent
phrase get no number and end phrases like punctuation does, which changes no count that
matters.

All counting is done per language, as a word's number belongs to one language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leafscore.llm.phrase_filter import PhraseFilter, shuffle, unshuffle
from leafscore.llm.tables import load, materialise
from leafscore.llm.words import block_number, find_words, lower, text_blocks, text_bytes
from leafscore.operators.ranking import global_position

MIN_COUNT = 10
TOP = 2000
ABSORBED_PERCENT = 50  # a phrase goes if a longer one has at least this share of its count
ENTRIES_AT_ONCE = 4_000_000  # phrases, counted once a block, that one merge takes on average
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_END = np.int32(-1).tobytes()
_WORDS = pa.list_(pa.struct([("place", pa.int32()), ("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())]))


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as places in its block's list of words, -1 between pieces; the list on the first row."""
    for number, batch in enumerate(text_blocks(batches)):
        data, borders = text_bytes(batch["text"])
        data = lower(data)
        words = find_words(data, borders, b" \t" + _BREAKS)
        table = np.zeros(256, bool)
        table[list(_BREAKS)] = True
        piece = np.cumsum(table[data])[words.start]
        spelled, langs = words.values().dictionary_encode(), batch["lang"].dictionary_encode()
        # A word belongs to its language.
        lang = langs.indices.to_numpy()[words.text].astype(np.int64)
        both = lang * max(1, len(spelled.dictionary)) + spelled.indices.to_numpy()
        distinct, place, count = np.unique(both, return_inverse=True, return_counts=True)
        lang, word = np.divmod(distinct, max(1, len(spelled.dictionary)))
        listed = pa.StructArray.from_arrays(
            [
                pa.array(np.arange(len(distinct), dtype=np.int32)),
                langs.dictionary.take(pa.array(lang)),
                spelled.dictionary.take(pa.array(word)),
                pa.array(count),
            ],
            fields=list(_WORDS.value_type),
        )
        new_piece = np.flatnonzero(np.diff(piece)) + 1
        stream = np.insert(place.astype(np.int32), new_piece, -1)
        cut = np.searchsorted(words.text, np.arange(batch.num_rows + 1))
        cut += np.searchsorted(new_piece, cut, side="left")
        texts = [stream[a:b].tobytes() for a, b in zip(cut.tolist(), cut[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([block_number(number)] * batch.num_rows, pa.int64()),
                pa.array(texts, pa.binary()),
                pa.ListArray.from_arrays(pa.array([0] + [len(listed)] * batch.num_rows, pa.int32()), listed, _WORDS),
            ],
            names=["block", "places", "words"],
        )


def _phrases(words: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases of two and three words with their counts, from word places, -1 for none."""
    a, b = words[:-1], words[1:]
    first = np.flatnonzero((a >= 0) & (b >= 0))
    pairs, pair, pair_count = np.unique(a[first] * limit + b[first], return_inverse=True, return_counts=True)
    third = np.append(words, [-1])[first + 2]
    triples, triple_count = np.unique(pair[third >= 0] * limit + third[third >= 0], return_counts=True)
    pairs = np.stack((*np.divmod(pairs, limit), np.full(len(pairs), -1)))
    pair, third = np.divmod(triples, limit)
    return np.hstack((pairs, np.stack((*pairs[:2, pair], third)))), np.concatenate((pair_count, triple_count))


def _edges(bits: int, ranges: int) -> np.ndarray:
    """Where the ranges of quotients begin, and the end of the last."""
    return np.array([(i << bits) // ranges for i in range(ranges + 1)], np.uint64)


def _counter(bits: int, ranges: int):
    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        places = np.concatenate([np.frombuffer(x.as_py() + _END, np.int32) for x in texts["places"]])
        # Words without a number, and the -1 that ends a piece, are no part of a phrase.
        own = np.full(places.max() + 2, -1, np.int64)
        own[words["place"].to_numpy()] = np.arange(len(words))
        found, count = _phrases(own[places], max(1, len(words)))
        # Number 0 stands for the missing third word.
        quotient, remainder = shuffle(np.append(words["number"].to_numpy(), 0)[found], bits)
        edges = _edges(bits, ranges)
        rows = [
            (i, *part.stored(int(edges[i]), int(edges[i + 1]), bits))
            for i, part in PhraseFilter.of(quotient, remainder, count).ranges(edges)
        ]
        return pa.Table.from_pylist([dict(zip(_FILTER.names, row)) for row in rows], _FILTER)

    return run


_FILTER = pa.schema([("range", pa.int32()), ("runs", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary())])


def _merger(bits: int, ranges: int, min_count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, parts, size = _edges(bits, ranges), [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            parts.append(PhraseFilter.load(row["runs"], row["remainders"], row["counts"], int(edges[row["range"]]), bits))
            size += len(parts[-1].count)
            # What waits is merged once it outgrows what is merged already.
            if size > ENTRIES_AT_ONCE + 2 * len(parts[0].count):
                parts = [PhraseFilter.merged(parts)]
                size = len(parts[0].count)
        merged = PhraseFilter.merged(parts)
        often = merged.count >= min_count
        words = unshuffle(merged.quotient[often], merged.remainder[often], bits)
        yield pa.RecordBatch.from_arrays([*map(pa.array, words), pa.array(merged.count[often])], names=["w1", "w2", "w3", "f"])

    return run


def _frequent_phrases(texts: DataFrame, words: DataFrame, total: int, numbers: int, min_count: int) -> DataFrame:
    """(w1, w2, w3, f) of phrases found at least ``min_count`` times; w3 is 0 for two words."""
    bits = max(1, numbers.bit_length())
    ranges = min(1 << bits, 1 + 2 * total // ENTRIES_AT_ONCE)
    filters = (
        texts.groupBy("block")
        .cogroup(words.groupBy("of_block"))
        .applyInArrow(_counter(bits, ranges), "range int, runs binary, remainders binary, counts binary")
    )
    return filters.groupBy("range").applyInArrow(_merger(bits, ranges, min_count), "w1 long, w2 long, w3 long, f long")


def _cut(first: Column, rest: Column, place: int) -> Column:
    """Score of a phrase (count ``a``) cut after ``place`` words, in exact integers."""
    a, first, rest = (c.cast("decimal(15,0)") for c in (F.col("a"), first, rest))
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), first * rest)
    return F.struct(score.alias("score"), F.lit(place).alias("k"), first.cast("long").alias("l"), rest.cast("long").alias("r"))


def mine_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = MIN_COUNT,
    top: int = TOP,
    absorbed_percent: int = ABSORBED_PERCENT,
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, best score first.

    Words are parted by spaces and tabs, and phrases never reach over punctuation or line
    ends; case of A-Z does not matter.  ``n`` counts a language's words, ``a`` the phrase.
    Cutting the phrase in two gives the counts ``l`` and ``r`` and the score a*a / (l*r) in
    millionths, rounded down; the cut with the lowest score counts, the first of equal ones.
    A phrase of which a longer one that holds it has ``absorbed_percent`` of the count or more
    is left out.

    Null texts are empty, a null language is ``und``, and every repeated row counts.
    """
    rows = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    read = materialise(
        rows.mapInArrow(_read_words, "block long, places binary, words array<struct<place:int,lang:string,word:binary,n:long>>"),
        "phrase-words",
    )
    listed = read.select("block", F.inline("words"))
    counts = materialise(listed.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    langs = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    words = global_position(counts.where(F.col("n") >= min_count), [F.col("lang"), F.col("word")], "number")
    total, numbers = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0], words.count()
    numbered = listed.select("block", "place", "lang", "word").join(words.select("lang", "word", "number"), ["lang", "word"])
    phrases = materialise(
        _frequent_phrases(read.select("block", "places"), numbered.select(F.col("block").alias("of_block"), "place", "number"), total, numbers, min_count),
        "phrases",
    )
    return _ranked(phrases, words, langs, top, absorbed_percent)


def _ranked(phrases: DataFrame, words: DataFrame, langs: DataFrame, top: int, absorbed_percent: int) -> DataFrame:
    """The best phrases of each language, spelled out."""

    def word(i: int) -> DataFrame:
        lang = ["lang"] if i == 1 else []  # a phrase's words share it
        return words.select(F.col("number").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"), *lang)

    pairs, triples = phrases.where("w3 = 0").drop("w3"), phrases.where("w3 > 0")
    longest = triples.select(F.inline(F.array(F.struct("w1", "w2", "f"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "f"))))
    longest = longest.groupBy("w1", "w2").agg(F.max("f").alias("longer"))
    kept = pairs.join(longest, ["w1", "w2"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("f"))
    )
    two = kept.join(word(1), "w1").join(word(2), "w2").withColumnRenamed("f", "a")
    two = two.select("lang", "a", F.array("word1", "word2").alias("words"), _cut(F.col("n1"), F.col("n2"), 1).alias("cut"))
    head = pairs.withColumnRenamed("f", "head")
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("f").alias("tail"))
    three = triples.withColumnRenamed("f", "a").join(head, ["w1", "w2"]).join(tail, ["w2", "w3"])
    three = three.join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
    cut = F.least(_cut(F.col("n1"), F.col("tail"), 1), _cut(F.col("head"), F.col("n3"), 2))
    scored = two.unionByName(three.select("lang", "a", F.array("word1", "word2", "word3").alias("words"), cut.alias("cut")))
    spelled = scored.select(
        "lang", F.array_join(F.transform("words", lambda w: w.cast("string")), " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"
    )
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(langs, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best collocations of each language in ``documents``."""
    return mine_phrases(load(spark, data_dir, "documents"))
