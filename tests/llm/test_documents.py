"""Document operators against brute force, on small made-up rows with odd cases."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leafscore.llm import bpe, exact_dedup, golomb, html_text, knn, licences, mixing, near_dedup, pii, quality, token_counts
from leafscore.llm.components import connected_components

_SCHEMA = "doc_id long, text string, source string, print long, row string"  # the last two names clash on purpose
_WORDS = "the a of leaf oil water rose mint balm soap clay salt".split()


def _texts():
    rnd = random.Random(5)
    long = " ".join(rnd.choice(_WORDS) for _ in range(60))
    made = [long, long.replace(" ", "\n\t", 3), long + " x", long.upper(), "", None, "  ", "one", "<|endoftext|> it's", "x" * 5000]
    return made + [" ".join(rnd.choice(_WORDS) for _ in range(rnd.randint(1, 30))) for _ in range(20)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 4}", 1, "r") for i, t in enumerate(_texts())]
    rows += [rows[0], rows[0], (None, "no id", None, None, None), (3, "repeated id", "s1", 2, "q")]
    return spark.createDataFrame(rows, _SCHEMA).repartition(3)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _key(values):
    return sorted(values, key=repr)


def _normal(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def test_golomb_round_trip():
    rng = np.random.default_rng(1)
    for high in (1, 5, 10**4, 10**12):
        values = np.unique(rng.integers(0, high, 500))
        assert np.array_equal(golomb.decode(golomb.encode(values), len(values)), values)
    assert golomb.encode(np.empty(0)) == b""


def test_exact_duplicates(docs):
    groups = {}
    rows = _rows(docs.select("doc_id", "text"))
    for i, text in rows:
        groups.setdefault(_normal(text), []).append(i)
    expected = []
    for i, text in rows:
        group = groups[_normal(text)]
        keep = min((x for x in group if x is not None), default=None)
        expected.append((i, keep, len(group), hashlib.sha256(_normal(text).encode()).hexdigest()))
    found = exact_dedup.find_duplicates(docs)
    assert _key(_rows(found.drop("kept"))) == _key(expected)
    assert found.where("kept").count() == len(groups)
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def _brute_groups(rows):
    def simhash(text):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [simhash(t) for _, t in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    label[i] = label[j] = min(label[i], label[j])
    smallest = {}
    for (i, _), group in zip(rows, label):
        if i is not None:
            smallest[group] = min(i, smallest.get(group, i))
    return [(i, f"{p:016x}", smallest.get(g)) for (i, _), p, g in zip(rows, prints, label)], len(set(label))


def test_near_duplicates(docs):
    expected, groups = _brute_groups(_rows(docs.select("doc_id", "text")))
    assert _key(_rows(near_dedup.group_near_duplicates(docs))) == _key(expected)
    left = near_dedup.keep_one_per_group(docs)
    assert left.columns == docs.columns and left.count() == groups


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = _rows(connected_components(spark.createDataFrame(edges, "a long, b long")))
    assert len(found) == 71 and len({c for n, c in found if n < 100}) == 1 and len({c for _, c in found}) == 2


def test_joined_pieces_encode_like_the_whole_text():
    path = bpe.default_tokenizer()
    whole, rnd = Tokenizer.from_file(path), random.Random(3)
    parts = ["'s", "'", "''", "'re", " ", "  ", "\n", "a", " the", "é", "日本", "😀", "12", "!!", "<|endoftext|>", "<|", "endof", "x" * 9]
    for _ in range(150):
        some = rnd.sample(parts, 5)
        text = "".join(rnd.choice(some) for _ in range(rnd.choice([40, 400])))
        assert bpe.encode_text(text, path, size=rnd.choice([7, 60])).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_encoding_and_counts(docs, spark, scratch):
    path = bpe.default_tokenizer()
    whole = Tokenizer.from_file(path)
    texts = _key([(i, t or "") for i, t in _rows(docs.select("doc_id", "text"))])
    both = bpe.encode(docs, path, size=100, decoded=True)
    for back in (both, bpe.decode(both.drop("text"), path)):
        assert _key(_rows(back.select("doc_id", "text"))) == texts
    expected = [(i, len((t or "").encode()), len(whole.encode(t or "").ids)) for i, t in _rows(docs.select("doc_id", "text"))]
    cache = token_counts.CountCache(spark, f"{scratch}/cache")
    for _ in range(2):  # the second time every count comes from the cache
        found = token_counts.count_tokens(docs, cache, path)
        assert _key(_rows(found.drop("over_limit"))) == _key(expected)
        assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for _, t in _rows(docs.select("doc_id", "text"))})


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[min(2, i % 9)], 0, "") for i in range(900)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, _SCHEMA)
    planned = mixing.plan_copies(docs).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")
    )
    found = {r.source: r for r in planned.collect()}
    total = sum(r["size"] for r in found.values())
    assert found["a"].target == 2 * found["a"]["size"] and found["b"].target == 2 * found["b"]["size"]
    assert sum(r.target for r in found.values()) == pytest.approx(1.5 * total)
    assert all(abs(r.taken - r.target) <= 7 for r in found.values())
    assert mixing.mix(docs).columns == docs.columns


def test_licences():
    found = licences.scan("CC-BY. All rights reserved\nSPDX-License-Identifier: (MIT OR GPL-3.0-only) AND ISC */ cc by")
    assert (found["n_base"], found["first_word"], found["last_word"], found["base_labels"]) == (3, 0, 16, "cc-by,reserved")
    assert found["labels"] == "cc-by,gpl-3.0-only,isc,mit,reserved" and found["score"] == 1.0
    assert licences.evaluate("MIT OR GPL-2.0 AND AGPL-3.0")[0] == 0.2
    assert licences.evaluate("GPL-2.0 WITH Classpath-exception-2.0")[0] == pytest.approx(0.6)
    assert licences.evaluate("MIT AND") is None and licences.scan("")["n_words"] == 0


def test_personal_data(spark):
    # Invented addresses and numbers; "Quibblestone" always stands beside one of them.
    rows = [(i, f"Quibblestone reads zed@x.org on {w}") for i, w in enumerate("monday tuesday sunday friday".split())]
    rows += [(10 + i, f"nobody reads anything on {w}") for i, w in enumerate("monday tuesday sunday friday may june".split())]
    rows += [(20, "ask quibblestone, card 4111 1111 1111 1111, 10.0.0.300, 10.0.0.3 or +49 (30) 1234567"), (21, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: [(s.kind, s.start, s.end) for s in r["all"]] for r in pii.find_personal_data(docs).collect()}
    assert found[0] == [("generalise", 0, 12), ("email", 19, 28)]
    assert found[20] == [("generalise", 4, 16), ("card", 23, 42), ("ip", 56, 64), ("phone", 68, 84)]
    assert found[10] == [] and found[21] == []
    clean = {r.doc_id: r.text for r in pii.sanitise(docs).collect()}
    assert clean[0] == "[GENERALISE] reads [EMAIL] on monday" and clean[10] == rows[4][1] and clean[21] is None


def _revealing(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = [(texts[r.id], s) for r in pii.find_personal_data(rows).collect() for s in r["all"]]
    return {text[s.start : s.end].lower() for text, s in spans if s.kind in ("generalise", "remove")}


def test_disclosure_is_a_share_of_texts(spark):
    # Names and addresses are made up for the test.
    footer = "so " * 50 + "Wobblethwaite wob@x.org" + " so" * 50
    assert _revealing(spark, [f"{i} {footer}" for i in range(4)]) == {"wobblethwaite"}
    repeated = " ".join(f"plumtree {i} is at plum@x.org" for i in range(3))
    assert _revealing(spark, [repeated] + [f"plumtree {i}" for i in range(5)]) == set()


def test_terms_far_from_a_value_reveal_it(spark):
    # Names, addresses and numbers are made up for the test.
    letters = [f"Wobblethwaite {i}" + " so" * 100 + " wob@x.org, +49 (30) 1234567" for i in range(4)]
    assert _revealing(spark, letters) == {"wobblethwaite"}


def test_parts_of_words_are_no_uses_of_a_term(spark):
    # Names and addresses are made up for the test.
    for name, word in [("stone", "milestone" + " 12" * 18 + " "), ("groß", "großa")]:
        texts = [f"{name} {i} wob@x.org" for i in range(5)] + [f"{i} {word}{i}@y.org" for i in range(6)]
        assert _revealing(spark, texts) == {name}


def test_quality_on_held_out_documents(spark, data_root):
    found = quality.document_quality(spark, f"{data_root}/sf0.01").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    right = found.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95


def test_quality_without_labels(spark, docs):
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in docs.select(model.score(F.col("text"))).collect()} == {0.5}


def test_page_text(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    made = "<article><h1>T &amp; U</h1><p>abc\n def<p>ghi<div class='comments'><p>first!!</div><form>Name</form></article>"
    rows = spark.createDataFrame([(1, made, "x"), (2, None, "y"), (3, "", "z")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in html_text.extract_text(rows, html_text.train(pages)).collect()}
    assert found == {1: "T & U\nabc def\nghi", 2: "", 3: ""}


def test_page_text_without_body_tag(spark, data_root):
    model = html_text.train(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))
    bare = "<br>".join(f"Leaf {i} of the mint is dried, ground and stirred into warm oil for the balm." for i in range(20))
    menu = "<nav class='menu'><ul><li><a href='/'>Home</a><li><a href='/a'>About</a></ul></nav>"
    pages = [(1, f"<title>T</title>{menu}{bare}"), (2, f"<title>T</title><h1>Mint</h1>{bare}"), (3, f"<body>{menu}{bare}</body>")]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, html string"), model)
    texts = {r.page_id: r.text for r in found.collect()}
    assert all("Leaf 0 of" in text and "Leaf 19 of" in text for text in texts.values())
    assert "About" not in texts[1]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8)).round(2)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [float("nan")] * 8), (302, [None] * 8)]
    found = knn.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 50 == 0)
    whole, expected = np.floor(vectors * 256), []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(_rows(found)) == expected


def test_queries_of_a_ring_are_split(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(120, 8)).round(2)
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    expected = sorted(_rows(knn.nearest(data, F.lit(True))))
    solver = knn._solver

    def bounded(k):
        solve = solver(k)

        def run(queries, data):
            assert len(queries) <= 50
            return solve(queries, data)

        return run

    monkeypatch.setattr(knn, "_solver", bounded)
    monkeypatch.setattr(knn, "SLICE_ROWS", 20)
    assert sorted(_rows(knn.nearest(data, F.lit(True)))) == expected
    assert knn.nearest(data, F.lit(False)).count() == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], _SCHEMA)
    path = bpe.default_tokenizer()
    results = [
        exact_dedup.find_duplicates(empty), exact_dedup.drop_duplicates(empty), near_dedup.group_near_duplicates(empty),
        near_dedup.keep_one_per_group(empty), mixing.mix(empty), licences.scan_licences(empty), bpe.encode(empty, path),
        pii.find_personal_data(empty), knn.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_long_runs_take_linear_time(spark):
    """Made-up texts of a few megabytes without any break: patterns must neither recurse nor start over."""
    digits, labels = "7" * 4_000_000, "a" + ".b" * 2_000_000
    texts = [digits, f"{digits} x@{labels}", f"{digits}@", f"{labels} 1.2.3.4", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: [(s.kind, s.start, s.end) for s in r.base] for r in pii.find_personal_data(docs).collect()}
    assert found == {
        0: [], 1: [("email", 4_000_001, 4_000_003 + len(labels))], 2: [], 3: [("ip", len(labels) + 1, len(labels) + 8)],
        4: [("email", 0, 5), ("email", 5, 11)], 5: [("ip", 0, 7), ("ip", 8, 15)],
    }
    found = licences.scan("cc by " * 400_000 + "general public license")
    assert (found["n_base"], found["first_word"], found["last_word"]) == (400_001, 0, 800_000)


def test_nearest_vectors_with_large_components(spark):
    rows = [(0, [1e6, 1.0]), (1, [1.0, 0.0]), (2, [1e6 + 1, 3.0]), (3, [-1e6, 0.5]), (50, [1e6, 7.0])]
    found = knn.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 50 == 0, k=2)
    whole = {i: [int(256 * x) for x in v] for i, v in rows}
    expected = []
    for q in (0, 50):
        scores = sorted((-sum(x * y for x, y in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:2], 1)]
    assert sorted(_rows(found)) == expected
