"""Passage search, phrase mining and token alignment against brute force, on made-up texts with odd cases."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leafscore.llm import alignment, bpe, collocations, decontaminate
from leafscore.llm.phrase_filter import PhraseFilter, shuffle, unshuffle

_SCHEMA = "doc_id long, text string, lang string, n_words string, items string, groups string, _ long, doc int"  # clashing on purpose
_WORDS = "the A of leaf Öl water rose mint é1 soap clay salt".split()


def _sentence(rnd, size):
    return "".join(rnd.choice(_WORDS) + rnd.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "-"]) for _ in range(size))


def _texts():
    rnd = random.Random(3)
    made = ["", None, " \n", "one", "ROSE", "x" * 3000, "▁ odd", "<|endoftext|> it's </s>", "a b   c", "\x00null"]
    return made + [_sentence(rnd, rnd.randint(1, 80)) for _ in range(60)] + [_sentence(rnd, 3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(4)
    rows = [(i, t, rnd.choice(["en", "en", "de", None, "und"]), "n", "i", "g", 1, 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows + rows[:3] + rows[20:22], _SCHEMA).repartition(3)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _plain_words(text):
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text)))


@pytest.fixture(scope="module")
def benchmark(spark, docs):
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    long = [t for t in texts if t and len(_plain_words(t)) > 30]
    rows = [(1, long[0][40:200]), (10, long[1].upper()), (2, long[2][:90]), (3, "rose, MINT"), (4, None), (5, ""), (6, "never seen"), (7, "odd")]
    rows += [rows[0], (11, rows[0][1]), (None, long[3]), (1, "soap soap soap")]
    return spark.createDataFrame(rows, "item_id long, text string")


def _expected_passages(texts, items, window=10):
    grams = defaultdict(set)
    for item, text in items:
        words = [m[0] for m in _plain_words(text)]
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            grams[tuple(words[i : i + size])].add(item)
    result = []
    for text in texts:
        found = _plain_words(text)
        words, hit, owners = [m[0] for m in found], set(), set()
        for size in range(1, window + 1):
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in grams:
                    hit.update(range(i, i + size))
                    owners |= grams[tuple(words[i : i + size])]
        result.append((len(words), hit, sorted(str(o) for o in owners if o is not None), found))
    return result


@pytest.mark.parametrize("limit", [100_000, 40])
def test_benchmark_passages(docs, benchmark, limit):
    rows = decontaminate.find_passages(docs, benchmark, limit=limit).collect()
    expected = _expected_passages([r.text for r in rows], [tuple(r) for r in benchmark.collect()])
    assert any(e[1] for e in expected) and len(rows) == docs.count()
    assert sorted(rows[0].asDict()) == sorted([*docs.columns, "spans"])
    for row, (n, hit, items, found) in zip(rows, expected):
        assert (row.n_words, row["items"]) == (n, items)
        assert {w for s in row.spans for w in range(s.first_word, s.end_word)} == hit
        assert all((s.start, s.end) == (found[s.first_word].start(), found[s.end_word - 1].end()) for s in row.spans)


def test_passages_are_removed(docs, benchmark):
    cut = decontaminate.remove_passages(docs, benchmark, max_share=0.4).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = {i: e for i, e in zip(texts, _expected_passages(texts.values(), [tuple(r) for r in benchmark.collect()]))}
    assert {r.doc_id for r in cut} == {i for i, (n, hit, _, _) in rows.items() if len(hit) <= 0.4 * n}
    for row in cut:
        n, hit, _, _ = rows[row.doc_id]
        assert row.text == texts[row.doc_id] if not hit else len(_plain_words(row.text)) >= n - len(hit) > 0


def test_empty_tables_for_passages(docs, benchmark):
    assert decontaminate.find_passages(docs.limit(0), benchmark).count() == 0
    assert not any(r.spans for r in decontaminate.find_passages(docs, benchmark.limit(0)).collect())


def test_phrase_filter_keeps_every_phrase():
    rng = np.random.default_rng(2)
    for bits in (1, 7, 32):
        words = rng.integers(0, 1 << bits, (3, 500))
        assert np.array_equal(unshuffle(*shuffle(words, bits), bits), words)
        made = PhraseFilter.of(*shuffle(words, bits), np.ones(500, np.int64))
        both = PhraseFilter.merged([made, made])
        edges = np.array([0, 1 << (bits - 1), 1 << bits], np.uint64)
        seen = Counter()
        for i, part in both.ranges(edges):
            first, last = int(edges[i]), int(edges[i + 1])
            if last - first > 1 << 20:
                first, last = int(part.quotient[0]), int(part.quotient[0]) + 1
                part = PhraseFilter(*(x[:1] for x in part))
            again = PhraseFilter.load(*part.stored(first, last, bits), first, bits)
            assert all(np.array_equal(x, y) for x, y in zip(again, part))
            seen.update(dict(zip(map(tuple, unshuffle(part.quotient, part.remainder, bits).T.tolist()), part.count.tolist())))
        truth = Counter(map(tuple, words.T.tolist()))
        assert all(n == 2 * truth[phrase] for phrase, n in seen.items()) and (bits == 32 or len(seen) == len(truth))


def _expected_phrases(rows, min_count, top):
    singles, phrases = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", _lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    phrases[lang or "und", tuple(words[i : i + size])] += 1
    for (lang, phrase), n in phrases.items():
        singles[lang] += n * (len(phrase) == 1)
    found = defaultdict(list)
    for (lang, phrase), a in phrases.items():
        longer = [n for (other, p), n in phrases.items() if other == lang and len(phrase) == 2 and len(p) == 3 and phrase in (p[:2], p[1:]) and n >= min_count]
        if len(phrase) > 1 and a >= min_count and not any(100 * n >= 50 * a for n in longer):
            score, _, left, right = min(
                (10**6 * a * a // (phrases[lang, phrase[:k]] * phrases[lang, phrase[k:]]), k, phrases[lang, phrase[:k]], phrases[lang, phrase[k:]])
                for k in range(1, len(phrase))
            )
            found[lang].append((-score, -a, " ".join(phrase).encode(), left, right))
    return {
        (lang, rank, p.decode(), -a, left, right, singles[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)
    }


def test_phrases(docs):
    rows = [tuple(r) for r in docs.select("text", "lang").collect()]
    expected = _expected_phrases(rows, 5, 40)
    assert len(expected) > 80
    assert {tuple(r) for r in collocations.mine_phrases(docs, min_count=5, top=40).collect()} == expected
    assert collocations.mine_phrases(docs.limit(0)).count() == 0


def _expected_groups(a, b):
    """Groups of (id, bytes) tokens by the places where both kinds end."""
    groups, at = [([], [])], [0, 0]
    a, b = list(a), list(b)
    while a or b:
        side = 0 if a and at[0] <= at[1] else 1
        token, spelled = (a, b)[side].pop(0)
        at[side] += len(spelled)
        groups[-1][side].append(token)
        if at[0] == at[1]:
            groups.append(([], []))
    return groups[:-1]


def test_alignment(docs):
    paths = bpe.default_tokenizer(), alignment.default_piece_tokenizer()
    byte_level, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    byte_level.encode_special_tokens = True
    spelled = alignment.ByteTokens(paths[0]).spelling()
    rows, encoded, counts = [tuple(r) for r in docs.select("doc_id", "text").collect()], [], Counter()
    for _, text in rows:
        a = [(i, spelled[i]) for i in byte_level.encode(f" {text}", add_special_tokens=False).ids] if text else []
        ids = pieces.encode(text) if text else []
        names = [(i, pieces.id_to_piece(i)) for i in ids]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in names]
        if b"".join(x for _, x in b) != f" {text}".encode():
            a, b = [], []
        owners = [[i for i, (_, x) in enumerate(side) for _ in x] for side in (a, b)]
        links = [(a[i][0], b[j][0]) for i, j in sorted(set(zip(*owners)))]
        counts.update(links)
        encoded.append((a, b, links))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = []
    for (doc_id, _), (a, b, links) in zip(rows, encoded):
        groups = _expected_groups(a, b)
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        n_best = sum(counts[link] == best[link[1]] for link in links)
        expected.append((doc_id, len(a), len(b), len(groups), len(links), n_best, sum(counts[link] for link in links), text))
    found = alignment.align(docs, *paths).select("doc_id", *alignment.RESULTS).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert sum(not e[1] for e in expected) >= 3 and alignment.align(docs.limit(0), *paths).count() == 0


def test_registered_jobs(spark, data_root):
    folder = f"{data_root}/odd"
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    passages = decontaminate.contaminated_documents(spark, folder).collect()
    aligned = alignment.aligned_documents(spark, folder).collect()
    assert {r.doc_id for r in passages} == {r.doc_id for r in aligned} == set(documents)
    assert all((r.items_sha256 == hashlib.sha256(b"").hexdigest()) == (r.n_items == 0) for r in passages)
    assert all((r.groups_sha256 == "") == (r.n_a == 0) for r in aligned)
    assert collocations.document_phrases(spark, folder).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
