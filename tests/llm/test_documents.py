"""Document operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken

from gridscout.llm import byte_bpe, decontaminate, exact_copies, minhash, suffixes, surrogates, token_counts, toxicity

SCHEMA = "doc_id long, text string, kept string, n_words int, to int"  # with names that clash with results


def _texts():
    """Invented prose with copies, near copies, shared passages, odd characters and empty rows."""
    rnd = random.Random(11)
    word = lambda: "".join(rnd.choice("abcdeéо") for _ in range(rnd.randint(1, 6)))
    vocabulary = [word() for _ in range(60)]
    prose = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    texts = [prose(rnd.randint(1, 150)) for _ in range(40)]
    passage = prose(60)
    texts += [prose(20) + " " + passage + "\n" + prose(30) for _ in range(5)]
    for t in texts[:12]:
        words = t.split()
        words[len(words) // 2] = "changed"
        texts += [t, t.replace(" ", "\n  "), " ".join(words)]
    return texts + [None, "", " \t\n", "one", "ONE", "one one one", "ab" * 3000, "日本語のテキスト😀 don't", "<s> x </s>", "\x00"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(_texts())]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def test_exact_copies(docs, texts, empty):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_copies.exact_copies(docs).collect()} == want
    assert exact_copies.exact_copies(empty).count() == 0
    kept = exact_copies.without_exact_copies(docs)
    assert kept.count() == len(groups) and sorted(kept.columns) == sorted(docs.columns)


def test_exact_copies_without_ids(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "ab"), (3, "ab"), (3, "ab")], "doc_id long, text string")
    assert {r.keep_id for r in exact_copies.exact_copies(df).collect()} == {None}
    assert exact_copies.without_exact_copies(df).filter("doc_id IS NULL").count() == 2


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, texts, empty, size):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(t))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:  # spread the least id over all links
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    want = {(i, len(sets[i]), group[i], group[i] == i) for i in sets}
    assert {tuple(r) for r in minhash.near_duplicates(docs, shingle_words=size).collect()} == want
    assert minhash.near_duplicates(empty).count() == 0


def test_dense_group_keeps_every_link(spark):
    """Many texts near the threshold of each other, so that no single centre joins all."""
    rnd = random.Random(3)
    base = [f"w{k}" for k in range(60)]
    rows = []
    for i in range(150):
        words = list(base)
        for k in rnd.sample(range(60), rnd.randint(0, 7)):
            words[k] = f"x{i}-{k}"
        rows.append((i, " ".join(words)))
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in rows}
    group = {i: i for i in sets}
    for _ in range(4):
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == group


def test_parities_never_exceed_the_difference(spark):
    rnd = np.random.default_rng(5)
    rows, want = [], []
    for n, only_one, only_two in [(0, 1, 2), (250, 3, 20), (200, 0, 90), (900, 100, 300), (4000, 0, 96), (5, 5, 5), (100, 0, 2000)]:
        both, one, two = (rnd.integers(0, 2**64, k, np.uint64) for k in (n, only_one, only_two))
        rows.append([minhash.parity(np.sort(np.concatenate([both, x]))).tolist() for x in (one, two)])
        want.append(only_one + only_two)
    table = spark.createDataFrame(rows, "a array<long>, b array<long>")
    found = [r[0] for r in table.selectExpr(minhash._parities_differ("a", "b")).collect()]
    assert found[-1] is None  # lengths too far apart to compare
    for differ, most in zip(found[:-1], want):
        assert 0.7 * most <= differ <= most


def test_contamination(spark, docs, texts, empty, monkeypatch):
    items = [("b", " ".join((texts[41] or "").split()[22:60])), ("a", "one"), ("10", texts[5]), ("n", None), ("e", "--"), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    phrases = defaultdict(set)
    for item, t in items:
        w = split(t)
        for k in range(max(1, len(w) - 9) if w and item else 0):
            phrases[tuple(w[k:k + 10])].add(item)
    want = set()
    for i, t in texts.items():
        w, hit, found = split(t), set(), set()
        for phrase, owners in phrases.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k:k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found |= owners
        want.add((i, len(w), len(hit), tuple(sorted(found))))
    for pass_words in (decontaminate.PASS_WORDS, 20):  # in one pass and in several
        monkeypatch.setattr(decontaminate, "PASS_WORDS", pass_words)
        rows = decontaminate.find_contamination(docs, benchmark).collect()
        assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in rows} == want
        for r in rows:
            raw = (r.text or "").encode()
            assert sum(len(split(raw[s.start:s.end].decode())) for s in r.spans) == r.n_hit
    assert decontaminate.find_contamination(empty, benchmark).count() == 0
    assert decontaminate.without_contamination(docs, benchmark.limit(0)).count() == len(texts)


def test_clashing_columns_stay_as_they_are(spark):
    """Columns named like those that the stages work with pass through every one of them."""
    names = ["score", "n_hit", "_marks", "marks", "text_key", "later", "row", "spans", "items", "n_words", "kept", "label"]
    rows = [(k, f"some plain words {k}", *[f"{n}{k}" for n in names]) for k in range(5)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{n} string" for n in names]]))
    benchmark = spark.createDataFrame([("a", "nothing of this")], "item_id string, text string")
    labels = spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int")
    for kept in (toxicity.without_toxic(docs, labels), exact_copies.without_exact_copies(docs),
                 minhash.without_near_duplicates(docs), decontaminate.without_contamination(docs, benchmark)):
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows
    safe = surrogates.replace_personal_data(docs, b"test key", to="row")
    assert {(r.doc_id, r.row, r.text_key, r.later) for r in safe.collect()} == {
        (k, f"some plain words {k}", f"text_key{k}", f"later{k}") for k in range(5)}


def test_repeated_passages(docs, texts, empty):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(raw[p:p + 100])
        want[i] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(raw, gone) if not g))
    for rows in (suffixes.remove_repeats(docs), suffixes.remove_repeats(docs, most_stretches=1),
                 suffixes.remove_repeats(docs.union(docs.filter("doc_id % 3 = 0")))):
        assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in rows.collect()} == want
    assert suffixes.remove_repeats(empty).count() == 0


def test_suffix_array():
    rnd = random.Random(2)
    for _ in range(500):
        x = [rnd.randint(1, rnd.choice([1, 2, 100])) for _ in range(rnd.randint(0, 25))]
        assert suffixes.suffix_array(suffixes.np.array(x, "int64")).tolist() == sorted(range(len(x)), key=lambda i: x[i:])


def test_token_counts(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(docs, path, to="to").collect()
    assert {r.doc_id: r.to for r in rows} == {i: len(model.encode(t or "")) for i, t in texts.items()}
    assert token_counts.count_tokens(empty, path).count() == 0
    nothing = docs.filter("text IS NULL OR text = ''")
    assert {r.to for r in token_counts.count_tokens(nothing, path, to="to").collect()} == {0}
    # a later slice of a task without a new word
    again = docs.sparkSession.createDataFrame([(k, "same words") for k in range(1200)], "doc_id long, text string").coalesce(1)
    assert {r.n_tokens for r in token_counts.count_tokens(again, path).collect()} == {len(model.encode("same words"))}


def test_byte_bpe_in_bounded_stretches(monkeypatch):
    """Long texts in stretches and a store of merged pieces that overflows give the same ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        lines = file.read()
    model = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.Vocabulary(lines).ranks, special_tokens={})
    texts = [t or "" for t in _texts()]
    monkeypatch.setattr(byte_bpe, "PIECE_CHARS", 50)
    monkeypatch.setattr(byte_bpe, "KEPT_BYTES", 500)
    vocabulary, found = byte_bpe.Vocabulary(lines), []
    for part in [texts, *([t] for t in texts)]:
        for ids, counts in vocabulary.encode(byte_bpe.pa.array(part, byte_bpe.pa.large_string())):
            found += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [model.encode_ordinary(t) for t in texts] * 2


def test_byte_bpe_round_trip(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_bpe.Vocabulary(file.read()).ranks
    model = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path, to="to"), path, ids_col="to").collect()
    assert {r.doc_id: r.to for r in rows} == {i: model.encode_ordinary(t or "") for i, t in texts.items()}
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in texts.items()}
    assert byte_bpe.encode(empty, path).count() == 0
