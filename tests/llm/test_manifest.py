"""The dataset manifest against a plain tree of digests, on small rows made up for the tests."""

import hashlib
import random

from gridscout.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, digest string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The root, and for each node the siblings left and right of it and of its parents."""
    paths, own = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k, members in enumerate(own):
            run = k - k % 3
            for member in members:
                paths[member].append((nodes[run:k], nodes[k + 1:run + 3]))
        own = [sum(own[k:k + 3], []) for k in range(0, len(nodes), 3)]
        nodes = [_hash(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def _expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        held = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r[:5])))
        trees[name] = held, *_tree([_leaf(*r[:5]) for r in held])
    root, top = _tree([trees[name][1] for name in names])
    out = []
    for name, above in zip(names, top):
        for row, path in zip(trees[name][0], trees[name][2]):
            path, now = path + above, _leaf(*row[:4], row[5])
            for left, right in path:
                now = _hash(*left, now, *right)
            out.append((row[0], _leaf(*row[:5]), trees[name][1], root, _hash(*["".join(a + b) for a, b in path]), now, now == root))
    return sorted(out, key=str)


def _check(spark, rows):
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), received={"text": "received"}).collect()
    assert sorted(map(tuple, found), key=str) == _expected(rows)


def test_manifest(spark):
    """One source of more than two parts, a lone leaf, null and odd sources, altered texts, repeated rows."""
    rnd = random.Random(6)
    text = lambda: rnd.choice([None, "", "a\nb", "ü" * rnd.randint(1, 9), "plain"])
    rows = []
    for k in range(1700):
        source = rnd.choice([None, "", "é", "z"]) if k % 10 == 0 else "big"
        rows.append((k, source, rnd.choice([None, "en"]), rnd.choice([None, k]), t := text(), t and t.replace("\n", ""), "clash"))
    _check(spark, rows + [(9000, "alone", None, None, "x", "x", None), rows[3], rows[3], (None, "big", None, 1, "y", "z", None)])
    _check(spark, rows[:1])
    _check(spark, [r for r in rows if r[1] == "big"][:730])
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_folding_resumes_the_state_before_a_slot():
    digests = [_hash(str(k)) for k in range(50)]
    tree = merkle.MidstateTree(digests)
    assert tree.top == _tree(digests)[0]
    for k in (0, 1, 26, 48, 49):
        assert tree.fold(k, digests[k]) == tree.top
        assert tree.fold(k, "new") == _tree([*digests[:k], "new", *digests[k + 1:]])[0]
