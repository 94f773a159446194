"""Manifests, URL rules and vector clusters against plain Python versions, odd rows included."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from listkeeper.llm.centroids import VantageTree, cluster_vectors
from listkeeper.llm.manifest import audit_copies
from listkeeper.llm.url_filters import build_cascade, judge_urls


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def parents(nodes, fanout):
    return [sha("".join(nodes[k : k + fanout])) for k in range(0, len(nodes), fanout)]


def proof(nodes, at, fanout):
    """The top of a tree, and the left and right siblings on the way up from one leaf."""
    path = []
    while len(nodes) > 1:
        start = at // fanout * fanout
        run = nodes[start : start + fanout]
        path.append(("".join(run[: at - start]), "".join(run[at - start + 1 :])))
        nodes, at = parents(nodes, fanout), at // fanout
    return nodes[0], path


def manifest_rows(rows, fanout, tampered):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    tops = [proof([leaf(r) for r in groups[n]], 0, fanout)[0] for n in names]
    for at, name in enumerate(names):
        root, upper = proof(tops, at, fanout)
        digests = [leaf(r) for r in groups[name]]
        for place, row in enumerate(groups[name]):
            subroot, path = proof(digests, place, fanout)
            path += upper
            back = leaf(tampered(row))
            for left, right in path:
                back = sha(left + back + right)
            yield (row[0], digests[place], subroot, root, sha("".join(a + b for a, b in path)), back, back == root)


@pytest.mark.parametrize(("fanout", "levels"), [(2, 2), (3, 1), (2, 12)])
def test_manifest_equals_a_plain_one(spark, fanout, levels):
    rows = [(i, "web", ["de", "en", None, "zz"][min(i % 5, 3)], i, "é" * (i % 4)) for i in range(60)]
    rows += [(7, "web", "en", 7, "again"), (8, None, "en", None, None), (8, None, "en", None, None),
             (None, "web", "en", 1, "no id"), (99, "web", "one", 5, "x" * 100_000), (100, "", "", 0, "")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, digest string")
    got = audit_copies(docs, {"n_chars": F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))},
                       fanout, levels)
    want = manifest_rows(rows, fanout, lambda r: (*r[:3], r[3] + (r[0] is not None and r[0] % 3 == 0), r[4])
                         if r[3] is not None else r)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_manifest_of_nothing_and_of_one_row(spark):
    docs = spark.createDataFrame([(1, "a", None, 1, "x")], "doc_id int, source string, lang string, n_chars int, text string")
    assert audit_copies(docs.limit(0), {}).count() == 0
    only = audit_copies(docs, {}).first()
    assert only.verified and only.leaf == only.subroot == only.root and only.proof_sha256 == sha("")


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net": "block", "Shop.org/a": "block"}


def judged(url):
    """Host, path, rule and verdict by trying every rule."""
    rest = (url or "").partition("://")[2]
    host = rest[: min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
    path = rest[len(host) :]
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = []
    for rule, verdict in RULES.items():
        own, slash, start = rule.partition("/")
        own = own.lower()
        if f".{host}".endswith(f".{own}") and path.startswith(slash + start):
            fitting.append((len(rule), own + slash + start, verdict))
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


@pytest.mark.parametrize("max_bytes", [64 << 20, 16])
def test_url_verdicts_equal_trying_every_rule(spark, max_bytes):
    urls = [None, "", "no host", "http://", "https://com", "https://com/", "http://a.COM/x?y=/en/", "http://example.com/en/1",
            "http://www.example.com/en/", "http://x.www.example.com/en/#a", "http://notexample.com/en/", "http://net?x",
            "http://a.net#/", "ftp://shop.org/ab", "http://shop.org/b/a", "http://ÀB.com/é", "http://" + "a." * 30_000 + "com/en/",
            "http://example.com/en/" + "y" * 100_000, "http://a.com://b/"]
    pages = spark.createDataFrame([(i % 15, u, "x") for i, u in enumerate(urls + urls[:3])], "page_id long, url string, rule string")
    rules = spark.createDataFrame([*RULES.items(), (None, "block"), ("com/", None)], "rule string, verdict string")
    got = judge_urls(pages, rules, max_bytes=max_bytes)
    want = [(i % 15, *judged(u)) for i, u in enumerate(urls + urls[:3])]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def test_a_cascade_is_exact_for_its_universe(spark):
    keys = spark.range(30_000).select(F.col("id").cast("string").alias("key"))
    listed = keys.where("key % 7 = 0")
    cascade = build_cascade(listed, keys.unionByName(keys.limit(10)))
    assert len(cascade.levels) > 1
    asked = keys.select("key", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")).toPandas()
    found = cascade.holds(asked["a"].to_numpy(), asked["b"].to_numpy())
    assert (found == (asked["key"].astype(int) % 7 == 0)).all()


def test_the_tree_finds_the_nearest_centroid():
    rng = np.random.default_rng(5)
    for count in (1, 2, 3, 8, 60):
        centroids = rng.integers(-4, 5, (count, 3))
        vectors = rng.integers(-6, 7, (500, 3))
        squares = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest, distance = VantageTree.over(centroids).nearest(vectors)
        assert (nearest == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()


def test_clusters_equal_plain_k_means(spark):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(200)]
    rows += [(i, [0.25, 0.5, -0.5, 0.0]) for i in range(200, 260)]
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [math.nan] * 4),
           (905, [math.inf, 0.0, 0.0, 0.0]), (906, [1e30, 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, cluster int")
    cells = np.array([[math.floor(1024 * x) for x in v] for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: sha(f"3:{rows[i][0]}"))
    centroids = cells[order[:5]]
    for turn in range(5):
        squares = ((cells[:, None] - centroids) ** 2).sum(axis=2)
        cluster = squares.argmin(axis=1)
        if turn < 4:
            centroids = np.array([cells[cluster == k].sum(axis=0) // max(1, (cluster == k).sum()) if (cluster == k).any()
                                  else centroids[k] for k in range(5)])
    least = squares.min(axis=1)
    want = {rows[i][0]: (cluster[i], least[i], least[cluster == cluster[i]].sum(), least.sum(),
                         sha(",".join(map(str, centroids[cluster[i]])))) for i in range(len(rows))}
    got = cluster_vectors(vectors, clusters=5, rounds=4, size=4)
    assert {r.vec_id: tuple(r)[1:] for r in got.collect()} == want
    assert cluster_vectors(vectors.where("vec_id >= 900"), size=4).count() == 0
    few = cluster_vectors(vectors.where("vec_id < 2"), size=4).collect()
    assert len(few) == 2 and all(r.distance == 0 for r in few)
