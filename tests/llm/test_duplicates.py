"""Near duplicates, repeated lines, benchmark copies and fingerprints against brute force."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from listkeeper.llm.components import connected_components
from listkeeper.llm.decontamination import find_contamination, without_contamination
from listkeeper.llm.fingerprints import fingerprint_edits, fingerprint_texts, likeness, sample_codes
from listkeeper.llm.near_duplicates import near_duplicates
from listkeeper.llm.repeated_lines import drop_repeated_lines, laid_out


def words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def edited(rng, text, share):
    return [rng.choice(["new", "other", "thing"]) + str(rng.random())[2:6] if rng.random() < share else w for w in text]


def shingles(text, width):
    parts = (text or "").lower().split()
    return {tuple(parts[i : i + width]) for i in range(max(1, len(parts) - width + 1))} if parts else set()


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 90), (None, 3), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {90: 90, 100: 90}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = words(rng, rng.randint(60, 200))
        texts += [" ".join(edited(rng, base, share)) for share in (0, 0, 0.01, 0.02, 0.03, 0.05, 0.1)]
    texts += [None, "", "  \n", "two words", "Two  WORDS", "one"]
    sets = [shingles(t, 3) for t in texts]
    root = list(range(len(texts)))
    for _ in root:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[r] == r for r in root):
            break
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x")],
                                 "doc_id long, text string, node string")
    rows = near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == dict(enumerate(root))
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in rows if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_go_and_the_first_stays(spark):
    rng = random.Random(6)
    passage = " ".join(words(rng, 70)) + "."
    own = [" ".join(words(rng, 40)) + "." for _ in range(4)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n{passage}\n", own[3], None, "", "short"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, passage, 1)],
                                 "doc_id long, text string, place int")
    got = {r.doc_id: r for r in drop_repeated_lines(docs, count_col="dropped").collect()}
    assert {i: got[i].text for i in (0, 2, 3, 4, 5)} == {i: texts[i] for i in (0, 2, 3, 4, 5)}
    assert got[1].text.startswith(own[2]) and len(got[1].text) < len(own[2]) + 0.3 * len(passage)
    assert got[None].text == passage and got[1].dropped > 0 and got[0].dropped == 0
    assert drop_repeated_lines(docs.limit(0)).columns == docs.columns


def test_repeated_passages_without_marks_are_found_at_any_offset(spark):
    rng = random.Random(11)
    passage = words(rng, 80)
    texts = [" ".join(words(rng, 30 + k) + passage + words(rng, 30)) for k in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got[0] == texts[0]
    assert all(len(texts[k]) - len(got[k]) > 0.5 * len(" ".join(passage)) for k in range(1, 6))


SCRIPTS = {
    "latin": range(0x61, 0x7B), "greek": range(0x3B1, 0x3CA), "cyrillic": range(0x430, 0x450), "arabic": [*range(0x627, 0x63B), *range(0x641, 0x64B)],
    "hindi": range(0x915, 0x93A), "hebrew": range(0x5D0, 0x5EB), "chinese": range(0x4E00, 0x9FA5)}


@pytest.mark.parametrize("script", SCRIPTS)
def test_passages_repeat_at_any_offset_in_every_script(spark, script):
    # Words of random letters, made up for the test; the Chinese text has no spaces.
    rng = random.Random(script)
    gap, lengths = ("", [1]) if script == "chinese" else (" ", range(2, 9))

    def text(n):
        return gap.join("".join(chr(rng.choice(SCRIPTS[script])) for _ in range(rng.choice(lengths))) for _ in range(n))

    passage = text(150)
    texts = [gap.join([text(20 + 7 * k), passage, text(40)]) for k in range(6)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0] == texts[0]
    assert all(0.5 * len(passage) < len(texts[k]) - len(got[k]) <= len(passage) + 60 for k in range(1, 6))


def test_repeated_lines_equal_a_plain_search(spark):
    rng = random.Random(11)
    stock = [" ".join(words(rng, rng.randrange(1, 20))) + rng.choice([".", "\n", ", ", "\n\n"]) for _ in range(40)]
    rows = []
    for i in range(60):
        start = rng.randrange(30)
        rows.append((i, "".join(stock[start : start + rng.randrange(1, 9)]) + "".join(rng.choices(stock, k=3))))
    docs = spark.createDataFrame([*rows, (70, ""), (71, None), (None, rows[0][1])], "doc_id long, text string")
    lines = {r.doc_id: r.lines for r in docs.select("doc_id", laid_out(docs["text"]).alias("lines")).collect()}
    seen, want = set(), {None: rows[0][1], 71: None, 70: ""}
    for i, text in rows:
        assert "".join(lines[i]) == text
        covered = set()
        for at in range(len(lines[i]) - 2):
            window = tuple(line.rstrip().strip(" ") for line in lines[i][at : at + 3])
            if sum(len(line.encode()) for line in window) >= 60:
                covered |= {at, at + 1, at + 2} if window in seen else set()
                seen.add(window)
        want[i] = "".join(line for k, line in enumerate(lines[i]) if k not in covered)
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == want


def test_benchmark_copies_are_found_even_when_edited(spark):
    rng = random.Random(7)
    items = [words(rng, 40) for _ in range(6)]
    texts = [" ".join(words(rng, 100) + edited(rng, item, share) + words(rng, 100))
             for item, share in zip(items, (0, 0, 0.05, 0.1, 0.15, 0.15), strict=True)]
    texts += [" ".join(words(rng, 200)) for _ in range(5)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "the"), (None, "a b c d e")],
                                  "item_id long, text string")
    found = find_contamination(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(6)}
    exact = next(r for r in found if r.doc_id == 0)
    assert (exact.score, exact.first_word, exact.last_word) == (1.0, 100, 139)
    assert sorted(r.doc_id for r in without_contamination(docs, bench).collect()) == list(range(6, len(texts)))
    assert find_contamination(docs, bench.limit(0)).count() == 0


def test_short_benchmark_items_are_found_with_every_fifth_word_replaced(spark):
    rng = random.Random(9)
    items = [[f"{w}{i}" for i, w in enumerate(words(rng, 15))] for _ in range(4)]
    copies = [["new" if i % 5 == 4 else w for i, w in enumerate(item)] for item in items]
    docs = spark.createDataFrame([(i, " ".join(words(rng, 50) + copy + words(rng, 50))) for i, copy in enumerate(copies)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = find_contamination(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(4)}
    assert without_contamination(docs, bench).count() == 0


def test_fingerprints_estimate_weighted_similarity(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, 300)) for _ in range(40)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(fingerprint_edits(docs).collect(), key=lambda r: -r.doc_id)
    assert [r.doc_id for r in rows] == list(range(41, -1, -1))
    assert 0.42 < np.mean([r.near_edited for r in rows if r.n_chars]) < 0.58
    assert max(r.near_next for r in rows if r.n_chars) < 0.1 and rows[0].near_next == 1.0
    twice = fingerprint_texts(spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, "c b a")], "doc_id long, text string"))
    a, b, c = (r.fingerprint for r in sorted(twice.collect()))
    assert a == b != c
    assert fingerprint_edits(docs.limit(0)).count() == 0


def test_fingerprints_of_long_unrelated_texts_differ():
    texts = [" ".join(f"{side}{i}" for i in range(100_000)) for side in "ab"]
    codes = sample_codes(pa.array([*texts, texts[0] + " " + texts[1]]))
    assert likeness(codes[0], codes[1]) < 0.05
    assert 0.35 < likeness(codes[0], codes[2]) < 0.65


def test_fingerprints_weigh_repeated_terms():
    rng = np.random.default_rng(10)
    near, true = [], []
    for k in range(60):
        counts = rng.integers(0, 9, (2, 80))
        texts = [" . ".join(f"x{k}_{i} y" for i in np.repeat(np.arange(80), c)) for c in counts]
        pairs = [Counter(pairwise(t.split())) for t in texts]
        true.append((pairs[0] & pairs[1]).total() / (pairs[0] | pairs[1]).total())
        near.append(likeness(*sample_codes(pa.array(texts))))
    assert abs(np.mean(near) - np.mean(true)) < 0.03
