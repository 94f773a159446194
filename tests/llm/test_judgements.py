"""Secrets, languages, toxicity and quality sampling on small invented texts.

All credentials, insults and sentences here are made up for the tests.
"""

import hashlib
import random
import re
import string

import numpy as np

from listkeeper.llm.importance import bucket_counts, importance_sample
from listkeeper.llm.languages import fit_languages, identify_languages
from listkeeper.llm.secret_scan import find_secrets, secret_digests
from listkeeper.llm.toxicity import fit_toxicity, score_toxicity, without_toxic

ENGLISH = "the and of to with that this from have when which other people water house under letter morning".split()
SPANISH = "el la los que para con una este cuando otro gente agua casa bajo carta mañana desde también".split()
INSULTS = ["blorgface", "zwankling", "krumpwit"]


def sentence(rng, words, n=40):
    return " ".join(rng.choice(words) for _ in range(n)) + "."


def test_secrets_are_placed_by_code_point(spark):
    rng = random.Random(1)
    blob = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(64))
    texts = ["ñ🙂 password=abc123def, token: ab", "key AKIA" + "Q7" * 10, "x " + "0a9f" * 7 + " y", f"see {blob} there",
             "secret=token: longenough", "", None, "id 1111111111111111111111111111"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.found) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert all(texts[i][a:b] == found for i, spans in got.items() for _, a, b, found in spans)
    assert [(k, a) for k, a, *_ in got[0]] == [("assign", 3)]
    assert [k for k, *_ in got[1]] == ["access"] and [k for k, *_ in got[2]] == ["hex"]
    assert got[3] == [("random", 4, 68, blob)]
    assert got[4] == [] and got[5] == [] and got[6] == []
    assert find_secrets(docs.limit(0)).count() == 0


def plain_spans(text):
    """Known forms by Python's ``re``, by start and then by kind."""
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_known_forms_equal_regular_expressions(spark):
    # Random pieces of credentials, made up for the test.
    rng = random.Random(14)
    pieces = ["password", "Token", "api_key", "APIKEY", "=", ": ", "'", '"', " ", "ñ🙂", "AKIA", "Q7X" * 6, "0a9f" * 7, "abcdef12", "-", "x", "\n"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(400)]
    texts += [texts[0], " ".join(f"{rng.getrandbits(160):040x}" for _ in range(16_000))]
    got = secret_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    for row in got:
        known = plain_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(known.encode()).hexdigest(), texts[row.doc_id][:300]
        assert ",".join(s for s in row.spans.split(",") if not s.startswith("random")) == known


def test_ordinary_tokens_stay_ordinary_among_many_keys(spark):
    # The keys are made up for the test.
    rng = random.Random(12)
    keys = ["".join(rng.choice(string.ascii_letters + string.digits) for _ in range(39)) + "7" for _ in range(95)]
    plain = [c * 38 + "Z1" for c in "ghijk"]
    docs = spark.createDataFrame(list(enumerate(keys + plain)), "doc_id long, text string")
    found = {r.doc_id for r in find_secrets(docs).collect() if r.secrets}
    assert len(found & set(range(95))) >= 90 and not found & set(range(95, 100))


def test_keys_of_letters_are_told_from_long_words(spark):
    # The keys are made up for the test.
    rng = random.Random(13)
    keys = ["".join(rng.choice(letters) for _ in range(40))
            for letters in (string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters) for _ in range(10)]
    long_words = ["internationalization", "counterrevolutionaries", "Donaudampfschifffahrtsgesellschaft",
                  "anticonstitutionnellement", "-" * 30]
    docs = spark.createDataFrame(list(enumerate(keys + long_words)), "doc_id long, text string")
    found = {r.doc_id for r in find_secrets(docs).collect() if r.secrets}
    assert len(found & set(range(30))) >= 28 and not found & set(range(30, 35))


def test_languages_back_off_to_parts_of_words(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, ENGLISH if i % 2 else SPANISH), "en" if i % 2 else "es") for i in range(80)]
    train = spark.createDataFrame(rows + [(900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string")
    model = fit_languages(train)
    odd = spark.createDataFrame([(1, "THAT house"), (2, "cartas"), (3, "123 !"), (4, None), (5, ""), (6, "mornings")],
                                "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(odd, model).collect()}
    assert got == {1: "en", 2: "es", 3: "und", 4: "und", 5: "und", 6: "en"}
    assert identify_languages(odd, fit_languages(train.limit(0))).where("lang_pred <> 'und'").count() == 0


def toxic_rows(rng, count):
    rows = []
    for i in range(count):
        words = sentence(rng, ENGLISH, 60).split()
        if i % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_toxicity_holds_out_and_tolerates_inserted_characters(spark):
    rows = toxic_rows(random.Random(3), 300)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.where("doc_id < 200"), docs.where("doc_id < 200").select("doc_id", "toxic"))
    scored = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert all((scored[i] >= 0.7) == bool(toxic) for i, _, toxic in rows if i >= 200)
    odd = spark.createDataFrame([(1, "the b.l.o.r.g.f.a.c.e and zwank_ling krump-wit house", "a"), (2, None, "a"), (3, "", "a"),
                                 (4, "the water", "a")], "doc_id long, text string, score string")
    assert sorted(r.doc_id for r in without_toxic(odd, model).collect()) == [2, 3, 4]
    untrained = fit_toxicity(docs, docs.limit(0).select("doc_id", "toxic"))
    assert without_toxic(docs, untrained).count() == len(rows)


DISGUISES = {
    "plain": lambda w, rng: w,
    "doubled": lambda w, rng: w[:4] + w[3:],
    "inserted": lambda w, rng: w[:3] + rng.choice("aeiou") + w[3:],
    "starred": lambda w, rng: w[:3] + "*" + w[4:],
    "digits": lambda w, rng: w.translate(str.maketrans("oiea", "0134")),
    "apart": lambda w, rng: " ".join(w),
}


def test_disguised_insults_are_caught_though_labels_are_wrong(spark):
    # Texts and insults are made up for the test; a tenth of the toxic texts are labelled clean.
    rng = random.Random(6)
    rows = [(i, text, toxic if rng.random() > 0.1 else 0) for i, text, toxic in toxic_rows(rng, 600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    clean = [text for _, text, toxic in toxic_rows(rng, 300) if not toxic]

    def flagged(texts):
        scored = score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
        return scored.where("score >= 0.7").count() / len(texts)

    assert flagged(clean) <= 0.05
    for name, disguise in DISGUISES.items():
        insults = [" ".join(disguise(w, rng) for w in rng.sample(INSULTS, 3)) for _ in clean]
        assert flagged([f"{text} {insult} the end" for text, insult in zip(clean, insults, strict=True)]) >= 0.8, name


def test_toxicity_takes_very_long_texts(spark):
    rows = toxic_rows(random.Random(7), 200)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    long_texts = spark.createDataFrame([(1, "the water " * 100_000), (2, "a " * 100_000), (2, "x" * 1_000_000), (None, "@ $ !")],
                                       "doc_id long, text string")
    assert score_toxicity(long_texts, model).count() == 4


def test_sampling_prefers_text_like_the_good(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, ENGLISH) if i % 5 else re.sub("[aeiou]", "!", sentence(rng, SPANISH))) for i in range(500)]
    docs = spark.createDataFrame(rows + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(100)], "doc_id long, quality int")
    got = importance_sample(docs, labels).collect()
    kept = {r.doc_id for r in got if r.kept}
    assert len(got) == 501 and 395 <= len(kept) <= 406
    assert sum(1 for i in kept if i is not None and i % 5) > 385
    assert importance_sample(docs.limit(0), labels).count() == 0


def test_the_sample_moves_towards_the_good_text(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        good = rng.random()
        words = [rng.choice(ENGLISH if rng.random() < good else SPANISH) for _ in range(rng.choice([5, 40, 400]))]
        rows.append((i, " ".join(words), int(good > 0.8)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")

    def shares(frame):
        counts = bucket_counts(frame) + 0.5
        return counts / counts.sum()

    def distance(frame):
        return (target * np.log(target / shares(frame))).sum()

    target = shares(docs.where("quality = 1"))
    apart = [distance(docs)]
    for share in (0.8, 0.5):
        sample = importance_sample(docs, docs.where("doc_id < 300").select("doc_id", "quality"), share).where("kept")
        apart.append(distance(docs.join(sample.select("doc_id"), "doc_id")))
    assert apart[0] > 1.5 * apart[1] > 2 * apart[2]
    long_text = spark.createDataFrame([(1, "the water " * 200_000), (2, ""), (2, None)], "doc_id long, text string")
    weights = {r.doc_id: r.log_weight for r in importance_sample(long_text, docs.select("doc_id", "quality")).collect()}
    assert weights[2] == 0.0
