"""Toxicity scores from a string-kernel support vector machine.

Words are compared by the characters they share in order, gaps allowed: every
three characters that follow each other within five places count, less the more
they are spread out. An insult with a character inserted, left out or appended
thus stays close to the plain one. The kernel is approximated from a few hundred
landmark words, and the support vector machine on top of them folds back into
one weight per three characters, so that scoring a text is a table lookup.
Digits and signs that stand for a letter count as that letter, and letters
written apart as one word.

Labels belong to whole documents and some are wrong, so training looks for words
that are much likelier in toxic documents than in clean ones: it alternates
between fitting the machine and choosing, in each toxic document, the words that
the machine finds worst. The machine and the final score also learn from altered
spellings of these words, and of clean ones, so that a disguise neither hides an
insult nor gives one away.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listkeeper.llm.corpus import id_and_text
from listkeeper.llm.hashing import text_bytes, word_spans
from listkeeper.llm.samples import labelled_sample

_CLASSES = 64
_EDGE = 63
_DECAY = 0.6
#: A word's weight sum is divided by this power of its length.
_LENGTH_POWER = 0.3
#: How many of its worst words speak for a text.
_WORST = 4
_ROWS_AT_ONCE = 256
_BLANK = re.compile(r"[ \t-\r]+")
#: Characters that are read as a letter; ``l`` shares its sign with ``i``.
_LOOK_ALIKES = {"0": "o", "1": "i", "l": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "i"}
#: Of these, those that are punctuation unless a letter follows them.
_SIGNS = "@$!|"
#: A word is suspect if it is this many times likelier in toxic texts (natural logarithm).
_SUSPECT = 1.4
#: Words seen in fewer texts than about this many are too rare to be told likelier.
_RARE = 2.5
#: Places of the second and third character after the first, within five places.
_SPREADS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]


def _character_classes() -> np.ndarray:
    """Letters keep their identity whatever their case; punctuation is only a gap."""
    classes = np.zeros(256, np.int32)
    for i in range(26):
        classes[[65 + i, 97 + i]] = 1 + i
    classes[48:58] = 27
    classes[128:] = 28 + np.arange(128) % 35
    for sign, letter in _LOOK_ALIKES.items():
        classes[[ord(sign), ord(sign.upper())]] = classes[ord(letter)]
    classes[[0x20, *range(0x09, 0x0E)]] = _EDGE
    return classes


_CLASS_OF = _character_classes()
_IS_SIGN = np.zeros(256, bool)
_IS_SIGN[[ord(c) for c in _SIGNS]] = True


@dataclass
class _Words:
    """The letters of every word of a column between two edges, other characters left out."""

    line: np.ndarray
    owner: np.ndarray
    norms: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> _Words:
        data, offsets = text_bytes(column)
        starts, _, rows = word_spans(data, offsets)
        classes = _CLASS_OF[data]
        letter = (classes > 0) & (classes < _EDGE)
        followed = np.zeros(len(data), bool)
        followed[:-1] = letter[1:]
        kept = np.flatnonzero(letter & (followed | ~_IS_SIGN[data]))
        flags = np.zeros(len(data), np.int32)
        flags[starts] = 1
        word = np.cumsum(flags, dtype=np.int32)[kept] - 1
        lengths = np.bincount(word, minlength=len(starts))
        # Single letters in a row are one word written apart.
        goes_on = np.zeros(len(starts), bool)
        goes_on[1:] = (lengths[1:] == 1) & (lengths[:-1] == 1)
        goes_on[rows[:-1][rows[:-1] < len(starts)]] = False
        number = np.cumsum(~goes_on) - 1
        word = number[word].astype(np.int32)
        rows = np.concatenate([[0], np.cumsum(~goes_on)])[rows]
        starts = starts[~goes_on]
        lengths = np.bincount(word, minlength=len(starts))
        owner = np.concatenate([np.repeat(np.arange(len(starts), dtype=np.int32), lengths + 2), np.full(4, -1, np.int32)])
        line = np.full(len(owner), _EDGE, np.int32)
        line[np.arange(len(kept)) + 2 * word + 1] = classes[kept]
        return cls(line, owner, np.maximum(lengths, 1) ** _LENGTH_POWER, rows)

    def triples(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each spread: code of every triple within a word, its word and its weight."""
        count = len(self.line) - 4
        for second, third in _SPREADS:
            valid = np.flatnonzero(self.owner[:count] == self.owner[third : third + count])
            codes = (self.line[valid] * _CLASSES + self.line[valid + second]) * _CLASSES + self.line[valid + third]
            yield codes, self.owner[valid], _DECAY ** (third - 2)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The weight sum of every word over its length's norm."""
        out = np.zeros(len(self.norms))
        for codes, words, decay in self.triples():
            out += np.bincount(words, weights[codes], len(out)) * decay
        return out / self.norms


def _word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    return _Words.of(pa.array(words, pa.large_string())).scores(weights)


@dataclass
class ToxicityModel:
    """One weight per three characters, and the weight of a text's worst words."""

    weights: np.ndarray
    bias: float
    places: np.ndarray
    middle: float

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.worst(column) @ self.places + self.middle, -30, 30)))

    def worst(self, column: pa.Array) -> np.ndarray:
        """Margins of each text's worst words, worst first; -2 where it has no more words."""
        words = _Words.of(column)
        margins = np.clip(words.scores(self.weights) + self.bias, -2.0, 2.0)
        out = np.full((len(words.rows) - 1, _WORST), -2.0)
        for row, (start, end) in enumerate(zip(words.rows[:-1], words.rows[1:], strict=True)):
            own = margins[start:end]
            if len(own) > _WORST:
                own = np.partition(own, len(own) - _WORST)[-_WORST:]
            out[row, : len(own)] = -np.sort(-own)
        return out


def _fit_machine(words: list[str], toxic: np.ndarray, landmarks: list[str]) -> tuple[np.ndarray, float]:
    """Squared-hinge support vector machine on the landmark approximation of the kernel."""
    used = np.unique(np.concatenate([c for c, *_ in _Words.of(pa.array(landmarks, pa.large_string())).triples()]))
    column_of = np.full(_CLASSES**3, -1)
    column_of[used] = np.arange(len(used))
    marks = _table(landmarks, column_of)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    strong = values > 1e-4 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    x = np.ones((len(words), root.shape[1] + 1))
    for at in range(0, len(words), _ROWS_AT_ONCE):
        x[at : at + _ROWS_AT_ONCE, :-1] = (_table(words[at : at + _ROWS_AT_ONCE], column_of) @ marks.T) @ root
    y = np.where(toxic, 1.0, -1.0)
    # Rows are scaled by the root of their cost, so that the squared loss weighs them by it.
    scale = np.sqrt(np.where(toxic, len(y) / max(1, toxic.sum()), len(y) / max(1, (~toxic).sum())))
    x *= scale[:, None]
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w)) * 0.05 * len(y) / 100
    ridge[-1, -1] = 1e-6
    for _ in range(15):
        active = y * (x @ w) < scale
        xa = x[active]
        new = np.linalg.solve(xa.T @ xa + ridge, xa.T @ (scale * y)[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    weights = np.zeros(_CLASSES**3)
    weights[used] = marks.T.astype(float) @ (root @ w[:-1])
    return weights, float(w[-1])


def _table(words: list[str], column_of: np.ndarray) -> np.ndarray:
    """One row a word: the normalised weight of each triple that has a column."""
    index = _Words.of(pa.array(words, pa.large_string()))
    table = np.zeros((len(words), int(column_of.max()) + 1), np.float32)
    for codes, owners, decay in index.triples():
        places = column_of[codes]
        known = places >= 0
        np.add.at(table, (owners[known], places[known]), decay)
    return table / index.norms[:, None].astype(np.float32)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 3000, max_chars: int = 8000,
                 landmarks: int = 400, rounds: int = 6) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``per_label``
    documents of either kind, of up to ``max_chars`` characters, reach the
    driver. Without documents of both kinds every text scores 0.
    """
    sample = labelled_sample(id_and_text(docs), labels.select("doc_id", F.col("toxic").cast("int").alias("label")),
                             per_label, max_chars)
    kinds, texts = [], []
    for row in sample.select("label", F.lower("text").alias("text")).collect():
        kinds.append(row["label"] == 1)
        texts.append([sys.intern(w) for w in dict.fromkeys(_BLANK.split(row["text"])) if w])
    kinds = np.array(kinds, bool)
    if not kinds.any() or kinds.all():
        return ToxicityModel(np.zeros(_CLASSES**3), -1.0, np.zeros(_WORST), -30.0)
    return _fit_texts(texts, kinds, landmarks, rounds)


def _fit_texts(texts: list[list[str]], kinds: np.ndarray, landmarks: int, rounds: int) -> ToxicityModel:
    rng = np.random.default_rng(11)
    lifts, fresh = _likelier(texts, kinds)
    toxic_texts = sorted({frozenset(fresh.intersection(t)) for t, bad in zip(texts, kinds, strict=True) if bad}, key=sorted)
    seen = Counter(w for t in toxic_texts for w in t)
    # A first guess: the suspect words that most toxic texts share.
    chosen = _worst_words(toxic_texts, {w: n * lifts[w] - _RARE for w, n in seen.items()}) or set(seen) or set(lifts)
    common, fresh = sorted(lifts.keys() - fresh), sorted(seen)
    others = set(rng.choice(common, min(len(common), 8000), replace=False).tolist()) if common else set()
    for _ in range(rounds):
        bad, good = sorted(chosen), sorted(others)
        # Words of many toxic texts are surer insults than those of one, so they are drawn more often.
        share = np.array([seen[w] or 1 for w in bad], float)
        share /= share.sum()
        marks = [*rng.choice(bad, min(len(bad), landmarks // 2), replace=False, p=share),
                 *rng.permutation(good)[: landmarks // 2]]
        bad += [_respelt(w, rng) for w in rng.choice(bad, 3000, p=share)]
        good += [_respelt(w, rng) for w in rng.choice(good, 3000)] if good else []
        weights, bias = _fit_machine(bad + good, np.arange(len(bad) + len(good)) < len(bad), marks)
        others |= {common[i] for i in np.argsort(-_word_scores(common, weights))[:3000]} if common else set()
        margins = dict(zip(fresh, _word_scores(fresh, weights) + bias, strict=True))
        chosen = _worst_words(toxic_texts, margins) or chosen
    model = ToxicityModel(weights, bias, np.zeros(_WORST), 0.0)
    altered = [_disguised(t, chosen if bad else set(t), rng) for t, bad in zip(texts, kinds, strict=True)]
    texts = texts + altered
    worst = [model.worst(pa.array(map(" ".join, texts[at : at + _ROWS_AT_ONCE]), pa.large_string()))
             for at in range(0, len(texts), _ROWS_AT_ONCE)]
    model.places, model.middle = _weigh(np.concatenate(worst), np.concatenate([kinds, kinds]))
    return model


def _likelier(texts: list[list[str]], kinds: np.ndarray) -> tuple[dict[str, float], set[str]]:
    """How much likelier each word is in toxic texts (logarithm), and the words that may be insults.

    A word that a few clean texts hold may still be one, since labels can be
    wrong; one that no clean text holds may be a rare spelling.
    """
    counts = [Counter(w for t, bad in zip(texts, kinds, strict=True) if bad == kind for w in t) for kind in (False, True)]
    clean, toxic = (~kinds).sum(), kinds.sum()
    least = _RARE / toxic
    lifts = {w: float(np.log((counts[1][w] / toxic + least) / (counts[0][w] / clean + least)))
             for w in counts[0].keys() | counts[1].keys()}
    return lifts, {w for w, lift in lifts.items() if lift > _SUSPECT or w not in counts[0]}


def _respelt(word: str, rng: np.random.Generator) -> str:
    """``word`` with one letter doubled, inserted, left out or starred; short words stay."""
    if len(word) < 4:
        return word
    at = int(rng.integers(len(word)))
    middle = (word[at] * 2, word[at] + "abcdefghijklmnopqrstuvwxyz"[rng.integers(26)], "", "*")[rng.integers(4)]
    return word[:at] + middle + word[at + 1 :]


def _disguised(text: list[str], insults: set[str], rng: np.random.Generator) -> list[str]:
    """``text`` with up to three of the ``insults`` in it respelt, and without its others."""
    found = [w for w in text if w in insults]
    taken = rng.permutation(found)[: rng.integers(1, _WORST)].tolist() if found else []
    rest = text if len(found) == len(text) else [w for w in text if w not in insults]
    return [*rest, *(_respelt(w, rng) for w in taken)]


def _worst_words(texts: list[frozenset[str]], badness: dict[str, float]) -> set[str]:
    """The few words of each text with the highest positive badness."""
    return {w for t in texts for w in sorted(t, key=lambda w: (-badness[w], w))[: _WORST - 1] if badness[w] > 0}


def _weigh(worst: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression of the labels on the worst words' margins, both labels weighing the same.

    A worse word never makes a text milder: places whose weight would be
    negative are left out.
    """
    x, y = np.column_stack([worst, np.ones(len(worst))]), kinds.astype(float)
    cost = np.where(kinds, (~kinds).sum() / kinds.sum(), 1.0)
    used = np.ones(x.shape[1], bool)
    while True:
        own, w = x[:, used], np.zeros(used.sum())
        ridge = np.diag([0.1] * (len(w) - 1) + [1e-3])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(own @ w, -30, 30)))
            w += np.linalg.solve(own.T @ (own * (cost * p * (1 - p))[:, None]) + ridge, own.T @ (cost * (y - p)) - ridge @ w)
        if (w[:-1] >= 0).all():
            weights = np.zeros(x.shape[1])
            weights[used] = w
            return weights[:-1], float(weights[-1])
        used[np.flatnonzero(used)[w[:-1].argmin()]] = False


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text, one row per input row.

    A text is judged by its few worst words. Null and empty texts score near 0.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(model.score(part.column(1)), pa.float64())], ["doc_id", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs``, all columns, without the rows that score ``threshold`` or more.

    Rows are judged where they are read, so nothing is shuffled. Null and empty
    texts stay.
    """
    place = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                yield part.filter(pa.array(model.score(part.column(place)) < threshold))

    return docs.mapInArrow(clean, docs.schema)
