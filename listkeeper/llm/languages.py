"""Language identification from known words, backing off to character n-grams.

The model holds how often each language uses each of the commonest words of a
bounded sample. A known word is scored by its log frequency in each language. An
unseen one is scored by its longest character n-grams that the model knows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listkeeper.llm.corpus import id_and_text
from listkeeper.llm.samples import labelled_sample

UNDETERMINED = "und"
LONGEST_NGRAM = 5
_WORD = re.compile(r"[^\W\d_]+")
_CACHE_ENTRIES = 300_000


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams, one value per language."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    ngrams: dict[str, tuple[float, ...]]
    _places: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def word_score(self, word: str) -> tuple[float, ...]:
        """Log frequency by language; zeros if nothing of the word is known."""
        if word in self.words:
            return self.words[word]
        padded, find = f"<{word}>", self.ngrams.get
        for length in range(min(LONGEST_NGRAM, len(padded)), 0, -1):
            known = [v for i in range(len(padded) - length + 1) if (v := find(padded[i : i + length]))]
            if known:
                return tuple(sum(values) / len(known) for values in zip(*known, strict=True))
        return (0.0,) * len(self.languages)

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its share of the evidence, 0 to 1."""
        words = _WORD.findall(text.lower())
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        if self._scores is None or len(self._places) > _CACHE_ENTRIES:
            self._places, self._scores = {}, np.zeros((1024, len(self.languages)), np.float32)
        places = self._places
        for word in set(words).difference(places):
            if len(places) == len(self._scores):
                self._scores = np.concatenate([self._scores, np.zeros_like(self._scores)])
            self._scores[len(places)] = self.word_score(word)
            places[word] = len(places)
        total = self._scores[[places[w] for w in words]].sum(axis=0, dtype=np.float64)
        shares = np.exp((total - total.max()) / max(1.0, len(words) ** 0.5))
        best = int(total.argmax())
        return self.languages[best], float(shares[best] / shares.sum())


def fit_languages(docs: DataFrame, lang_col: str = "lang", docs_per_language: int = 2000,
                  max_chars: int = 20_000, vocabulary: int = 20_000) -> LanguageModel:
    """Fit on a bounded sample: so many documents a language and the commonest words.

    Words are counted by Spark; the driver receives ``vocabulary`` words at
    most. Rows with a null text or language teach nothing.
    """
    labelled = docs.select(F.col("doc_id"), F.col(lang_col).alias("label"))
    sample = labelled_sample(id_and_text(docs), labelled, docs_per_language, max_chars)
    words = sample.select("label", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    counts = words.groupBy("word", "label").count()
    by_word = (counts.groupBy("word").agg(F.sum("count").alias("total"),
                                          F.map_from_entries(F.collect_list(F.struct("label", "count"))).alias("counts"))
               .orderBy(F.desc("total"), "word").limit(vocabulary).collect())
    languages = sorted({label for row in by_word for label in row["counts"]})
    known = {row["word"]: np.array([row["counts"].get(x, 0) for x in languages], float) for row in by_word}
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for word, uses in known.items():
        padded = f"<{word}>"
        for length in range(1, LONGEST_NGRAM + 1):
            for gram, n in Counter(padded[i : i + length] for i in range(len(padded) - length + 1)).items():
                grams[gram] += n * np.sqrt(uses)
    by_length = defaultdict(list)
    for gram in grams:
        by_length[len(gram)].append(gram)
    scored = {}
    for same in by_length.values():
        scored |= _log_frequencies({g: grams[g] for g in same})
    return LanguageModel(languages, _log_frequencies(known), scored)


def _log_frequencies(counts: dict[str, np.ndarray]) -> dict[str, tuple[float, ...]]:
    """Smoothed log frequency in each language, less the mean over languages."""
    if not counts:
        return {}
    table = np.stack(list(counts.values())) + 0.5
    logs = np.log(table / table.sum(axis=0))
    logs -= logs.mean(axis=1, keepdims=True)
    return dict(zip(counts, map(tuple, logs.tolist()), strict=True))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text, one row per input row.

    A null text, or one without any letter, is ``und`` with a score of 0. Ties
    go to the language that sorts first.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(predict, "doc_id long, lang_pred string, score double")
