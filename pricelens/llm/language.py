"""Language identification by a linear-chain conditional random field over words."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
FEATURES = 1 << 16
#: Longer lines are labelled in runs of so many words.
LONGEST_CHAIN = 512
_KNOWN_WORDS = 600_000
_SWITCH_EVERY = 40


@dataclass
class LanguageModel:
    """Weights per feature and language, and scores of a language following another."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, int]
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "scores": None}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Scores of each language for each word; those of known words are kept."""
        if len(self.known) > _KNOWN_WORDS:  # the words that came first are the frequent ones
            kept = _KNOWN_WORDS // 2
            self.known, self.scores = dict(islice(self.known.items(), kept)), self.scores[:kept].copy()
        if new := set(words).difference(self.known):
            new = sorted(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            made = _summed(self.weights, [word_features(w, self.lexicon) for w in new])
            self.scores = made if self.scores is None else np.concatenate((self.scores, made))
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]


def word_features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Hashed features of a lower-case word: affixes, n-grams, and its languages in the lexicon.

    Marks at its ends are ignored; a word without letters has no feature.
    """
    if not word.isalpha():
        word = "".join(c for c in word if c.isalpha())
        if not word:
            return []
    text = f"^{word}$".encode("utf-8", "surrogatepass")
    crc, n = zlib.crc32, len(text)
    found = [crc(text[i:i + 3]) % FEATURES for i in range(n - 2)]
    found += [crc(text[:4], 3) % FEATURES, crc(text[-4:], 4) % FEATURES]
    if languages := lexicon.get(word):
        found.append(crc(b"lexicon %d" % languages) % FEATURES)
    return found


def _summed(weights: np.ndarray, features: list[list[int]]) -> np.ndarray:
    sizes = np.fromiter(map(len, features), np.int64, len(features))
    flat = np.fromiter((f for one in features for f in one), np.int64, int(sizes.sum()))
    out = np.zeros((len(features), weights.shape[1]))
    filled = np.flatnonzero(sizes)
    if len(filled):
        out[filled] = np.add.reduceat(weights[flat], (np.cumsum(sizes) - sizes)[filled], axis=0)
    return out


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Forward-backward: probability of each label at each word of many chains, which follow each other in ``scores``.

    Adds to ``pairs``, if given, how often each label is expected to follow each other one.
    """
    if not len(scores):
        return scores
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")  # chains longer than t
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    last = None
    for t, n in enumerate(running):
        at = starts[:n] + t
        now = emit[at] if last is None else emit[at] * (last[:n] @ step)
        last = now / now.sum(axis=1, keepdims=True)
        forward[at] = last
    for t in range(len(running) - 2, -1, -1):
        at = starts[:running[t + 1]] + t
        ahead = emit[at + 1] * backward[at + 1]
        now = ahead @ step.T
        if pairs is not None:
            pairs += (forward[at] / (forward[at] * now).sum(axis=1, keepdims=True)).T @ ahead * step
        backward[at] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def fit(texts: list[tuple[str, str]], rounds: int = 60, chains: int = 3000, chain: int = 48, seed: int = 5) -> LanguageModel:
    """Train on (text, language) pairs by gradient ascent on the chains' likelihood.

    The training chains join runs of words from texts of random languages, so
    that the transitions learn how languages switch inside a text.
    """
    languages = sorted({language for _, language in texts})
    pick = random.Random(seed)
    streams: dict[str, list[str]] = {language: [] for language in languages}
    for text, language in texts:
        streams[language] += text.lower().split()
    streams = {language: words for language, words in streams.items() if words}
    if not streams:
        return LanguageModel(languages, np.zeros((FEATURES, max(1, len(languages)))), np.zeros((max(1, len(languages)),) * 2), {})
    lexicon: dict[str, int] = {}
    for language, words in streams.items():
        for word, uses in Counter(w for w in words if w.isalpha()).most_common(300):
            if uses > 2:
                lexicon[word] = lexicon.get(word, 0) | 1 << languages.index(language)

    words, labels = [], []
    for _ in range(chains):
        left = chain
        while left:
            language = pick.choice(list(streams))
            run = min(left, 1 + int(pick.expovariate(1 / _SWITCH_EVERY)))
            start = pick.randrange(len(streams[language]))
            some = streams[language][start:start + run]
            words += some
            labels += [languages.index(language)] * len(some)
            left -= len(some)
    vocabulary = {w: n for n, w in enumerate(dict.fromkeys(words))}
    word = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
    features = [word_features(w, lexicon) for w in vocabulary]
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    flat = np.fromiter((f for one in features for f in one), np.int64, len(owner))
    truth = np.eye(len(languages))[labels]
    lengths = np.full(chains, chain)
    inner = np.arange(len(words)) % chain != chain - 1
    follows = truth[:-1][inner[:-1]].T @ truth[1:][inner[:-1]]
    transitions, switched = np.zeros_like(follows), np.zeros_like(follows) + 1e-8
    weights = np.zeros((FEATURES, len(languages)))
    speed = np.zeros(FEATURES) + 1e-8
    for _ in range(rounds):
        scores = _summed(weights, features)
        expected = np.zeros_like(follows)
        missed = truth - marginals(scores[word], lengths, transitions, expected)
        by_word = np.stack([np.bincount(word, missed[:, k], len(features)) for k in range(len(languages))], axis=1)
        slope = np.stack([np.bincount(flat, by_word[owner, k], FEATURES) for k in range(len(languages))], axis=1) / len(words)
        slope -= 1e-6 * weights
        speed += (slope ** 2).sum(axis=1)
        weights += 0.3 * slope / np.sqrt(speed)[:, None]
        slope = (follows - expected) / len(words) - 1e-6 * transitions
        switched += slope ** 2
        transitions += 0.3 * slope / np.sqrt(switched)
    return LanguageModel(languages, weights, transitions, lexicon)


def training_sample(labelled: DataFrame, per_language: int = 500, most_words: int = 400) -> DataFrame:
    """About ``per_language`` random texts of every language (all, if there are fewer): ``text`` and ``lang``.

    Of a longer text it takes ``most_words`` words in a row from a random place,
    so the sample's size is bounded by the number of languages.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", F.xxhash64("doc_id", "text").alias("mark"))
    sizes = labelled.where("text IS NOT NULL AND lang IS NOT NULL").groupBy("lang").agg(F.count("*").alias("size"))
    ticket = F.col("mark") / 2.0**64 + 0.5  # spread evenly from 0 to 1
    chosen = known.join(F.broadcast(sizes), "lang").where(ticket * F.col("size") < per_language)
    words = F.split("text", r"\s+")
    first = F.pmod(F.xxhash64("mark"), F.greatest(F.size(words) - most_words + 1, F.lit(1))).cast("int") + 1
    return chosen.select(F.array_join(F.slice(words, first, most_words), " ").alias("text"), "lang")


def train(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit a model on a bounded random sample of rows of ``text`` and ``lang``; null rows are left out."""
    return fit(sorted(map(tuple, training_sample(labelled, per_language).collect())))


def identify(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float]]:
    """Language of each whole text and the share of its words that the model gives to it."""
    words, owners, lengths = [], [], []
    for n, text in enumerate(texts):
        for line in (text or "").lower().split("\n"):
            if held := line.split():
                words += held
                owners.append((n, len(held)))
                whole, rest = divmod(len(held), LONGEST_CHAIN)
                lengths += [LONGEST_CHAIN] * whole + [rest] * bool(rest)
    if not words or not model.languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    scores = model.word_scores(words)
    found = marginals(scores, np.array(lengths), model.transitions)
    counted = np.fromiter((w.isalpha() or any(map(str.isalpha, w)) for w in words), bool, len(words))
    owner = np.repeat(*np.array(owners).T)
    total = np.stack([np.bincount(owner, found[:, k] * counted, len(texts)) for k in range(len(model.languages))], axis=1)
    size = np.bincount(owner, counted, len(texts))
    best = total.argmax(axis=1)
    return [(model.languages[b], min(1.0, float(total[n, b] / size[n]))) if size[n] else (UNDETERMINED, 0.0)
            for n, b in enumerate(best)]


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    Null texts and texts without a letter are undetermined, with score 0, as
    are all texts if the model was fitted on no labelled text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                found = identify(some.column(1).to_pylist(), model)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose language is undetermined or whose score is below ``min_score``."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                found = identify(some.column(place).to_pylist(), model)
                yield some.filter(pa.array([name != UNDETERMINED and score >= min_score for name, score in found]))

    return docs.mapInArrow(run, docs.schema)
