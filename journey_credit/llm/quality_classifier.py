"""Quality classifier from weak labels: heuristic labellers, their accuracies by EM, and a hashed linear scorer."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey_credit.llm.batches import by_text, map_texts

# Each labeller looks at one measure of a text and votes "good" up to the
# first limit, "poor" from the second, and abstains between them.
LABELLERS = {
    "symbols": (0.02, 0.10),  # symbols per letter
    "capitals": (0.12, 0.40),  # capitals among ASCII letters
    "odd_words": (0.10, 0.30),  # words that are not letters with usual punctuation
    "stutter": (0.02, 0.15),  # words equal to the one before
    "few_words": (0.70, 0.90),  # repeated words among the first and later uses
    "bare_marks": (0.01, 0.10),  # words without a letter or digit
}
GOOD, POOR, ABSTAIN = 0, 1, 2
FEATURES = 1024
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>!=_~^{}[]@+\\")] = True
UPPER, LOWER, DIGIT = (np.zeros(256, bool) for _ in range(3))
UPPER[65:91], LOWER[97:123], DIGIT[48:58] = True, True, True
# Bytes above 127 belong to letters of other alphabets, mostly.
LETTER = UPPER | LOWER | (np.arange(256) > 127)


class Words:
    """The words of a block of texts, with what labellers and scorer need of each distinct one."""

    def __init__(self, texts: list[str]):
        split = [t.encode().split() for t in texts]
        self.sizes = np.array([len(w) for w in split], np.int64)
        self.doc = np.repeat(np.arange(len(texts)), self.sizes)
        self.codes, distinct = pd.factorize(np.array([w for ws in split for w in ws], dtype=object))
        self.distinct = distinct
        self.stutter = np.zeros(len(self.codes), bool)
        self.stutter[1:] = (self.codes[1:] == self.codes[:-1]) & (self.doc[1:] == self.doc[:-1])
        lengths = np.array([len(w) for w in distinct], np.int64)
        self._bytes = np.frombuffer(b"".join(distinct), np.uint8)
        self._word = np.repeat(np.arange(len(distinct)), lengths)
        self._lengths = lengths

    def count(self, kind: np.ndarray) -> np.ndarray:
        """Bytes of a kind in every distinct word."""
        return np.bincount(self._word, weights=kind[self._bytes], minlength=len(self.distinct))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.doc, weights=values, minlength=len(self.sizes))

    def features(self) -> np.ndarray:
        """Each word's hashed shape: its first and last kinds of character, and how they mix."""
        text = np.where(LETTER, np.where(UPPER, 65, 97), np.where(DIGIT, 48, np.arange(256))).astype(np.uint8)
        shape, changed = text[self._bytes], np.ones(len(self._bytes), bool)
        changed[1:] = (shape[1:] != shape[:-1]) | (self._word[1:] != self._word[:-1])
        shape, word = shape[changed], self._word[changed]
        starts = np.searchsorted(word, np.arange(len(self.distinct)))
        place = np.minimum(np.arange(len(word)) - starts[word], 7)
        code = np.bincount(word, weights=shape * 31.0**place % 1000003, minlength=len(self.distinct)).astype(np.int64)
        return (code * 2654435761 >> 7) % (FEATURES - 1) + 1


def votes(texts: list[str]) -> np.ndarray:
    """One column per labeller."""
    w = Words(texts)
    letters, upper, lower = w.count(LETTER), w.count(UPPER), w.count(LOWER)
    symbols, digits = w.count(SYMBOLS), w.count(DIGIT)
    share = lambda part, whole: w.per_text(part) / np.maximum(w.per_text(whole), 1)
    each = np.ones(len(w.codes))
    pairs = np.unique(w.doc * (len(w.distinct) + 1) + w.codes) // (len(w.distinct) + 1)
    measures = {
        "symbols": share(symbols[w.codes], letters[w.codes]),
        "capitals": share(upper[w.codes], (upper + lower)[w.codes]),
        "odd_words": share(((w._lengths - letters > 1) | (upper > 1))[w.codes], each),
        "stutter": share(w.stutter, each),
        "few_words": 1 - np.bincount(pairs, minlength=len(texts)) / np.maximum(w.sizes, 1),
        "bare_marks": share((letters + digits == 0)[w.codes], each),
    }
    out = np.full((len(texts), len(LABELLERS)), ABSTAIN)
    for i, (name, (good, poor)) in enumerate(LABELLERS.items()):
        out[measures[name] <= good, i] = GOOD
        out[measures[name] >= poor, i] = POOR
    return out


def text_features(texts: list[str]) -> np.ndarray:
    """Share of words by hashed shape; feature 0 is the share that repeats the word before."""
    w = Words(texts)
    counts = np.bincount(w.doc * FEATURES + w.features()[w.codes], minlength=len(texts) * FEATURES)
    out = counts.reshape(-1, FEATURES) / np.maximum(w.sizes, 1)[:, None]
    out[:, 0] = w.per_text(w.stutter) / np.maximum(w.sizes, 1)
    return out.astype(np.float32)


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of "poor" for each vote pattern, by expectation-maximisation.

    Starts from the share of "poor" votes and alternates between how often
    each labeller gives each vote for good and poor texts and what
    that says about each pattern.
    """
    chance = np.clip((patterns == POOR).sum(axis=1) / 2, 0.02, 0.98)
    for _ in range(rounds):
        log_odds = np.zeros(len(patterns))
        for poor, weight in ((1, counts * chance), (-1, counts * (1 - chance))):
            log_odds += poor * np.log(weight.sum() + 1)
            for votes_ in patterns.T:
                seen = np.bincount(votes_, weights=weight, minlength=3) + 0.5
                log_odds += poor * np.log(seen / seen.sum())[votes_]
        chance = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return chance


def linear_scorer(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.1) -> np.ndarray:
    """Logistic regression on soft labels by gradient steps with momentum; the last weight is the constant."""
    scale = np.sqrt((x**2).mean(axis=0)) + 1e-3
    x = np.hstack([x / scale, np.ones((len(x), 1), np.float32)]).astype(np.float32)
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - y
        speed = 0.9 * speed + x.T @ error.astype(np.float32) / len(x) + 1e-4 * weights
        weights -= rate * speed
    weights[:-1] /= scale
    return weights.astype(np.float64)


def quality_scorer(docs: DataFrame, train_docs: int = 8000) -> Callable[[Column], Column]:
    """A function that gives the probability that a text column holds a poor text, learnt from ``docs``.

    Six labellers vote on every document.  Votes are counted by pattern (3**6
    at most), from which EM estimates how reliable each labeller is and how
    likely each pattern means a poor text.  These soft labels train a linear
    scorer over hashed word shapes, on a sample of about ``train_docs``
    documents chosen by a hash of id and text; that bound is all that reaches the
    driver.  Texts without words score 1.
    """
    counted = (
        map_texts(docs, _voted, "pattern int")
        .where("pattern >= 0").groupBy("pattern").count().orderBy("pattern").toPandas()
    )
    codes, counts = counted["pattern"].to_numpy(int), counted["count"].to_numpy(float)
    patterns = codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    chance = dict(zip(codes.tolist(), label_model(patterns, counts).tolist(), strict=True))

    slots = 1 << 30
    share = min(slots, int(train_docs / max(counts.sum(), 1) * slots) + 1)
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)) < share)
    trained = map_texts(sample, _sampled, "pattern int, features binary").where("pattern >= 0").toPandas()
    trained = trained.sort_values(["doc_id", "pattern", "features"])
    x = np.array([np.frombuffer(f, np.float32) for f in trained["features"]], np.float32).reshape(-1, FEATURES)
    weights = linear_scorer(x, trained["pattern"].map(chance).to_numpy(float)) if len(x) else np.zeros(FEATURES + 1)

    def score(texts: list[str]) -> np.ndarray:
        w = Words(texts)
        mean = w.per_text(weights[w.features()[w.codes]] + weights[0] * w.stutter) / np.maximum(w.sizes, 1)
        return np.where(w.sizes > 0, 1 / (1 + np.exp(-np.clip(mean + weights[-1], -30, 30))), 1.0)

    return by_text(score, "double")


def classify_quality(docs: DataFrame, train_docs: int = 8000, threshold: float = 0.5) -> DataFrame:
    """How likely each document is poor, by ``quality_scorer``, and whether it is kept.

    Returns per row ``doc_id``, ``poor`` (0 to 1) and ``kept`` (``poor`` under
    ``threshold``).  Null texts and texts without words are not kept.
    Repeated rows are judged alike; other columns are ignored.
    """
    poor = quality_scorer(docs, train_docs)
    scored = docs.select("doc_id", poor(F.col("text").cast("string")).alias("poor"))
    return scored.select("doc_id", "poor", (F.col("poor") < threshold).alias("kept"))


def _voted(texts: list[str]) -> dict[str, pa.Array]:
    """Votes as one number in base 3; -1 for texts without words."""
    pattern = votes(texts) @ 3 ** np.arange(len(LABELLERS))
    return {"pattern": pa.array(np.where([bool(t.encode().split()) for t in texts], pattern, -1).astype(np.int32))}


def _sampled(texts: list[str]) -> dict[str, pa.Array]:
    return _voted(texts) | {"features": pa.array([f.tobytes() for f in text_features(texts)], pa.binary())}
