"""Quality rules on repetition: a suffix array over each text's words finds every repeated passage."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey_credit.llm.batches import map_texts

SYMBOLS = "#*$%&|<>"
HAS_WORD = re.compile(r"[^\x20\x09-\x0D]")
WINDOW = 3


def longest_repeats(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each position, how many words from there on occur again elsewhere in the same document.

    ``words`` are numbers that stand for words, ``doc`` the ascending document of each.
    Builds one suffix array by prefix doubling, which only sorts suffixes
    again that still share a prefix with another.  The ranks of every doubling then
    give the longest common prefix of neighbours in the array; the larger of
    a suffix's two is its longest repeat.
    """
    n = len(words)
    _, first, sizes = np.unique(doc.astype(np.int64) * (int(words.max(initial=0)) + 1) + words,
                                return_inverse=True, return_counts=True)
    rank = (np.cumsum(sizes) - sizes)[first]
    open_ = np.flatnonzero(sizes[first] > 1)
    ranks, span = [rank.astype(np.int32)], 1
    while len(open_):
        after = open_ + span
        inside = after < n
        inside[inside] = doc[after[inside]] == doc[open_[inside]]
        follow = np.zeros(len(open_), np.int64)
        follow[inside] = rank[after[inside]] + 1
        key = rank[open_] * (n + 1) + follow
        order = np.argsort(key, kind="stable")
        at, key = open_[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        place = np.arange(len(at))
        old = np.concatenate([[True], rank[at][1:] != rank[at][:-1]])
        within = place[new][np.cumsum(new) - 1] - place[old][np.cumsum(old) - 1]
        rank = rank.copy()
        rank[at] = rank[at] + within
        alone = new & np.concatenate([new[1:], [True]])
        open_ = np.sort(at[~alone])
        ranks.append(rank.astype(np.int32))
        span *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    pairs = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]])
    a, b, common = suffixes[pairs], suffixes[pairs + 1], np.zeros(len(pairs), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < n
        same = np.zeros(len(pairs), bool)
        same[inside] = ranks[level][x[inside]] == ranks[level][y[inside]]
        common += same * (1 << level)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in the union of the spans."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def repetition_table(texts: list[str], min_repeat: int) -> dict[str, np.ndarray]:
    """Counts for each text; see ``repetition_rules``."""
    encoded = [t.encode() for t in texts]
    split = [t.split() for t in encoded]  # of bytes: at ASCII white space only
    n_words = np.array([len(w) for w in split], np.int64)
    doc = np.repeat(np.arange(len(texts)), n_words)
    words, _ = pd.factorize(np.array([w for ws in split for w in ws], dtype=object))
    longest = longest_repeats(words, doc)
    total = lambda marked: np.bincount(doc, weights=marked, minlength=len(texts)).astype(np.int64)
    windows, passages = np.flatnonzero(longest >= WINDOW), np.flatnonzero(longest >= min_repeat)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, doc, longest)
    return {
        "n_words": n_words,
        "word_chars": np.array(
            [len(t) - len(e) + sum(map(len, w)) for t, e, w in zip(texts, encoded, split, strict=True)], np.int64
        ),
        "n_symbols": np.array([sum(map(t.count, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([_repeated_lines(t) for t in texts], np.int64),
        "n_repeat_words": total(covered(windows, WINDOW, len(doc))),
        "n_passage_words": total(covered(passages, longest[passages], len(doc))),
        "longest_repeat": most,
    }


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if HAS_WORD.search(line)]
    return len(lines) - len(set(lines))


def repetition_rules(
    docs: DataFrame, min_repeat: int = 8, max_covered: float = 0.3, max_longest: int = 200
) -> DataFrame:
    """Counts of repetition in every document and whether it passes.

    Returns per row ``doc_id``, ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in 3-word windows that occur twice or more),
    ``base_failed`` (under 50 words, or over half of them in such windows),
    ``kept``, ``n_passage_words`` (words covered by repeated passages of
    ``min_repeat`` words or more) and ``longest_repeat`` (words).  A document
    is kept if the base rules hold, repeated passages cover at most
    ``max_covered`` of its words, and none is longer than ``max_longest``.

    Words are whatever ASCII white space separates.  Null and empty texts have
    no words and fail.  Repeated rows are judged alike; other columns are ignored.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_passage_words", "longest_repeat"]

    def measure(texts: list[str]) -> dict[str, pa.Array]:
        return {name: pa.array(found) for name, found in repetition_table(texts, min_repeat).items()}

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    repeats = (F.col("n_passage_words") > max_covered * F.col("n_words")) | (F.col("longest_repeat") > max_longest)
    return map_texts(docs, measure, ", ".join(f"{c} long" for c in counts)).select(
        "doc_id", *counts[:5], failed.alias("base_failed"), (~failed & ~repeats).alias("kept"), *counts[5:]
    )
