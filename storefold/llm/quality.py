"""Document quality by weak supervision.

A set of simple rules looks at each document. Every rule votes good or bad, or
abstains where it cannot tell. Their bounds lie within ordinary text, so each of them
objects to some sound documents as well. Nobody labels documents:
expectation-maximisation over the votes of the whole collection estimates how many
documents are sound, and how often each rule objects to sound and to bad ones. This
gives the probability that a document is sound. Documents are kept by that instead of
having to pass every rule: an objection of an unreliable rule counts for little, and
reliable ones, or several together, decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.common import free_name, map_texts, saved, table

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A document stays if it is sound with at least this probability.
KEEP_FROM = 0.5
# Starting values: most documents are sound, and rules object to few of them, but to
# every other bad one.
SHARE_SOUND = 0.9
OBJECTS_TO_SOUND = 0.05
OBJECTS_TO_BAD = 0.5
# The starting values count as this many votes.
TRUST = 10

SYMBOLS = b"#*$%&|<>"
_NO_SYMBOLS = bytes(b for b in range(256) if b not in SYMBOLS)
_NO_CAPITALS = bytes(b for b in range(256) if not 0x41 <= b <= 0x5A)
_CONTINUATION = bytes(range(0x80, 0xC0))
_MIX = np.uint64(0x9E3779B97F4A7C15)

FIGURES = [("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"),
           ("n_dup_lines", "long"), ("n_repeat_words", "long"), ("n_distinct", "long"),
           ("n_lines", "long"), ("n_capitals", "long"), ("n_shouts", "long")]


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in an 8-word window found twice or more in the text."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    seen = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    factor, width = _MIX, 1
    with np.errstate(over="ignore"):
        while width < WINDOW_WORDS:
            seen = (seen[:-width] * factor) ^ (seen[width:] + (seen[width:] >> np.uint64(29)))
            factor, width = factor * _MIX, 2 * width
    order = np.argsort(seen, kind="stable")
    same = seen[order[1:]] == seen[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, np.flatnonzero(twice), 1)
    np.add.at(edge, np.flatnonzero(twice) + WINDOW_WORDS, -1)
    return int((np.cumsum(edge) > 0).sum())


def text_figures(text: bytes | None) -> tuple[int, ...]:
    """The ``FIGURES`` of one UTF-8 text; null counts as empty."""
    words = text.split() if text else []
    if not words:
        symbols = len(text.translate(None, _NO_SYMBOLS)) if text else 0
        return (0, 0, symbols, *[0] * (len(FIGURES) - 3))
    lines = Counter(line for line in text.split(b"\n") if line.split(None, 1))
    n_lines = lines.total()
    return (len(words), len(b"".join(words).translate(None, _CONTINUATION)),
            len(text.translate(None, _NO_SYMBOLS)), n_lines - len(lines),
            _repeated_words(words), len(set(words)), n_lines,
            len(text.translate(None, _NO_CAPITALS)), text.count(b"!"))


def document_figures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column by the figures the rules look at."""
    def make(texts):
        rows = np.array([text_figures(t) for t in texts], np.int64).reshape(-1, len(FIGURES))
        return [pa.array(column) for column in rows.T]
    return map_texts(docs, text_col, make, FIGURES)


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Votes by rule: 1 good, -1 bad, 0 abstains."""
    n = F.col("n_words")
    words = F.greatest(n, F.lit(1))
    word_length = F.col("word_chars") / words
    symbols = F.col("n_symbols") / words
    repeats = F.col("n_repeat_words") / words
    dup_lines = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    several_lines = F.col("n_lines") > 4
    capitals = F.col("n_capitals") / words
    shouts = F.col("n_shouts") / words
    line_length = words / F.greatest("n_lines", F.lit(1))
    # Longer texts use fewer new words; the square root follows that closely.
    variety = F.col("n_distinct") / F.least(words, 10 * F.sqrt(words))
    return {
        "length": _vote(n >= 80, n < 50),
        "word_length": _vote(word_length.between(4.6, 5.7), ~word_length.between(4.4, 6)),
        "symbols": _vote(symbols < 0.01, symbols > 0.05),
        "repeats": _vote(repeats < 0.02, repeats > 0.1),
        "dup_lines": _vote(several_lines & (dup_lines == 0), several_lines & (dup_lines > 0.1)),
        "capitals": _vote(capitals.between(0.05, 0.11), ~capitals.between(0.04, 0.13)),
        "shouts": _vote(shouts < 0.01, shouts > 0.05),
        "variety": _vote(variety > 0.7, variety < 0.5),
        "line_length": _vote(line_length.between(15, 70), ~line_length.between(10, 100)),
    }


class VoteModel(NamedTuple):
    """Share of sound documents, and how often each rule that votes objects to sound and to bad ones."""
    sound: float
    objects: np.ndarray

    def quality(self, pattern: np.ndarray) -> np.ndarray:
        """Probability that a document is sound, for rows of votes."""
        score = ((pattern == -1) @ np.log(self.objects).T + (pattern == 1) @ np.log1p(-self.objects).T
                 + np.log([self.sound, 1 - self.sound]))
        return 1 / (1 + np.exp(np.minimum(score[:, 1] - score[:, 0], 700)))


def fit_votes(pattern: np.ndarray, count: np.ndarray, rounds: int = 500) -> VoteModel:
    """Expectation-maximisation over distinct vote patterns and how often each occurs."""
    start = np.repeat([[OBJECTS_TO_SOUND], [OBJECTS_TO_BAD]], pattern.shape[1], axis=1)
    model = VoteModel(SHARE_SOUND, start)
    for _ in range(rounds):
        sound = model.quality(pattern)
        weight = np.stack([sound, 1 - sound]) * count
        bad, good = weight @ (pattern == -1), weight @ (pattern == 1)
        newer = VoteModel((weight[0].sum() + TRUST * SHARE_SOUND) / (count.sum() + TRUST),
                          (bad + TRUST * start) / (bad + good + TRUST))
        settled = np.allclose(newer.objects, model.objects, atol=1e-9)
        model = newer
        if settled:
            break
    return model


def with_verdict(figures: DataFrame, votes: Mapping[str, Column] | None = None,
                 keep_from: float = KEEP_FROM) -> DataFrame:
    """Add ``quality`` (probability of sound), ``base_failed`` and ``kept`` to the figures.

    Needs the columns of ``document_figures``. The votes of all documents are
    counted by pattern; there are at most 3 to the power of the number of rules
    patterns, whatever the number of documents. Those that fail the fixed limits are
    judged by these alone, so the rules' reliability is learned from the others. An
    empty table stays empty.
    """
    votes = dict(votes or rules())
    cast = F.array(*[v.cast("int") for v in votes.values()])
    pattern_col = free_name(figures, "vote_pattern")
    voted = figures.withColumn(pattern_col, cast)
    counts = voted.groupBy(pattern_col).agg(F.count_if(~base_failed())).collect()
    patterns = np.array([r[0] for r in counts], np.int64).reshape(-1, len(votes))
    model = fit_votes(patterns, np.array([r[1] for r in counts], float))
    known = figures.sparkSession.createDataFrame(
        [(p, q) for p, q in zip(patterns.tolist(), model.quality(patterns).tolist())],
        f"{pattern_col} array<int>, quality double")
    return (voted.join(F.broadcast(known), pattern_col, "left").drop(pattern_col)
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from)))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, figures, quality, base_failed, kept) for every row; null text counts as empty."""
    return with_verdict(saved(document_figures(docs.select(id_col, text_col), text_col),
                              "text-figures"))


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that are judged bad, in all their columns."""
    whole = docs.select(F.struct(*docs.columns).alias("whole"), F.col(text_col).alias("text"))
    return with_verdict(saved(document_figures(whole), "judged")).where("kept").select("whole.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judge_documents(table(spark, folder, "documents")).select(
        "doc_id", *[name for name, _ in FIGURES[:5]], "base_failed", "kept", "quality")
