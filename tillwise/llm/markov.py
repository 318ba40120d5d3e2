"""Likelihood of texts under a hidden Markov model of their words.

A text is a row of words and an end mark. Each is emitted by one of a few
latent states, which pick up what changes from text to text and from passage
to passage, such as the language. Frequent words are symbols of the model;
rarer ones share symbols by their hash, and a word's own share of its symbol
comes from its count. Every count covers all training texts.

Training sums up expected counts (Baum-Welch) over all tasks, once a round.
Scoring sums over all paths of states through a whole text, rescaled at each
word, so the likelihood is exact however long the text is.

The counts of frequent words reach every task as one table of bounded size.
The other words of the texts are joined with the stored counts.

Rules: A-Z count in lower case; space, tab, line feed, vertical tab, form feed
and carriage return separate words. Null texts are empty: their only token is
the end mark. Words are told apart by 64-bit hashes. Without training texts
all words are unknown and the states equal. Repeated rows each count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import text_runs, word_hashes
from tillwise.runtime import ship_package
from tillwise.sources.tables import materialize

STATES = 8
ROUNDS = 6
#: Words that make up one in so many tokens are known in every task: at most so many words.
LISTED = 1 << 18
#: Words that make up one in so many tokens have a symbol of their own; the others share as many symbols.
SYMBOLS = 1 << 12
#: Longer texts are learned from in pieces of so many words.
PIECE_WORDS = 512
#: Tokens whose state probabilities are held at once while learning.
TOKENS_AT_ONCE = 1 << 18
#: Added to every count of a word, and to all unknown words as one.
PRIOR = 0.5
#: Expected counts that a state borrows from the corpus as a whole.
BORROWED = 100.0
#: The hash that stands for the end of a text.
END = np.uint64(1)


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of runs of texts, an end mark behind each text, and the number of tokens per text."""
    for _, raw, starts in text_runs(texts):
        words, at = word_hashes(raw, starts)
        yield np.insert(words, at[1:], END), np.diff(at) + 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, _ in _tokens(batch.column(0)):
            hashes, n = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["h", "n"])


@dataclass
class Vocabulary:
    """Word counts of the training texts: totals, the frequent words, and which symbol each word has.

    ``shared_n`` and ``shared_words`` sum up the words behind each shared symbol.
    """

    tokens: int
    distinct: int
    hashes: np.ndarray
    counts: np.ndarray
    shared_n: np.ndarray
    shared_words: np.ndarray

    def __post_init__(self) -> None:
        own = np.flatnonzero((self.counts * SYMBOLS >= self.tokens) | (self.hashes == END))
        self.symbols = (self.hashes % np.uint64(SYMBOLS)).astype(np.int64)
        self.symbols[own] = SYMBOLS + np.arange(len(own))
        # Shared symbols hold one more word: any that training texts lack.
        self.share = np.concatenate([self.shared_n + PRIOR * (self.shared_words + 1), self.counts[own] + PRIOR])
        self.log_shared = np.log10(self.share[:SYMBOLS])

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and count of each word; the count is -1 where the word is not among the frequent ones."""
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        listed = self.hashes[at] == words
        symbols = np.where(listed, self.symbols[at], (words % np.uint64(SYMBOLS)).astype(np.int64))
        return symbols, np.where(listed, self.counts[at], -1)


def count_vocabulary(docs: DataFrame, text: str = "text") -> tuple[DataFrame, Vocabulary]:
    """The counts of all words (``h``, ``n``) as a stored table, and what every task needs of them."""
    ship_package(docs.sparkSession)
    counts = docs.select(F.col(text).alias("t")).mapInArrow(_count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "word_counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("h")).first()
    is_end = F.col("h") == int(END)
    listed = counts.where((F.col("n") * LISTED >= tokens) | is_end).toArrow()
    hashes, n = listed.column("h").to_numpy().view(np.uint64), listed.column("n").to_numpy()
    if not len(hashes):
        hashes, n = np.array([END]), np.array([0])
    order = np.argsort(hashes)
    shared = counts.where((F.col("n") * SYMBOLS < tokens) & ~is_end).groupBy(F.col("h").bitwiseAND(F.lit(SYMBOLS - 1)).alias("symbol"))
    sums = np.zeros((2, SYMBOLS))
    for row in shared.agg(F.sum("n").alias("n"), F.count("h").alias("words")).collect():
        sums[:, row.symbol] = row.n, row.words
    return counts, Vocabulary(tokens, distinct, hashes[order], n[order], *sums)


@dataclass
class HiddenMarkov:
    """Probabilities of the first state, of the next state by state, and of symbols by state (one row per symbol)."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def start(share: np.ndarray, states: int = STATES) -> "HiddenMarkov":
        """States that differ by chance and tend to last."""
        emit = share[:, None] * np.random.default_rng(11).uniform(0.2, 1.8, (len(share), states))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return HiddenMarkov(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def _by_length(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows from the longest to the shortest, where each begins, and how many have a token at each place."""
    order = np.argsort(-sizes, kind="stable")
    alive = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max()), side="right")
    return order, (np.cumsum(sizes) - sizes)[order], alive


def log_likelihood(model: HiddenMarkov, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each row of symbols; rows lie one behind the other."""
    order, begins, alive = _by_length(sizes)
    total, state = np.zeros(len(sizes)), np.tile(model.first, (len(sizes), 1))
    for t, n in enumerate(alive.tolist()):
        state = (state[:n] @ model.move if t else state) * model.emit[symbols[begins[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(sizes))
    out[order] = total
    return out


def expected_counts(model: HiddenMarkov, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each state comes first, follows each state and emits each symbol, given the rows of symbols."""
    _, begins, alive = _by_length(sizes)
    moves, states = np.zeros_like(model.move), len(model.first)
    at = [begins[:n] + t for t, n in enumerate(alive.tolist())]
    ahead, scales = [], []
    for t, places in enumerate(at):
        state = (ahead[-1][: len(places)] @ model.move if t else model.first) * model.emit[symbols[places]]
        scales.append(state.sum(axis=1, keepdims=True))
        ahead.append(state / scales[-1])
    weight, behind = np.empty((len(symbols), states)), np.ones((0, states))
    for t in range(len(at) - 1, -1, -1):
        # Rows that end here are not followed by anything.
        behind = np.concatenate([behind, np.ones((len(at[t]) - len(behind), states))])
        weight[at[t]] = ahead[t] * behind
        if t:
            come = behind * model.emit[symbols[at[t]]] / scales[t]
            moves += ahead[t - 1][: len(come)].T @ come
            behind = come @ model.move.T
    emitted = np.stack([np.bincount(symbols, weight[:, k], len(model.emit)) for k in range(states)], axis=1)
    return weight[at[0]].sum(axis=0), moves * model.move, emitted


def _encode(known: Vocabulary):
    """Turn texts into symbols, add up what the counts of frequent words say and list the other words."""
    names = ["id", "learned", "symbols", "n_tokens", "n_known", "log_counts", "log_within", "rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words, sizes in _tokens(batch.column(2)):
                symbols, counts = known.look_up(words)
                rare, shared = counts < 0, symbols < SYMBOLS
                logs = np.where(rare, 0, np.log10(np.maximum(counts, 0) + PRIOR))
                # A word with a symbol of its own is all there is behind it.
                within = np.where(shared, logs - known.log_shared[np.minimum(symbols, SYMBOLS - 1)], 0)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                texts = pa.py_buffer((ends * 2).astype(np.int32)), pa.py_buffer(symbols.astype(np.uint16))
                per_text = lambda values: pa.array(np.add.reduceat(values, ends[:-1]))
                columns = [
                    *[column.slice(done, len(sizes)) for column in batch.columns[:2]],
                    pa.Array.from_buffers(pa.binary(), len(sizes), [None, *texts]),
                    pa.array(sizes),
                    per_text((counts > 0).astype(np.int64)),
                    per_text(logs),
                    per_text(within),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(rare)])[ends].astype(np.int32), words[rare].view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                done += len(sizes)

    return run


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All symbols of a column of rows, and the length of each row."""
    rows = [np.frombuffer(x.as_buffer(), np.uint16) for x in column]
    return np.concatenate(rows).astype(np.int64), np.array([len(r) for r in rows])


def _learn(model: HiddenMarkov):
    """Expected counts of all rows of a task: one row per symbol, and below zero the first states and the moves."""
    states = len(model.first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 + states + len(model.emit), states))
        for batch in batches:
            symbols, sizes = _symbols(batch.column(0))
            pieces = -(-sizes // PIECE_WORDS)
            lengths = np.full(pieces.sum(), PIECE_WORDS)
            lengths[np.cumsum(pieces) - 1] = sizes - (pieces - 1) * PIECE_WORDS
            ends = np.cumsum(lengths)
            first = 0
            while first < len(lengths):
                begin = ends[first] - lengths[first]
                last = max(first + 1, int(np.searchsorted(ends, begin + TOKENS_AT_ONCE, side="right")))
                found = expected_counts(model, symbols[begin : ends[last - 1]], lengths[first:last])
                sums += np.concatenate([found[0][None], *found[1:]])
                first = last
        at = np.flatnonzero(sums.any(axis=1))
        columns = [pa.array(at - 1 - states), *[pa.array(sums[at, k]) for k in range(states)]]
        yield pa.RecordBatch.from_arrays(columns, names=["at", *[f"s{k}" for k in range(states)]])

    return run


def fit_states(encoded: DataFrame, known: Vocabulary, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkov:
    """Learn the states from all rows of ``symbols``; each round reads them once."""
    share = known.share / known.share.sum()
    model, names = HiddenMarkov.start(share, states), [f"s{k}" for k in range(states)]
    schema = ", ".join(["at long", *[f"{name} double" for name in names]])
    for _ in range(rounds):
        parts = encoded.select("symbols").mapInArrow(_learn(model), schema)
        table = parts.groupBy("at").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
        sums = np.zeros((1 + states + len(share), states))
        sums[table.column("at").to_numpy() + 1 + states] = np.stack([table.column(name).to_numpy() for name in names], axis=1)
        first, move, emit = sums[0] + 1, sums[1 : 1 + states] + 1, sums[1 + states :] + BORROWED * share[:, None]
        model = HiddenMarkov(first / first.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def _follow(model: HiddenMarkov):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = log_likelihood(model, *_symbols(batch.column("symbols"))) / np.log(10)
                rest = [name for name in batch.schema.names if name != "symbols"]
                yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in rest], pa.array(found)], names=[*rest, "log_states"])

    return run


def score_texts(docs: DataFrame, learned: Column, text: str = "text", key: str = "doc_id", states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Score every text under a model of the texts for which ``learned`` is true.

    Returns one row per row of ``docs``: ``key``, ``learned``, ``n_tokens``,
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score``, the log10 probability by word counts alone, and ``score``,
    the log10 probability under the hidden Markov model.
    """
    plain = docs.select(F.col(key).alias("id"), F.coalesce(learned, F.lit(False)).alias("learned"), F.col(text).alias("t"))
    counts, known = count_vocabulary(plain.where("learned"), "t")
    sums = "n_tokens long, n_known long, log_counts double, log_within double"
    fields = f"id {plain.schema['id'].dataType.simpleString()}, learned boolean"
    encoded = plain.mapInArrow(_encode(known), f"{fields}, symbols binary, {sums}, rare array<long>")
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded_texts")
    model = fit_states(encoded.where("learned"), known, states, rounds)
    # The other words are rare in the training texts, so no word of theirs holds many rows of this join.
    n = F.coalesce("n", F.lit(0))
    rare = encoded.select("row", F.explode("rare").alias("h")).join(counts, "h", "left").groupBy("row")
    rare = rare.agg(F.count_if(n > 0).alias("rare_known"), F.sum(F.log10(n + PRIOR)).alias("rare_logs"))
    scored = encoded.select("row", "id", "learned", "symbols", *sums.replace(" long", "").replace(" double", "").split(", "))
    scored = scored.mapInArrow(_follow(model), f"row long, {fields}, {sums}, log_states double").join(rare, "row", "left")
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    all_words = float(np.log10(known.tokens + PRIOR * (known.distinct + 1)))
    return scored.select(
        F.col("id").alias(key),
        "learned",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rare_logs - F.col("n_tokens") * all_words).alias("base_score"),
        (F.col("log_states") + F.col("log_within") + rare_logs).alias("score"),
    )
