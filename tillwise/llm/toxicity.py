"""Toxicity scores from a support vector machine on a gap-tolerant subsequence kernel.

Two strings are alike under the kernel if they share many subsequences of
four characters; characters skipped in between lower the weight but do not
break the match, so ``i.d.i.o.t`` stays close to ``idiot``. The machine is
trained on short stretches of labelled texts. A text is labelled as a whole,
so training goes in rounds: each text is stood for by its most toxic
stretches as the last round saw them, the first round by how much more often
their character runs occur in toxic texts.

The kernel is approximated from a few hundred landmark stretches (Nyström).
The decision is then a weighted sum over the subsequences of a stretch, and
the weights fit one table that executors look up, at a constant cost per
character of any text. A logistic curve over a text's highest stretches gives
the score; it is fitted on texts that the machine behind it has not seen.

Rules: null and empty texts get the score of a text without any toxic
stretch. Repeated rows are scored alike, a null id is carried through, and an
empty table gives no scores. If the labels have only one class, every text
gets that class's share as its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.llm.words import text_runs
from tillwise.runtime import ship_package

#: Labelled texts used for training, of each class, and their greatest length in characters.
TRAIN_TEXTS = 2500
TRAIN_CHARS = 20_000
#: Characters in a stretch, landmarks, training rounds.
STRETCH = 16
LANDMARKS = 320
ROUNDS = 3
#: Weight for each skipped character.
DECAY = 0.6

_SLOTS = 1 << 20
#: Bytes scored at once, few enough for the processor's cache.
RUN_BYTES = 1 << 16
_PATTERNS = [(0, *p) for p in combinations(range(1, 6), 3)] + [(0, 2, 4, 6)]
_WEIGHTS = np.array([DECAY ** (p[-1] - 3) for p in _PATTERNS], dtype=np.float32)
_REACH = 7
_FACTORS = (1, 20025, 413689, 749523)
#: How many of a text's highest stretches are averaged, for each input of the logistic curve.
_TOPS = (1, 3, 8)

# Letters 1-26, digits 27, symbols 28, white space 0, bytes of other scripts 29-63.
_CLASS = np.full(256, 28)
_CLASS[128:] = 29 + np.arange(128) % 35
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[48:58] = 27
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)


def _subsequences(classes: np.ndarray) -> Iterator[tuple[np.float32, np.ndarray]]:
    """For each pattern of skips, its weight and the table slot of the subsequence that begins at each character."""
    count = classes.shape[-1] - _REACH + 1
    parts = [classes * f for f in _FACTORS]
    pairs = {}
    for weight, (_, i, j, k) in zip(_WEIGHTS, _PATTERNS):
        if i not in pairs:
            pairs[i] = parts[0][..., :count] + parts[1][..., i : i + count]
        total = pairs[i] + parts[2][..., j : j + count]
        total += parts[3][..., k : k + count]
        total &= _SLOTS - 1
        yield weight, total


def _stretch_scores(raw: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The score of the stretch that begins at each byte, over the bytes of several texts."""
    padded = np.concatenate([np.zeros(1, np.int64), _CLASS[raw], np.zeros(STRETCH + _REACH, np.int64)])
    value = np.zeros(len(padded) - _REACH + 1, dtype=np.float32)
    for weight, slots in _subsequences(padded):
        found = table.take(slots, mode="clip")
        found *= weight
        value += found
    sums = np.cumsum(value, dtype=np.float64)
    return (sums[STRETCH:] - sums[:-STRETCH])[: len(raw)]


def _peaks(raw: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The highest stretch in every block of ``STRETCH`` bytes: score, position and first block of each text."""
    scores = _stretch_scores(raw, table)
    blocks = -(-np.diff(starts) // STRETCH)
    first = np.concatenate([[0], np.cumsum(blocks)])
    if not first[-1]:
        return np.zeros(0), np.zeros(0, dtype=np.int64), first
    at = np.repeat(starts[:-1], blocks) + (np.arange(first[-1]) - np.repeat(first[:-1], blocks)) * STRETCH
    return np.maximum.reduceat(scores, at), at, first


def _summary(peaks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, the means of its highest peaks; missing ones count as zero."""
    out = np.zeros((len(first) - 1, len(_TOPS) + 1))
    most = _TOPS[-1]
    for i in range(len(first) - 1):
        own = peaks[first[i] : first[i + 1]]
        high = np.sort(np.partition(own, len(own) - most)[-most:] if len(own) > most else own)[::-1]
        out[i, :-1] = [np.maximum(high[:k], 0).sum() / k for k in _TOPS]
        out[i, -1] = np.log1p(len(own))
    return out


@dataclass
class ToxicityModel:
    """A fitted scorer: weights of subsequences, and the logistic curve over a text's peaks."""

    table: np.ndarray
    scale: np.ndarray
    curve: np.ndarray

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for row, raw, starts in text_runs(texts, RUN_BYTES):
            peaks, _, first = _peaks(raw, starts, self.table)
            out[row : row + len(first) - 1] = self.score_summaries(_summary(peaks, first))
        return out

    def score_summaries(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(inputs / self.scale @ self.curve[:-1] + self.curve[-1], -30, 30)))


def _first_table(raw: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Log odds of unbroken runs of four characters, by how many texts of each class have them."""
    seen = np.zeros((2, _SLOTS), dtype=np.float32)
    for text, label in zip(raw, toxic):
        padded = np.concatenate([np.zeros(1, np.int64), _CLASS[text], np.zeros(_REACH, np.int64)])
        seen[int(label), np.unique(next(_subsequences(padded))[1])] += 1
    share = (seen + 2) / (np.bincount(toxic.astype(int), minlength=2)[:, None] + 2 / max(toxic.mean(), 1e-6))
    return np.log(np.maximum(share[1], 1e-9) / np.maximum(share[0], 1e-9)).clip(-1, 4)


def _cut(text: np.ndarray, at: int) -> np.ndarray:
    piece = text[max(0, at - 1) : at + STRETCH + _REACH]
    return np.pad(_CLASS[piece], (0, STRETCH + _REACH + 1 - len(piece)))[: STRETCH + _REACH + 1]


def _stretches(raw: list[np.ndarray], table: np.ndarray, each: int, rng: np.random.Generator, extra: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's highest stretches and ``extra`` random ones, as character classes, and the texts they are from."""
    cuts, owner = [], []
    for i, text in enumerate(raw):
        if not len(text):
            continue
        scores = _stretch_scores(text, table)
        for _ in range(each):
            at = int(np.argmax(scores))
            if not np.isfinite(scores[at]):
                break
            cuts.append(_cut(text, at))
            owner.append(i)
            scores[max(0, at - STRETCH) : at + STRETCH] = -np.inf
        for at in rng.integers(0, len(text), extra):
            cuts.append(_cut(text, int(at)))
            owner.append(i)
    return np.array(cuts), np.array(owner)


def _fit_machine(units: np.ndarray, toxic: np.ndarray, rng: np.random.Generator, cost: float = 0.05) -> np.ndarray:
    """Train a squared-hinge support vector machine on landmark similarities; return its weights by subsequence."""
    half = LANDMARKS // 2
    chosen = np.concatenate([rng.permutation(np.flatnonzero(toxic == k))[: half if k else half] for k in (1, 0)])
    slots = np.stack([s for _, s in _subsequences(units)], axis=1)
    weights = np.repeat(_WEIGHTS, slots.shape[2]).reshape(slots.shape[1:])
    used, inverse = np.unique(slots[chosen], return_inverse=True)
    marks = np.zeros((len(used) + 1, len(chosen)), dtype=np.float32)
    np.add.at(marks, (inverse.reshape(len(chosen), -1), np.arange(len(chosen))[:, None]), weights.ravel()[None])
    marks /= np.sqrt((marks**2).sum(axis=0))
    where = np.full(_SLOTS, len(used), dtype=np.int32)
    where[used] = np.arange(len(used))
    alike = np.zeros((len(units), len(chosen)), dtype=np.float32)
    for i in range(len(units)):
        rows = where[slots[i].ravel()]
        hit = rows < len(used)
        alike[i] = weights.ravel()[hit] @ marks[rows[hit]]
    values, vectors = np.linalg.eigh((marks.T @ marks).astype(float))
    whiten = vectors * np.where(values > 1e-3 * values[-1], 1 / np.sqrt(np.maximum(values, 1e-9)), 0)
    inputs = np.column_stack([alike @ whiten, np.ones(len(units))])
    sign = np.where(toxic, 1.0, -1.0)
    balance = np.where(toxic, 0.5 / max(toxic.mean(), 1e-6), 0.5 / max(1 - toxic.mean(), 1e-6))
    w, ridge = np.zeros(inputs.shape[1]), np.full(inputs.shape[1], len(units) * cost)
    ridge[-1] = 1e-6
    for _ in range(12):
        inside = sign * (inputs @ w) < 1
        active = inputs[inside] * balance[inside, None]
        w = np.linalg.solve(active.T @ inputs[inside] + np.diag(ridge), active.T @ sign[inside])
    table = np.zeros(_SLOTS, dtype=np.float32)
    table[used] = marks[:-1] @ (whiten @ w[:-1])
    return table


def _fit_table(raw: list[np.ndarray], toxic: np.ndarray, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    table = _first_table(raw, toxic)
    for _ in range(ROUNDS):
        units, owner = _stretches(raw, table, 4, rng, 1)
        table = _fit_machine(units, toxic[owner], rng)
    return table


def _summaries(raw: list[np.ndarray], table: np.ndarray) -> np.ndarray:
    parts = [_peaks(t, np.array([0, len(t)]), table) for t in raw]
    return np.concatenate([_summary(p[0], p[2]) for p in parts])


def fit_texts(texts: list[str], toxic: list[int], share: float | None = None, seed: int = 0) -> ToxicityModel:
    """Fit on labelled texts. ``share`` is the share of toxic texts where the scores will be used."""
    labels = np.array(toxic, dtype=bool)
    share = labels.mean() if share is None and len(labels) else share or 0.0
    scale = np.ones(len(_TOPS) + 1)
    if labels.sum() < 2 or (~labels).sum() < 2:
        constant = np.log(max(share, 1e-6) / max(1 - share, 1e-6))
        return ToxicityModel(np.zeros(_SLOTS, dtype=np.float32), scale, np.append(np.zeros(len(scale)), constant))
    raw = [np.frombuffer(t.encode(), dtype=np.uint8) for t in texts]
    half = np.zeros(len(raw), dtype=bool)
    for k in (False, True):
        half[np.flatnonzero(labels == k)[::2]] = True
    inputs = np.zeros((len(raw), len(scale)))
    for side in (half, ~half):
        table = _fit_table([t for t, s in zip(raw, side) if s], labels[side], seed)
        inputs[~side] = _summaries([t for t, s in zip(raw, side) if not s], table)
    scale = inputs.std(axis=0) + 1e-9
    rows = np.column_stack([inputs / scale, np.ones(len(raw))])
    balance = np.where(labels, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    curve = np.zeros(rows.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        slope = (rows * (balance * p * (1 - p))[:, None]).T @ rows + np.eye(len(curve)) * 0.5
        curve -= np.linalg.solve(slope, rows.T @ (balance * (p - labels)) + 0.5 * curve)
    return ToxicityModel(_fit_table(raw, labels, seed), scale, curve)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> ToxicityModel:
    """Fit on at most ``TRAIN_TEXTS`` labelled texts of each class, drawn by a hash of their id.

    Texts of over ``TRAIN_CHARS`` characters are left out of training only.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("_id"), F.col(label).cast("int").alias("_label"))
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    drawn = [known.where(F.col("_label") == k).orderBy(F.xxhash64("_id"), "_id").limit(TRAIN_TEXTS) for k in (0, 1)]
    sample = F.broadcast(drawn[0].union(drawn[1]))
    short = docs.where(F.length(text) <= TRAIN_CHARS).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    rows = short.join(sample, F.col("_key") == F.col("_id")).select("_id", "_text", "_label").toPandas().sort_values(["_id", "_text"])
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit_texts(rows["_text"].tolist(), rows["_label"].tolist(), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the column ``name``, the probability that a text is toxic, to all rows and columns of ``docs``."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.score_texts(batch.column(batch.schema.get_field_index(text))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, name])

    schema = StructType([*docs.drop(name).schema.fields]).add(name, "double")
    return docs.drop(name).mapInArrow(run, schema)
