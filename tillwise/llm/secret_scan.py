"""Find credentials in texts: exact patterns, and a small convolutional network for what they miss.

The patterns find assignments to key words, access-key ids and long
hexadecimal strings. Besides, every long run of token characters with a digit
in it is a candidate. The network reads a candidate with the characters
around it and tells whether it looks like a secret.

It is trained on all labelled findings of the same documents: candidates inside a
pattern match are secrets, the others are not. Each task trains on a part of them. Copies of the secrets with
values over other alphabets and with the surroundings of ordinary text teach
it to do without the key words. Part of the findings is held out to calibrate
the scores and to set the threshold: the highest that still finds the wanted
share of the held-out secrets. Invented findings always take part in the
training, so that tables with few secrets, or none, are scanned like others.

Rules: a null text counts as empty and has no spans. Positions are code
points, ends exclusive. Spans that the network adds never overlap those of
the patterns. Repeated rows are treated alike, and an empty table gives no
rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.runtime import ship_package
from tillwise.sources.tables import materialize

#: Kinds of spans, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "model")
#: Labelled findings that one task trains on, how often the tasks' networks are brought together, and the share of secrets that the threshold must find.
PART_FINDINGS = 6000
TURNS = 3
WANTED_RECALL = 0.95

_WORDS = ("password", "passwd", "secret", "token", "api")
_either = lambda word: "".join(f"[{c}{c.upper()}]" for c in word)
_ASSIGN = re.compile(
    f"(?:{'|'.join(map(_either, _WORDS[:4]))}|{_either('api')}_?{_either('key')})" + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{12,}")
_DIGIT = re.compile(r"[0-9]")

_BEFORE, _VALUE, _AFTER = 20, 40, 4
_WIDTH = _BEFORE + _VALUE + _AFTER
_ALPHABETS = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")

#: Made up: what stands before a secret, and ordinary names and addresses with numbers in them.
_SECRET_STARTS = ("password = ", "db_passwd: ", 'client_secret="', "token=", '"api_key": "', "Authorization: Bearer ", "export SIGNING_KEY=", "the login code is ")
_ORDINARY = (
    "see https://example.org/{2}/{0}/{1}/{3}-{4} for more",
    "the file {2}_{3}_{0}-{1}.jpeg is lost",
    "the {2} began at {0}-10-{1}T08:30:00 in town",
    "install {2}-{3}-{1}.{0}.0-rc1 first",
    "read {2}/{3}_{1}/section_{0}.html again",
    "call 555-0100-{0}{1} before the {2}",
    "write to {2}.{3}{1}@{4}{0}.example.com about it",
    "no. {2}-{0}-000{1} was sent",
    "a {2} of {0}.{1}/{0}.00 points in all",
    "card 4000{0}{0}{1}{1} of the {2}",
)
_NOUNS = "archive bridge camera danger evening forest garden harvest island journey kitchen letter market number orchard paper quarter river summer ticket village window".split()
_INVENTED = 400
#: The trained arrays of the network.
_LAYERS = ("embed", "kernel", "bias", "out")
#: Held-out scores are counted in steps of this width.
_SCORE_STEP = 0.01


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of the exact patterns as (start, end, kind), sorted."""
    spans = [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    # A fast look for the key words spares most texts the slower pattern.
    low = text.lower()
    if any(w in low for w in _WORDS):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0])]


def windows(text: str, start: int, end: int) -> list[str]:
    """A candidate with its surroundings, in several windows if it is long."""
    out = []
    for at in range(start, end, _VALUE):
        before, value = text[max(0, at - _BEFORE) : at], text[at : min(end, at + _VALUE)]
        out.append(before.rjust(_BEFORE) + value.ljust(_VALUE, "\0") + text[end : end + _AFTER].ljust(_AFTER))
    return out


def _codes(texts: list[str]) -> np.ndarray:
    raw = np.array([[min(ord(c), 127) for c in t] for t in texts], dtype=np.int64).reshape(-1, _WIDTH)
    return raw


@dataclass
class SecretNetwork:
    """Character embedding, one convolution over five characters, the maximum of each part, and a logistic output."""

    embed: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    threshold: float = 2.0
    slope: tuple[float, float] = (1.0, 0.0)

    @classmethod
    def fresh(cls, rng: np.random.Generator, size: int = 8, filters: int = 24) -> SecretNetwork:
        embed, kernel = rng.normal(0, 0.5, (128, size)), rng.normal(0, 0.3, (5 * size, filters))
        return cls(embed, kernel, np.zeros(filters), rng.normal(0, 0.1, 2 * filters + 1))

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        chars = self.embed[codes]
        count = _WIDTH - 4
        rows = np.concatenate([chars[:, i : i + count] for i in range(5)], axis=2)
        maps = np.maximum(rows @ self.kernel + self.bias, 0)
        # The context and the value are pooled apart.
        best = np.stack([maps[:, :_BEFORE].argmax(axis=1), _BEFORE + maps[:, _BEFORE:].argmax(axis=1)], axis=1)
        pooled = np.take_along_axis(maps, best, axis=1).reshape(len(codes), -1)
        inputs = np.column_stack([pooled, np.ones(len(codes))])
        return inputs @ self.out, (rows, best, inputs)

    def weights(self) -> np.ndarray:
        return np.concatenate([getattr(self, n).ravel() for n in _LAYERS])

    def with_weights(self, values: np.ndarray) -> SecretNetwork:
        """A network of the same shape with other weights."""
        shapes = [getattr(self, n).shape for n in _LAYERS]
        cuts = np.cumsum([int(np.prod(shape)) for shape in shapes])[:-1]
        return SecretNetwork(*[part.reshape(shape).copy() for part, shape in zip(np.split(values, cuts), shapes)])

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Calibrated probability that each window shows a secret."""
        if not texts:
            return np.zeros(0)
        parts = [self.forward(_codes(texts[i : i + 512]))[0] for i in range(0, len(texts), 512)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts) * self.slope[0] + self.slope[1], -30, 30)))

    def train(self, codes: np.ndarray, labels: np.ndarray, rng: np.random.Generator, epochs: int = 12, rate: float = 0.004) -> None:
        """Adam on the log loss."""
        first, second = ({n: np.zeros_like(getattr(self, n)) for n in _LAYERS} for _ in range(2))
        step, size = 0, self.embed.shape[1]
        for _ in range(epochs):
            for chosen in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 64)):
                score, (rows, best, inputs) = self.forward(codes[chosen])
                error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[chosen]) / len(chosen)
                back = (error[:, None] * self.out[:-1] * (inputs[:, :-1] > 0)).reshape(len(chosen), 2, -1)
                grad = {"out": inputs.T @ error + 1e-4 * self.out, "bias": back.sum(axis=(0, 1)), "kernel": np.zeros_like(self.kernel), "embed": np.zeros_like(self.embed)}
                at = np.arange(len(chosen))[:, None]
                for part in range(2):
                    grad["kernel"] += np.einsum("nf,nfk->kf", back[:, part], rows[at, best[:, part]])
                    to_rows = (back[:, part][:, :, None] * self.kernel.T[None]).reshape(len(chosen), -1, 5, size)
                    seen = codes[chosen][at[:, :, None], best[:, part][:, :, None] + np.arange(5)]
                    np.add.at(grad["embed"], seen, to_rows)
                step += 1
                for n in _LAYERS:
                    first[n] += 0.1 * (grad[n] - first[n])
                    second[n] += 0.001 * (grad[n] ** 2 - second[n])
                    move = first[n] / (1 - 0.9**step) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8)
                    setattr(self, n, getattr(self, n) - rate * move)


def _varied(secrets: list[str], others: list[str], rng: np.random.Generator) -> list[str]:
    """Copies of secrets with values over other alphabets, half of them amid the surroundings of ordinary candidates."""
    out = []
    for i, text in enumerate(secrets):
        letters = _ALPHABETS[i % len(_ALPHABETS)]
        value = "".join(letters[k] for k in rng.integers(0, len(letters), int(rng.integers(20, _VALUE + 1)))).ljust(_VALUE, "\0")
        around = others[int(rng.integers(len(others)))] if others and i % 2 else text
        out.append(around[:_BEFORE] + value + around[_BEFORE + _VALUE :])
    return out


def invented_findings(rng: np.random.Generator) -> tuple[list[str], list[int]]:
    """As many windows with made-up secrets as with ordinary names and addresses, and their labels."""
    shown, labels = [], []
    for i in range(_INVENTED):
        start, letters = _SECRET_STARTS[i % len(_SECRET_STARTS)], _ALPHABETS[i % len(_ALPHABETS)]
        value = "".join(letters[k] for k in rng.integers(0, len(letters), int(rng.integers(20, _VALUE + 1))))
        shown += windows(f"{start}{value}\n", len(start), len(start) + len(value))
        text = _ORDINARY[i % len(_ORDINARY)].format(int(rng.integers(1990, 2030)), int(rng.integers(10, 29)), *rng.choice(_NOUNS, 3))
        shown += windows(text, *candidates(text)[0])[:1]
        labels += [1, 0]
    return shown, labels


def _training_sets(texts: list[str], labels: list[int], rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codes and labels to train on, and those held out: every fourth of the labelled and invented windows."""
    shown, kinds = invented_findings(rng)
    texts, known = [*texts, *shown], np.array([*labels, *kinds], dtype=bool)
    held = np.zeros(len(known), dtype=bool)
    for k in (False, True):
        held[np.flatnonzero(known == k)[::4]] = True
    sets = []
    for side in (~held, held):
        secrets = [t for t, s, k in zip(texts, side, known) if s and k]
        others = [t for t, s, k in zip(texts, side, known) if s and not k]
        secrets += _varied(secrets, others, rng)
        sets.append((_codes(secrets + others), np.repeat([1.0, 0.0], [len(secrets), len(others)])))
    return sets


def _calibrate(network: SecretNetwork, score: np.ndarray, truth: np.ndarray, count: np.ndarray, recall: float) -> None:
    """Set slope and threshold from held-out scores, each of which ``count`` windows have."""
    slope = np.array([1.0, 0.0])
    rows = np.column_stack([score, np.ones(len(score))])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(rows @ slope, -30, 30)))
        hessian = (rows * (count * p * (1 - p))[:, None]).T @ rows + np.eye(2) * 0.1
        slope -= np.linalg.solve(hessian, rows.T @ (count * (p - truth)) + 0.1 * (slope - [1.0, 0.0]))
    network.slope = (float(slope[0]), float(slope[1]))
    p = 1 / (1 + np.exp(-np.clip(rows @ slope, -30, 30)))
    order = np.flatnonzero(truth == 1)[np.argsort(p[truth == 1], kind="stable")]
    upto = np.cumsum(count[order])
    network.threshold = float(p[order][np.searchsorted(upto, np.floor((1 - recall) * (upto[-1] - 1)), side="right")])


def fit_findings(texts: list[str], labels: list[int], recall: float = WANTED_RECALL, seed: int = 0) -> SecretNetwork:
    """Train on labelled windows and invented ones; hold out every fourth to calibrate and to set the threshold."""
    rng = np.random.default_rng(seed)
    network = SecretNetwork.fresh(rng)
    train, held = _training_sets(texts, labels, rng)
    network.train(*train, rng)
    _calibrate(network, network.forward(held[0])[0], held[1], np.ones(len(held[1])), recall)
    return network


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, labels = [], []
        for text in batch.column(0):
            text = text.as_py() or ""
            runs = candidates(text)
            known = pattern_spans(text) if runs else []
            for start, end in runs:
                inside = any(a < end and start < b for a, b, _ in known)
                # A match may begin with the key word; its value is what matters.
                found += windows(text, start, end)[:1]
                labels.append(int(inside))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(labels, pa.int32())], names=["shown", "secret"])


def _part_sets(part: int, table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    rows = table.sort_by("shown")
    return _training_sets(rows.column("shown").to_pylist(), rows.column("secret").to_pylist(), np.random.default_rng(part))


def _trained(network: SecretNetwork, turn: int):
    """Train the common network further on the findings of one part."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        part, own = key[0].as_py(), network.with_weights(network.weights())
        own.train(*_part_sets(part, table)[0], np.random.default_rng((part, turn)), epochs=12 // TURNS)
        return pa.table({"part": pa.array([part], pa.int32()), "findings": [table.num_rows], "weights": [own.weights().tolist()]})

    return run


def _held_scores(network: SecretNetwork):
    """How many held-out windows of one part have which score, rounded down."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        codes, truth = _part_sets(key[0].as_py(), table)[1]
        score = np.concatenate([network.forward(codes[i : i + 512])[0] for i in range(0, len(codes), 512)])
        steps = np.floor(np.clip(score, -30, 30) / _SCORE_STEP).astype(np.int64)
        return pa.table({"step": steps, "secret": truth.astype(np.int64)})

    return run


def fit_secrets(docs: DataFrame, text: str = "text", recall: float = WANTED_RECALL) -> SecretNetwork:
    """Label the candidates of all texts and train on every distinct one.

    The findings are dealt into parts. In each turn, every part trains the
    common network further on its own findings; the mean of the results,
    weighted by findings, is the next common network. The held-out findings of
    all parts together set the threshold.
    """
    ship_package(docs.sparkSession)
    shown = docs.select(F.col(text).alias("t")).mapInArrow(_label, "shown string, secret int").groupBy("shown").agg(F.max("secret").alias("secret"))
    shown = materialize(shown, "secret_candidates")
    count = shown.count()
    if not count:
        return fit_findings([], [], recall)
    parts = shown.groupBy(F.pmod(F.xxhash64("shown"), F.lit(-(-count // PART_FINDINGS))).cast("int").alias("part"))
    network = SecretNetwork.fresh(np.random.default_rng(0))
    for turn in range(TURNS):
        own = parts.applyInArrow(_trained(network, turn), "part int, findings long, weights array<double>").orderBy("part").collect()
        network = network.with_weights(np.average([r["weights"] for r in own], axis=0, weights=[r["findings"] for r in own]))
    held = parts.applyInArrow(_held_scores(network), "step long, secret long").groupBy("step", "secret").count().orderBy("step", "secret").collect()
    step, truth, number = np.array(held, dtype=np.float64).T
    _calibrate(network, step * _SCORE_STEP, truth, number, recall)
    return network


def find_spans(text: str, network: SecretNetwork) -> list[tuple[int, int, str]]:
    """All spans of a text, those of the patterns and those that the network adds."""
    spans = pattern_spans(text)
    free = [c for c in candidates(text) if not any(a < c[1] and c[0] < b for a, b, _ in spans)]
    if free:
        shown = [windows(text, *c) for c in free]
        scores = network.probabilities([w for ws in shown for w in ws])
        best = np.maximum.reduceat(scores, np.cumsum([0, *map(len, shown[:-1])]))
        spans += [(*c, "model") for c, p in zip(free, best) if p >= network.threshold]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, network: SecretNetwork, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``spans``, an array of kind, start and end."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(network)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in find_spans(t.as_py() or "", shared.value)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], names=["id", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    plain = docs.select(F.col(key).alias("id"), F.col(text).alias("t"))
    return plain.mapInArrow(run, f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>").withColumnRenamed("id", key)


def mask_secrets(docs: DataFrame, network: SecretNetwork, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; all rows and columns stay."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(network)

    def masked(value: str | None) -> str | None:
        if not value:
            return value
        parts, done = [], 0
        for start, end, _ in find_spans(value, shared.value):
            if start >= done:
                parts += [value[done:start], mask]
            done = max(done, end)
        return "".join([*parts, value[done:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            clean = pa.array([masked(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), clean)

    return docs.mapInArrow(run, docs.schema)
