"""Finding credentials in text with patterns and a conditional random field.

Patterns find assignments, access keys and long hex strings. A linear-chain model
then adds secrets that follow no pattern: it tags each token as begin, inside or
outside of one from the token's shape, its neighbours and the kind of file. It learns
these from contexts of the patterns' own findings.

Nearly all tokens are plain words, for which no neighbours could outweigh the
evidence. These are recognised for a whole text at once and must be outside; Viterbi
decoding runs on the stretches between them and gives the same best path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from postventa.llm.texts import per_value, read

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
NAMES = ("passw", "secret", "token", "api")  # every assignment has one of these
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "model")
LEAST_LENGTH = {"assign": 6, "access": 20, "hex": 24}

TRAINING_DOCUMENTS = 4000
CONTEXT_TOKENS = 8
CONTEXTS_PER_DOCUMENT = 8
STEPS, RATE, DECAY = 60, 0.2, 1e-3
OUTSIDE, BEGIN, INSIDE = range(3)

# Character kinds as bits: five inside tokens, five between them.
BITS = np.full(129, 1 << 9, np.uint16)
for _bit, _members in enumerate(
    ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "\x80", " \t\n\r\f\v", ":=", "\"'`", "+/_.-"]
):
    BITS[[ord(c) for c in _members]] = 1 << _bit
TOKEN_BITS = 31
LENGTHS = [4, 8, 16, 24, 40]
SHAPES = 32 * (len(LENGTHS) + 1)
WORDS = 1024
# Where the weights of each group of features start.
SHAPE, BEFORE, GAP, FILE, LAST_WORD, NEXT_WORD = np.cumsum([0, SHAPES, SHAPES, 32, 16, WORDS])
FEATURES = int(NEXT_WORD) + WORDS


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``start``, ``end`` and kind of all pattern matches, in code points."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_LENGTH["assign"]]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_LENGTH["access"]]
    return spans


@dataclass
class Tokens:
    """Runs of letters and digits, with the numbers of their dense features."""

    start: np.ndarray
    end: np.ndarray
    dense: np.ndarray  # a column each for SHAPE, BEFORE, GAP and FILE

    @classmethod
    def of(cls, text: str) -> Tokens:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        bits = BITS[np.minimum(codes, 128)]
        edges = np.flatnonzero(np.diff(bits <= TOKEN_BITS, prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        if not len(start):
            return cls(start, end, np.empty((0, 4), np.int64))
        seen = np.bitwise_or.reduceat(bits[: end[-1]], edges[:-1]).astype(np.int64)
        shape = seen[::2] + 32 * np.searchsorted(LENGTHS, end - start, "right")
        before = np.concatenate([[0], shape[:-1]])
        gap = np.concatenate([[1], seen[1::2] >> 5])
        digits, assigned = (min(3, int(8 * np.mean(x))) for x in (seen[::2] & 1 > 0, gap & 2 > 0))
        file = np.full(len(shape), 4 * digits + assigned)
        return cls(start, end, np.stack([SHAPE + shape, BEFORE + before, GAP + gap, FILE + file], axis=1))

    def neighbours(self, text: str, at: int) -> tuple[int, int]:
        """Feature numbers of the words around token ``at``."""

        def word(index: int) -> int:
            if not 0 <= index < len(self.start):
                return 0
            return xxh32_intdigest(text[self.start[index] : self.end[index]].lower()[:40]) % WORDS

        return int(LAST_WORD) + word(at - 1), int(NEXT_WORD) + word(at + 1)

    def features(self, text: str, first: int, last: int) -> np.ndarray:
        """All feature numbers of the tokens from ``first`` up to ``last``."""
        words = [self.neighbours(text, at) for at in range(first, last)]
        return np.hstack([self.dense[first:last], np.array(words, np.int64).reshape(-1, 2)])


def hex_spans(text: str, tokens: Tokens) -> list[tuple[int, int, str]]:
    """Long hex strings; these can only stand in tokens of that length."""
    spans = []
    for at in np.flatnonzero(tokens.end - tokens.start >= LEAST_LENGTH["hex"]):
        matches = HEX.finditer(text, tokens.start[at], tokens.end[at])
        spans += [(*m.span(), "hex") for m in matches if len(m[0]) >= LEAST_LENGTH["hex"]]
    return spans


def secret_part(text: str, span: tuple[int, int, str]) -> tuple[int, int]:
    """Where the secret itself stands in a pattern match."""
    return ASSIGN.match(text, span[0]).span(2) if span[2] == "assign" else span[:2]


@dataclass
class SecretModel:
    """Weights per feature and label, and per pair of neighbouring labels."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES, 3)))
    steps: np.ndarray = field(default_factory=lambda: np.zeros((3, 3)))

    def prepare(self) -> SecretModel:
        """Work out how far neighbouring words and labels can favour a secret."""
        over = self.weights - self.weights[:, :1]
        words = over[LAST_WORD:NEXT_WORD].max(axis=0) + over[NEXT_WORD:].max(axis=0)
        onto = (self.steps - self.steps[:, :1]).max(axis=0) + (self.steps - self.steps[:1]).max(axis=1)
        self.over = over
        self.most = words + onto
        rest = sum(over[a:b].max(axis=0) for a, b in ((BEFORE, GAP), (GAP, FILE), (FILE, LAST_WORD)))
        self.possible_shape = (over[SHAPE:BEFORE] + self.most + rest)[:, 1:].max(axis=1) >= 0
        return self

    def spans(self, text: str, tokens: Tokens) -> list[tuple[int, int]]:
        """Secrets on the best path of labels."""
        maybe = np.flatnonzero(self.possible_shape[tokens.dense[:, 0] - SHAPE])
        dense = self.over[tokens.dense[maybe]].sum(axis=1)
        maybe = maybe[(dense + self.most)[:, 1:].max(axis=1) >= 0]
        found = []
        for run in np.split(maybe, np.flatnonzero(np.diff(maybe) > 1) + 1) if len(maybe) else []:
            first = int(run[0])
            labels = self.decode(self.weights[tokens.features(text, first, int(run[-1]) + 1)].sum(axis=1), first > 0, run[-1] + 1 < len(tokens.start))
            for at, label in enumerate(labels, first):
                if label == INSIDE and found and found[-1][1] == at:
                    found[-1][1] = at + 1
                elif label != OUTSIDE:
                    found.append([at, at + 1])
        return [(int(tokens.start[a]), int(tokens.end[b - 1])) for a, b in found]

    def decode(self, scores: np.ndarray, after_outside: bool, before_outside: bool) -> list[int]:
        """Viterbi decoding of a stretch between tokens that are outside."""
        best = scores[0] + (self.steps[OUTSIDE] if after_outside else 0)
        came = []
        for score in scores[1:]:
            ways = best[:, None] + self.steps
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        label = int((best + (self.steps[:, OUTSIDE] if before_outside else 0)).argmax())
        labels = [label]
        for back in reversed(came):
            label = int(back[label])
            labels.append(label)
        return labels[::-1]


def training_contexts(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of tokens around the first pattern matches and in the middle."""
    tokens = Tokens.of(text or "")
    if not len(tokens.start):
        return
    labels = np.zeros(len(tokens.start), np.int64)
    centres = [len(labels) // 2]
    for span in sorted(base_spans(text) + hex_spans(text, tokens)):
        start, end = secret_part(text, span)
        first, last = np.searchsorted(tokens.end, start, "right"), np.searchsorted(tokens.start, end)
        labels[first:last] = INSIDE
        labels[first] = BEGIN
        centres.append(int(first))
    for centre in centres[:CONTEXTS_PER_DOCUMENT]:
        first, last = max(0, centre - CONTEXT_TOKENS), min(len(labels), centre + CONTEXT_TOKENS)
        yield tokens.features(text, first, last), labels[first:last]


def collect_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [c for text in batch.column(0) for c in training_contexts(text.as_py())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f.ravel() for f, _ in made], pa.list_(pa.int64())), pa.array([y for _, y in made], pa.list_(pa.int64()))],
            ["features", "labels"],
        )


def fit_secret_model(documents: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> SecretModel:
    """Learn from contexts in about ``max_documents`` documents, chosen by the hash of their
    id and text. Where very many rows are the same, twice as many count at most.

    Maximises the likelihood of the labels with the forward-backward algorithm, for all
    contexts at once. Without any documents the model marks nothing."""
    texts = documents.filter(F.col("text").isNotNull())
    part = min(1.0, max_documents / max(documents.count(), 1))
    chosen = texts.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < part * 1_000_000).select("text")
    contexts = chosen.mapInArrow(collect_contexts, "features array<long>, labels array<long>")
    rows = contexts.limit(2 * max_documents * CONTEXTS_PER_DOCUMENT).toArrow()
    rows = sorted(zip(rows.column("features").to_pylist(), rows.column("labels").to_pylist(), strict=True))
    model = SecretModel()
    if not any(BEGIN in y for _, y in rows):
        model.weights[:, OUTSIDE] = 1.0
        return model.prepare()
    longest = 2 * CONTEXT_TOKENS
    x = np.full((longest, len(rows), 6), FEATURES)
    y = np.zeros((longest, len(rows)), np.int64)
    real = np.zeros((longest, len(rows)), bool)
    for number, (features, labels) in enumerate(rows):
        x[: len(labels), number] = np.array(features).reshape(-1, 6)
        y[: len(labels), number] = labels
        real[: len(labels), number] = True
    fit(model, x, y, real)
    return model.prepare()


def fit(model: SecretModel, x: np.ndarray, y: np.ndarray, real: np.ndarray) -> None:
    """Gradient steps with momentum and scaled by the size of past gradients."""
    wanted = np.eye(3)[y] * real[..., None]
    pairs = np.einsum("tni,tnj->ij", wanted[:-1], wanted[1:])
    weights, steps = np.zeros((FEATURES + 1, 3)), np.zeros((3, 3))
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (weights, steps)]
    for step in range(1, STEPS + 1):
        scores = weights[x].sum(axis=2)
        chance, pair_chance = marginals(scores, steps, real)
        miss = (wanted - chance)[..., None, :].repeat(x.shape[2], axis=2).reshape(-1, 3)
        slope = np.stack([np.bincount(x.ravel(), miss[:, k], FEATURES + 1) for k in range(3)], axis=1)
        slopes = (slope / len(y[0]) - DECAY * weights, (pairs - pair_chance) / len(y[0]) - DECAY * steps)
        for p, g, (mean, square) in zip((weights, steps), slopes, state, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            p += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights[FEATURES] = 0
    model.weights, model.steps = weights[:-1], steps


def marginals(scores: np.ndarray, steps: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each token, and expected counts of label pairs.
    Contexts lie along the second axis and end where ``real`` does."""

    def add(values: np.ndarray, axis: int) -> np.ndarray:
        top = values.max(axis=axis, keepdims=True)
        return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)

    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    forward[0] = scores[0]
    for t in range(1, len(scores)):
        forward[t] = add(forward[t - 1][:, :, None] + steps, 1) + scores[t]
    for t in range(len(scores) - 2, -1, -1):
        onward = add(steps + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        backward[t] = np.where(real[t + 1][:, None], onward, 0)
    total = add(forward[0] + backward[0], 1)[:, None]
    chance = np.exp(forward + backward - total) * real[..., None]
    both = forward[:-1, :, :, None] + steps + (scores[1:] + backward[1:])[:, :, None, :] - total[..., None]
    return chance, (np.exp(np.where(real[1:, :, None, None], both, -np.inf))).sum(axis=(0, 1))


def secret_spans(model: SecretModel, text: str | None) -> list[tuple[int, int, str]]:
    """Pattern matches, and the model's findings apart from them, in order."""
    text = text or ""
    tokens = Tokens.of(text)
    spans = base_spans(text) + hex_spans(text, tokens)
    covered = sorted(s[:2] for s in spans)
    for start, end in model.spans(text, tokens):
        if not any(a < end and start < b for a, b in covered):
            spans.append((start, end, "model"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(spark: SparkSession, model: SecretModel, column: str = "text") -> Column:
    """Array of ``start``, ``end`` (code points, end exclusive) and ``kind`` for a text column.

    Kinds are ``assign``, ``access`` and ``hex`` for patterns and ``model`` for what the
    model adds. Null and empty texts have no secrets."""
    sent = spark.sparkContext.broadcast(model)

    def start():
        return lambda text: ([{"start": a, "end": b, "kind": kind} for a, b, kind in secret_spans(sent.value, text)],)

    return per_value(F.col(column), "spans array<struct<start:long,end:long,kind:string>>", start)["spans"]


def secrets_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of secrets in every document."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    found = documents.select("doc_id", find_secrets(spark, fit_secret_model(documents)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != "model")
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
