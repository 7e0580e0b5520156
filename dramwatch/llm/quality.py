"""Quality scores of whole texts from a byte-level convolutional network.

Learned filters slide over the bytes of overlapping chunks that together cover
the whole document.  Each chunk keeps the strongest response of every filter
and turns them into a few features; the document's probability combines the
strongest and the mean feature over its chunks.  Training and scoring are
numpy; Spark spreads the scoring over the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dramwatch.llm.texts import whole_text

WIDTH = 4            # bytes under a filter
FILTERS = 24
FEATURES = 12
HALF_CHUNK = 256     # chunks of 512 bytes overlap by half
GROUP_BYTES = 1 << 18

Model = dict[str, np.ndarray]


def _relu(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0)


def _chunks(halves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs (first half, second half) of every chunk; a lone half is its own chunk."""
    last = np.cumsum(counts) - 1
    second = np.minimum(np.arange(len(halves)) + 1, np.repeat(last, counts))
    first = np.arange(len(halves))
    drop = (first == np.repeat(last, counts)) & (np.repeat(counts, counts) > 1)
    return first[~drop], second[~drop]


def _combine(model: Model, pooled: np.ndarray, starts: np.ndarray, counts: np.ndarray):
    """Probabilities from each chunk's filter maxima, and the steps in between."""
    z = _relu(pooled + model["bias"])
    h = _relu(z @ model["mix"] + model["mix_bias"])
    top = np.maximum.reduceat(h, starts, axis=0)
    mean = np.add.reduceat(h, starts, axis=0) / counts[:, None]
    logit = np.hstack([top, mean]) @ model["out"] + model["out_bias"]
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30))), (z, h, top, mean)


class Scorer:
    """Scores texts with a trained model; filter responses come from tables by byte pair."""

    def __init__(self, model: Model) -> None:
        self.model = model
        f = model["filters"]
        self.pairs = [(f[j][:, None] + f[j + 1][None]).reshape(65536, -1)
                      for j in range(0, WIDTH, 2)]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality of each text, read in groups of bounded size."""
        out, group, size = [], [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_BYTES:
                out.append(self._score(group))
                group, size = [], 0
        if group:
            out.append(self._score(group))
        return np.concatenate(out) if out else np.empty(0)

    def _score(self, texts: list[bytes]) -> np.ndarray:
        gap = b"\0" * WIDTH
        data = np.frombuffer(gap.join(texts) + gap, np.uint8)
        pair = data[:-1].astype(np.int32) << 8 | data[1:]
        lengths = np.array([len(t) for t in texts])
        begins = np.cumsum(lengths + WIDTH) - lengths - WIDTH
        counts = np.maximum(1, -(-lengths // HALF_CHUNK))
        order = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        halves = np.empty((len(order), FILTERS), np.float32)
        starts = np.repeat(begins, counts) + order * HALF_CHUNK
        ends = np.minimum(starts + HALF_CHUNK, np.repeat(begins + np.maximum(lengths, 1), counts))
        for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist())):
            response = self.pairs[0].take(pair[a:b], axis=0)
            response += self.pairs[1].take(pair[a + 2:b + 2], axis=0)
            response.max(axis=0, out=halves[i])
        first, second = _chunks(halves, counts)
        n = np.maximum(1, counts - 1)
        return _combine(self.model, np.maximum(halves[first], halves[second]),
                        np.cumsum(n) - n, n)[0]


def train(texts: list[bytes], labels: list[int], epochs: int = 8, batch: int = 32,
          rate: float = 4e-3, seed: int = 7) -> Model:
    """Fit the network by Adam on cross-entropy.

    Without any labelled text every document later scores 0.5.
    """
    rng = np.random.default_rng(seed)
    model = {"filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)),
             "bias": np.zeros(FILTERS), "mix": rng.normal(0, 0.3, (FILTERS, FEATURES)),
             "mix_bias": np.full(FEATURES, 0.1), "out": rng.normal(0, 0.3, 2 * FEATURES),
             "out_bias": np.zeros(1)}
    model = {k: v.astype(np.float32) for k, v in model.items()}
    if not texts:
        return model | {"out": np.zeros(2 * FEATURES, np.float32)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    target, step = np.array(labels, np.float32), 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            own = order[at:at + batch]
            step += 1
            for k, g in _gradients(model, [texts[i] for i in own], target[own]).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                model[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return model


def is_trained(model: Model) -> bool:
    """Whether there was any labelled text to fit the model to."""
    return bool(model["out"].any())


def _gradients(model: Model, texts: list[bytes], target: np.ndarray) -> Model:
    counts = np.array([max(1, -(-len(t) // HALF_CHUNK)) for t in texts])
    data = np.zeros(counts.sum() * HALF_CHUNK + WIDTH, np.uint8)
    real = np.zeros(counts.sum() * HALF_CHUNK, bool)
    for text, at in zip(texts, ((np.cumsum(counts) - counts) * HALF_CHUNK).tolist()):
        data[at:at + len(text)] = np.frombuffer(text, np.uint8)
        real[at:at + max(1, len(text))] = True
    f = model["filters"]
    response = f[0].take(data[:len(real)], axis=0)
    for j in range(1, WIDTH):
        response += f[j].take(data[j:j + len(real)], axis=0)
    response[~real] = -1e9
    response = response.reshape(len(real) // HALF_CHUNK, HALF_CHUNK, FILTERS)
    where = response.argmax(axis=1)
    halves = np.take_along_axis(response, where[:, None], axis=1)[:, 0]
    first, second = _chunks(halves, counts)
    from_second = halves[second] > halves[first]
    pooled = np.where(from_second, halves[second], halves[first])
    n = np.maximum(1, counts - 1)
    starts = np.cumsum(n) - n
    p, (z, h, top, mean) = _combine(model, pooled, starts, n)
    d_logit = (p - target) / len(texts)
    both = np.hstack([top, mean])
    d_both = d_logit[:, None] * model["out"]
    doc = np.repeat(np.arange(len(texts)), n)
    is_top = h == top[doc]
    d_h = (is_top * d_both[doc, :FEATURES] + d_both[doc, FEATURES:] / n[doc, None]) * (h > 0)
    d_z = (d_h @ model["mix"].T) * (z > 0)
    half = np.where(from_second, second[:, None], first[:, None])
    column = np.broadcast_to(np.arange(FILTERS), half.shape)
    place = half * HALF_CHUNK + where[half, column]
    d_filters = np.zeros_like(f)
    for j in range(WIDTH):
        np.add.at(d_filters[j], (data[place + j], column), d_z)
    return {"filters": d_filters, "bias": d_z.sum(0), "mix": z.T @ d_h, "mix_bias": d_h.sum(0),
            "out": both.T @ d_logit, "out_bias": d_logit.sum(keepdims=True)}


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training: a repeatable quarter by checksum of its id."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, sample: int = 1500, text: str = "text") -> Model:
    """Train on at most ``sample`` labelled documents that aren't held out.

    Which ones follows from a hash of their ids, so a rerun trains the same model.
    """
    chosen = (labels.where(~held_out() & F.col("quality").isNotNull())
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id")).limit(sample))
    rows = (docs.select("doc_id", whole_text(text).alias("text"))
            .join(F.broadcast(chosen), "doc_id").collect())
    rows.sort(key=lambda r: r.doc_id)
    return train([r.text.encode() for r in rows], [r.quality for r in rows])


_scorers: dict[int, Scorer] = {}


def quality_score(spark, text: Column, model: Model) -> Column:
    """Probability between 0 and 1 that a whole text is of good quality; null reads as empty."""
    shared = spark.sparkContext.broadcast((hash(model["filters"].tobytes()), model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        key, own = shared.value
        if key not in _scorers:
            _scorers.clear()
            _scorers[key] = Scorer(own)
        return pa.array(_scorers[key].score([(t.as_py() or "").encode() for t in texts]),
                        pa.float64())

    return score(text)
