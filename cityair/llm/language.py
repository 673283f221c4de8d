"""Language of texts by a small convolutional network over bytes.

Filters of several widths run over embedded bytes, each keeps its largest response in a window
(max pooling), and a softmax layer weighs these. The network is trained with numpy on labelled
texts and applied to all windows of every text; a text's language has the highest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityair.llm.sampling import sampled_ids
from cityair.llm.words import text_bytes

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS, EMBEDDING = 24, 8
#: Labelled documents to learn from, each with its whole text.
LABELLED = 2000
EPOCHS, BATCH, RATE = 3, 64, 0.01
UNKNOWN = "und"


def byte_windows(text: bytes) -> np.ndarray:
    """Consecutive windows of the whole text, the last one filled up with spaces."""
    data = np.frombuffer(text + b" " * (-len(text) % WINDOW_BYTES), np.uint8)
    return data.reshape(-1, WINDOW_BYTES)


@dataclass
class ByteNetwork:
    """Weights: bytes (256, E), a filter bank (width, E, F) for each width, and the softmax layer."""

    languages: list[str]
    weights: list[np.ndarray]

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        shapes = [(256, EMBEDDING), *((w, EMBEDDING, FILTERS) for w in WIDTHS), (len(WIDTHS) * FILTERS, len(languages)), (len(languages),)]
        return cls(languages, [(rng.normal(size=s) * (0.3 if len(s) > 1 else 0)).astype(np.float32) for s in shapes])

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's largest response, and the filters' responses everywhere."""
        embedded = self.weights[0][windows]
        responses = []
        for bank in self.weights[1:-2]:
            n = WINDOW_BYTES - len(bank) + 1
            responses.append(sum(embedded[:, k: k + n] @ part for k, part in enumerate(bank)))
        return np.maximum(np.concatenate([r.max(axis=1) for r in responses], axis=1), 0), responses

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights[-2] + self.weights[-1]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, for each of the weights."""
        pooled, responses = self.pooled(windows)
        error = self.probabilities(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights[-2].T) * (pooled > 0)
        bytes_gradient, banks = np.zeros_like(self.weights[0]), []
        for i, (bank, response) in enumerate(zip(self.weights[1:-2], responses)):
            own = back[:, i * FILTERS: (i + 1) * FILTERS]
            places = response.argmax(axis=1)[:, :, None] + np.arange(len(bank))  # window, filter, byte of the filter
            seen = windows[np.arange(len(windows))[:, None, None], places]
            banks.append(np.einsum("wf,wfke->kef", own, self.weights[0][seen]))
            np.add.at(bytes_gradient, seen, own[:, :, None, None] * bank.transpose(2, 0, 1))
        return [bytes_gradient, *banks, pooled.T @ error, error.sum(axis=0)]

    def train(self, windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> None:
        """Adam over shuffled batches; some windows are shortened, as short texts are."""
        means, squares, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for epoch in range(EPOCHS):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), BATCH):
                batch = windows[order[at: at + BATCH]].copy()
                lengths = np.where(rng.random(len(batch)) < 0.4, rng.integers(8, WINDOW_BYTES, len(batch)), WINDOW_BYTES)
                batch[np.arange(WINDOW_BYTES) >= lengths[:, None]] = 32
                step += 1
                rate = RATE * (1 - epoch / EPOCHS)
                for w, g, m, s in zip(self.weights, self.gradients(batch, labels[order[at: at + BATCH]]), means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text that isn't empty, and its mean probability over all windows."""
        languages, scores = [], []
        parts = [byte_windows(t) for t in texts]
        windows = np.concatenate(parts) if parts else np.zeros((0, WINDOW_BYTES), np.uint8)
        each = [self.probabilities(self.pooled(windows[i: i + BATCH])[0]) for i in range(0, len(windows), BATCH)]
        each, at = np.concatenate(each) if each else None, 0
        for part in parts:
            mean = each[at: at + len(part)].mean(axis=0)
            at += len(part)
            languages.append(self.languages[int(mean.argmax())])
            scores.append(min(1.0, float(mean.max())))
        return languages, scores


def fit_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", labelled: int = LABELLED, seed: int = 1) -> ByteNetwork:
    """A network trained on all windows of about `labelled` of the documents with a text and a language."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")).dropna()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch["language"].to_pylist(), text_bytes(batch["text"])):
                windows = byte_windows(text)
                yield pa.RecordBatch.from_pydict({"language": pa.array([language] * len(windows), pa.string()), "window": pa.array([w.tobytes() for w in windows], pa.binary())})

    rows = docs.join(F.broadcast(sampled_ids(docs, "id", labelled)), "id").mapInArrow(run, "language string, window binary").toPandas()
    rows = rows.sort_values(["window", "language"])  # the order in which tasks end must not matter
    languages = sorted(set(rows["language"])) or [UNKNOWN]
    rng = np.random.default_rng(seed)
    network = ByteNetwork.new(languages, rng)
    if len(languages) > 1:
        windows = np.stack([np.frombuffer(w, np.uint8) for w in rows["window"]])
        network.train(windows, np.searchsorted(languages, rows["language"].to_numpy(str)), rng)
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, `language` and `score`, the language's mean probability.

    Null texts and texts without any letter are `und` with score 0; signs such as ² and ½ are no letters. Very long texts are read whole. Rows repeated are judged each, other columns
    are ignored, and an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
            languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            for at in range(0, len(known), 256):
                some = known[at: at + 256]
                for i, language, score in zip(some, *network.predict([texts[i].encode() for i in some])):
                    languages[i], scores[i] = language, score
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["id", "language", "score"])

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, language string, score double").withColumnRenamed("id", id_column)
