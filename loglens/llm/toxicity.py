"""A toxicity classifier: FTRL-proximal logistic regression on hashed n-grams."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.columns import with_computed
from loglens.llm.hashing import ALPHANUMERIC, window_hashes, word_hashes

#: Features are hashed into so many slots; a power of two.
SLOTS = 1 << 20


def features_of(text: bytes | None) -> np.ndarray:
    """Distinct slots of a text's words, word pairs and pairs with one word between.

    ASCII letters are lower-cased. Null and empty texts have none.
    """
    words = word_hashes((text or b"").lower(), ALPHANUMERIC)
    grams = np.concatenate([window_hashes(words, 1), window_hashes(words, 2), window_hashes(words, 2, gap=1)])
    return np.unique(grams & np.uint64(SLOTS - 1)).astype(np.int32)


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, x))))


class FtrlModel:
    """Sparse weights learned example by example.

    Every coordinate has its own learning rate, which falls with the gradients
    it has seen; the L1 term keeps weights at zero until the evidence for them
    exceeds it, so the model that tasks receive stays small.
    """

    def __init__(self, rate: float = 3.0, smoothing: float = 1.0, l1: float = 12.0, l2: float = 1.0):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.pull, self.seen = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def _weights(self, slots: np.ndarray) -> np.ndarray:
        pull = self.pull[slots]
        l1 = np.where(slots == SLOTS, 0.0, self.l1)  # the intercept is not shrunk
        scale = (self.smoothing + np.sqrt(self.seen[slots])) / self.rate + self.l2
        return np.where(np.abs(pull) <= l1, 0.0, (np.sign(pull) * l1 - pull) / scale)

    def learn(self, slots: np.ndarray, label: int) -> None:
        slots = np.append(slots, SLOTS)
        weights = self._weights(slots)
        gradient = _sigmoid(weights.sum()) - label
        seen = self.seen[slots]
        self.pull[slots] += gradient - (np.sqrt(seen + gradient**2) - np.sqrt(seen)) / self.rate * weights
        self.seen[slots] = seen + gradient**2

    def sparse(self) -> tuple[np.ndarray, np.ndarray]:
        """The slots with a weight, and their weights; the last is the intercept."""
        weights = self._weights(np.arange(SLOTS + 1))
        slots = np.append(np.flatnonzero(weights[:-1]), SLOTS)
        return slots.astype(np.int32), weights[slots].astype(np.float32)


def fit_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                 label: str = "toxic", max_examples: int = 8_000, passes: int = 5,
                 seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Weights learned from at most ``max_examples`` labelled documents.

    They are the labelled rows with the smallest seeded hashes of their keys,
    so reruns use the same ones. Rows with a null key or label are not used;
    without any example every text scores one half.
    """
    chosen = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna().orderBy(
        F.xxhash64(F.lit(seed), "key"), "label").limit(max_examples)
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = with_computed(texts.join(F.broadcast(chosen), "key").select("key", "label", "text"), F.col("text"),
                         "slots binary", lambda data: (features_of(data).tobytes(),)).drop("text").toArrow()
    order = pc.sort_indices(found, [(column, "ascending") for column in found.column_names]).to_pylist()
    examples = [(np.frombuffer(found["slots"][i].as_buffer(), np.int32), found["label"][i].as_py()) for i in order]
    model, rng = FtrlModel(), np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(examples)):
            model.learn(*examples[i])
    return model.sparse()


def score_toxicity(documents: DataFrame, weights: tuple[np.ndarray, np.ndarray], text: str = "text") -> DataFrame:
    """``documents`` with ``score``, from 0 to 1; higher means likelier toxic.

    Whole texts are scored; null and empty ones get the intercept's score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    dense: list[np.ndarray] = []

    def score(data: bytes | None) -> tuple[float]:
        if not dense:
            slots, values = shared.value
            dense.append(np.zeros(SLOTS + 1, np.float32))
            dense[0][slots] = values
        return (_sigmoid(float(dense[0][features_of(data)].sum(dtype=np.float64)) + float(dense[0][SLOTS])),)

    return with_computed(documents, F.col(text), "score double", score)
