"""A fastText-style classifier on averaged subword embeddings (Joulin et al., EACL 2017), small enough to broadcast."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillvoice.llm.workers import hash_ngrams, hash_words

# Embedding rows reserved for the end-of-text and repeated-word-trigram features. No n-gram hashes to them.
END_ROW, REPEAT_ROW, RESERVED_ROWS = 0, 1, 2
CHARACTERS_AT_ONCE = 1 << 18
# Repetition alone often identifies low-quality text. Dropout on that feature makes the model learn the n-grams too.
REPEAT_DROPOUT = 0.1


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Maps text to embedding table indices using feature hashing."""

    rows: int = 1 << 18
    character_ngrams: tuple[int, ...] = (1, 2, 3)
    word_ngrams: tuple[int, ...] = (1,)

    def of(self, text: bytes) -> np.ndarray:
        """Return the embedding index of every n-gram in a UTF-8 text, including duplicates.

        Mean pooling loses text length and repetition, so two reserved rows encode them: the weight of ``END_ROW``
        decreases with length, and the weight of ``REPEAT_ROW`` increases with repetition.
        """
        word_hashes = hash_words(text)
        index_arrays = [
            self._rows(hash_ngrams(word_hashes, length)) for length in self.word_ngrams
        ]
        code_points = np.frombuffer(
            text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        for start in range(0, len(code_points), CHARACTERS_AT_ONCE):
            for length in self.character_ngrams:
                chunk = code_points[start : start + CHARACTERS_AT_ONCE + length - 1]
                index_arrays.append(self._rows(hash_ngrams(chunk, length)))
        trigrams = np.sort(hash_ngrams(word_hashes, 3))
        num_repeats = np.count_nonzero(trigrams[1:] == trigrams[:-1])
        # Each word produces many character n-grams, so repeat the reserved indices to give them the weight of a word.
        word_weight = 1 + sum(map(len, index_arrays)) // max(len(word_hashes), 1)
        reserved_indices = np.repeat(
            np.array([END_ROW, REPEAT_ROW], np.int32),
            [word_weight, word_weight * num_repeats],
        )
        return np.concatenate([*index_arrays, reserved_indices])

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes >> np.uint64(32)) * np.uint64(
            self.rows - RESERVED_ROWS
        ) >> np.uint64(32)
        return buckets.astype(np.int32) + RESERVED_ROWS


@dataclass(frozen=True)
class SubwordModel:
    """Binary classifier that applies a linear output layer to mean-pooled embeddings of hashed n-grams."""

    subwords: SubwordFeaturizer
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, text: bytes) -> float:
        """Return the probability of class 1. A two-class softmax equals the sigmoid of the logit margin."""
        margin = self._margins[self.subwords.of(text)].mean(dtype=np.float64)
        return float(0.5 + 0.5 * np.tanh(margin / 2))

    @cached_property
    def _margins(self) -> np.ndarray:
        """Precompute each embedding's margin. The output layer is linear, so it need not be applied per text."""
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0])


def train_sgd(
    texts: Iterable[bytes],
    labels: list[int],
    featurizer: SubwordFeaturizer,
    embedding_dim: int,
    num_steps: int,
    learning_rate: float,
    seed: int,
) -> SubwordModel:
    """Minimize softmax loss using SGD, with one example per step and a learning rate that decays linearly to 0.

    With no training examples, the model scores every text as 0.5.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((featurizer.rows, embedding_dim), np.float32)
    output_weights = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(
        np.float32
    )
    examples = []
    for text in texts:
        indices, counts = np.unique(featurizer.of(text), return_counts=True)
        examples.append((indices, (counts / counts.sum()).astype(np.float32)))

    order = rng.permutation(np.arange(num_steps) % len(examples)) if examples else []
    for step, example_index in enumerate(order):
        indices, weights = examples[example_index]
        if rng.random() < REPEAT_DROPOUT:
            weights = weights * (indices != REPEAT_ROW)
            weights /= weights.sum()
        vectors = embeddings.take(indices, axis=0)
        pooled = weights @ vectors
        logits = pooled @ output_weights
        exp_logits = np.exp(logits - logits.max())
        grad = exp_logits / exp_logits.sum()
        grad[labels[example_index]] -= 1
        grad *= learning_rate * (1 - step / num_steps)
        # Normalize by the sum of squared weights so the update to the pooled embedding is independent of text length.
        embeddings[indices] = vectors - np.outer(
            weights / (weights @ weights), output_weights @ grad
        )
        output_weights -= np.outer(pooled, grad) / (1 + pooled @ pooled)
    return SubwordModel(featurizer, embeddings, output_weights)
