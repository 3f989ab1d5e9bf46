"""A CNN text classifier in NumPy, based on Kim, "Convolutional Neural Networks for Sentence Classification".

Each word vector is the sum of three hashed embeddings: one for the word and two for its stems. Filters of several
widths are convolved over the vectors, max-pooled over the text, and fed to a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from jobtrail.llm.hashing import PUNCTUATION_TRANSLATION, WordBatch, distinct
from jobtrail.llm.texts import chunk_by_size

STEM_BYTES = (5, 7)
KERNEL_WIDTHS = (1, 2, 3)
N_FILTERS = 8
EMBEDDING_DIM = 8
MAX_EMBEDDINGS = 1 << 17
_N_HASH_SLOTS = 1 << 21
# The activation slope for negative inputs, which lets a dead filter recover during training.
_LEAKY_RELU_SLOPE = 0.1
# Padding tokens after each text, so that no filter overlaps the next text and an empty text still has a position.
_PADDING_WIDTH = max(KERNEL_WIDTHS)


@dataclass
class TextCNN:
    """Text CNN with hashed embeddings. The low bits of a hash select a slot holding an embedding index. If that
    embedding's key differs from the full hash, padding embedding 0 is used, so colliding words do not share weights.

    ``filters`` holds one array per kernel width, indexed by position, filter and embedding dimension.
    """

    slots: np.ndarray
    keys: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        embedding_ids, offsets = self.embedding_rows(texts)
        pooled = np.maximum.reduceat(
            self.responses(self.vectors(embedding_ids), offsets), offsets[:-1], axis=1
        )
        return self.decide(pooled.T)[1]

    def embedding_rows(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices for each token position, and the offsets that delimit the texts."""
        hashes, offsets = _hash_texts(texts)
        embedding_ids = self.slots.take(hashes.view(np.int64) & (_N_HASH_SLOTS - 1))
        return embedding_ids * (self.keys.take(embedding_ids) == hashes), offsets

    def vectors(self, embedding_ids: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(ids, axis=0) for ids in embedding_ids)

    def responses(self, vectors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each filter's feature map. Windows that cross into the next text are masked out of max pooling."""
        feature_maps = np.zeros(
            (len(KERNEL_WIDTHS), N_FILTERS, len(vectors)), np.float32
        )
        for feature_map, filters in zip(feature_maps, self.filters):
            for shift, weights in enumerate(filters):
                feature_map[:, : len(vectors) - shift] += weights @ vectors[shift:].T
                feature_map[:, offsets[1:] - shift if shift else []] = -np.inf
        return feature_maps.reshape(-1, len(vectors))

    def decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the filter activations and predicted probability for each text."""
        pre_activations = pooled + self.filter_biases
        activations = np.maximum(pre_activations, _LEAKY_RELU_SLOPE * pre_activations)
        return activations, 0.5 + 0.5 * np.tanh(
            (activations.astype(float) @ self.output + self.output_bias) / 2
        )


def train_network(
    texts: Sequence[str],
    labels: Sequence[int],
    n_epochs: int = 2,
    batch_size: int = 32,
    learning_rate: float = 0.02,
) -> TextCNN:
    """Train a network on 0/1 labels using AdaGrad and logistic loss. Training is deterministic."""
    rng = np.random.default_rng(0)
    targets = np.array(labels, np.float32)
    network = _init_network(texts, targets, rng)
    examples = [
        example
        for embedding_ids, offsets in map(network.embedding_rows, chunk_by_size(texts))
        for example in np.split(embedding_ids, offsets[1:-1], axis=1)
    ]
    # Assign words to dimensions round-robin, so several weak signals in a text reach different filters and add up.
    vocab_ids = np.arange(len(network.keys))
    network.embeddings[vocab_ids, vocab_ids % EMBEDDING_DIM] = (
        _estimate_word_attributions(examples, targets, len(vocab_ids))
    )

    parameters = [
        network.embeddings,
        *network.filters,
        network.filter_biases,
        network.output,
        network.output_bias,
    ]
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    for _ in range(n_epochs):
        for batch in chunk_by_size(
            rng.permutation(len(examples)), lambda _: 0, batch_size
        ):
            active_ids, gradients = compute_gradients(
                network, [examples[index] for index in batch], targets[batch]
            )
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                rows = active_ids if parameter is network.embeddings else slice(None)
                accumulator[rows] += gradient**2
                parameter[rows] -= learning_rate * gradient / np.sqrt(accumulator[rows])
    return network


def compute_gradients(
    network: TextCNN, examples: list[np.ndarray], targets: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return the embedding indices that affect the batch loss, and gradients for those rows and the other parameters.

    Max pooling propagates the gradient to one position per text and filter, so only those positions are visited.
    """
    embedding_ids = np.hstack(examples)
    offsets = np.cumsum([0, *(example.shape[1] for example in examples)])
    vectors = network.vectors(embedding_ids)
    feature_maps = network.responses(vectors, offsets)
    max_positions = np.array(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    activations, probabilities = network.decide(
        feature_maps[np.arange(len(feature_maps)), max_positions]
    )
    errors = (probabilities - targets).astype(np.float32)
    pooled_grads = np.outer(errors, network.output) * np.where(
        activations > 0, 1, _LEAKY_RELU_SLOPE
    )

    filter_grads = []
    positions = []
    position_grads = []
    for filters, window_starts, upstream_grads in zip(
        network.filters,
        np.hsplit(max_positions, len(KERNEL_WIDTHS)),
        np.hsplit(pooled_grads, len(KERNEL_WIDTHS)),
    ):
        window_positions = window_starts + np.arange(len(filters))[:, None, None]
        filter_grads.append(
            np.einsum("tf,stfd->sfd", upstream_grads, vectors[window_positions])
        )
        positions.append(window_positions.ravel())
        position_grads.append(
            np.einsum("tf,sfd->stfd", upstream_grads, filters).reshape(
                -1, EMBEDDING_DIM
            )
        )
    active_ids, inverse_indices = np.unique(
        embedding_ids[:, np.concatenate(positions)], return_inverse=True
    )
    embedding_grads = np.zeros((len(active_ids), EMBEDDING_DIM), np.float32)
    np.add.at(
        embedding_grads,
        inverse_indices.ravel(),
        np.vstack(position_grads * len(embedding_ids)),
    )
    embedding_grads[active_ids == 0] = 0
    return active_ids, [
        embedding_grads,
        *filter_grads,
        pooled_grads.sum(axis=0),
        errors @ activations,
        errors.sum(keepdims=True),
    ]


def _hash_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    words = WordBatch([text.lower() for text in texts], PUNCTUATION_TRANSLATION)
    return words.spaced(
        np.array([words.hashes(), *map(words.stem_hashes, STEM_BYTES)]), _PADDING_WIDTH
    )


def _count_document_frequencies(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order and the document frequency of each."""
    keys = np.zeros(1, np.uint64)
    doc_freqs = np.ones(1, np.int32)
    for hashes, offsets in map(_hash_texts, chunk_by_size(texts, budget=1 << 20)):
        per_doc_keys = np.concatenate(
            [
                distinct(doc_hashes.ravel())
                for doc_hashes in np.split(hashes, offsets[1:-1], axis=1)
            ]
        )
        batch_keys, counts = np.unique(per_doc_keys, return_counts=True)
        indices = np.searchsorted(keys, batch_keys)
        is_new = keys.take(indices, mode="clip") != batch_keys
        doc_freqs[indices[~is_new]] += counts[~is_new]
        keys = np.insert(keys, indices[is_new], batch_keys[is_new])
        doc_freqs = np.insert(doc_freqs, indices[is_new], counts[is_new])
    return keys, doc_freqs


def _init_network(
    texts: Sequence[str], targets: np.ndarray, rng: np.random.Generator
) -> TextCNN:
    """Allocate embeddings to the hashes most associated with label 1, and initialize each filter on one dimension."""
    keys, doc_freqs = _count_document_frequencies(texts)
    positive_keys, counts = _count_document_frequencies(
        [text for text, target in zip(texts, targets) if target]
    )
    n_positive = np.zeros(len(keys))
    n_positive[np.searchsorted(keys, positive_keys)] = counts
    priority = (n_positive**2 / (doc_freqs + 1) + np.log(doc_freqs))[1:]
    keys = np.insert(
        keys[1:][np.argsort(-priority, kind="stable")[: MAX_EMBEDDINGS - 1]], 0, 0
    )
    slots = np.zeros(_N_HASH_SLOTS, np.int32)
    occupied_slots, embedding_ids = np.unique(
        keys.view(np.int64) & (_N_HASH_SLOTS - 1), return_index=True
    )
    slots[occupied_slots] = embedding_ids

    def sample_noise(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    identity = np.eye(N_FILTERS, EMBEDDING_DIM, dtype=np.float32)
    filters = [
        identity + sample_noise(0.05 / width, width, N_FILTERS, EMBEDDING_DIM)
        for width in KERNEL_WIDTHS
    ]
    n_pooled = len(KERNEL_WIDTHS) * N_FILTERS
    return TextCNN(
        slots,
        keys,
        sample_noise(0.01, len(keys), EMBEDDING_DIM) * (keys != 0)[:, None],
        filters,
        np.zeros(n_pooled, np.float32),
        np.full(n_pooled, 12 / len(KERNEL_WIDTHS), np.float32),
        np.full(1, -4, np.float32),
    )


def _estimate_word_attributions(
    examples: list[np.ndarray],
    targets: np.ndarray,
    n_embeddings: int,
    n_iterations: int = 8,
    smoothing: float = 4,
) -> np.ndarray:
    """Estimate, for each embedding, the probability that its word alone makes a text positive.

    With random initialization, max pooling would rarely select the few informative words. Training therefore starts
    from this estimate, a noisy-OR model fitted by expectation maximization: each positive label is attributed across
    the words of its text, and each word gets a pseudocount of ``smoothing`` additional negative texts.
    """
    positive_examples = [
        distinct(example.ravel())
        for example, target in zip(examples, targets)
        if target
    ]
    doc_freqs = np.full(n_embeddings, float(smoothing))
    for example in examples:
        doc_freqs[distinct(example.ravel())] += 1
    probabilities = np.full(n_embeddings, 1e-3) * (np.arange(n_embeddings) > 0)
    for _ in range(n_iterations):
        expected_counts = np.zeros(n_embeddings)
        for embedding_ids in positive_examples:
            word_probabilities = probabilities[embedding_ids]
            expected_counts[embedding_ids] += word_probabilities / max(
                1 - np.prod(1 - word_probabilities), 1e-12
            )
        probabilities = expected_counts / doc_freqs
    return probabilities
