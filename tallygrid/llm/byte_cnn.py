"""A small byte-level convolutional network for text classification.

The network embeds each byte, convolves filters over all windows of ``KERNEL_WIDTH`` bytes, applies
global max pooling, and produces one probability with a logistic unit. Filters this narrow cannot
detect repeated words, so a repetition vector (``echo``) is added to the embedding of each byte
that continues a repetition.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np

from tallygrid.llm.batches import lengths_to_offsets

KERNEL_WIDTH = 8
EMBEDDING_DIM = 8
NUM_FILTERS = 16
CHUNK_BYTES = 1 << 15

# A byte counts as repeated if the _REPEAT_RUN_LENGTH bytes ending at it also occur at most
# _REPEAT_LAG bytes earlier in the same text.
_REPEAT_RUN_LENGTH = 32
_REPEAT_LAG = 32

_PADDING_SYMBOL = 256
_NUM_SYMBOLS = 257
_TEXT_INDEX_SHIFT = 9


@dataclass
class ByteNetwork:
    """The weights of the network."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network with random filters.

        Negative output weights make every filter start as a defect detector, which suits max
        pooling.
        """
        return cls(
            embedding=rng.normal(0, 0.1, (_NUM_SYMBOLS, EMBEDDING_DIM)).astype(
                np.float32
            ),
            echo=rng.normal(0, 1.0, EMBEDDING_DIM).astype(np.float32),
            filters=rng.normal(
                0, 0.1, (KERNEL_WIDTH * EMBEDDING_DIM, NUM_FILTERS)
            ).astype(np.float32),
            filter_bias=np.zeros(NUM_FILTERS, np.float32),
            output=np.full(NUM_FILTERS, -0.3, np.float32),
            output_bias=np.full(1, 3.0, np.float32),
        )

    def probabilities(
        self, texts: Sequence[bytes], chunk_bytes: int = CHUNK_BYTES
    ) -> np.ndarray:
        """Return the probability of label 1 for each text.

        Texts are processed in chunks that overlap by the receptive field of the convolution and
        repetition detection. This bounds activation memory and gives the same result as processing
        each text in one pass.
        """
        stream, offsets = _concat_with_padding(texts)
        table = self._table()
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets) // KERNEL_WIDTH
        )
        pooled = np.full((len(texts), NUM_FILTERS), -np.inf, np.float32)
        for start in range(0, offsets[-1], chunk_bytes):
            end = min(start + chunk_bytes, offsets[-1])
            lookback = min(start, _REPEAT_RUN_LENGTH + _REPEAT_LAG)
            symbols = _to_embedding_indices(
                stream[start - lookback : end + KERNEL_WIDTH]
            )[lookback:]
            max_activations = self._responses(table.take(symbols, axis=0)).max(axis=0)
            rows, text_starts = np.unique(
                text_indices[start // KERNEL_WIDTH : end // KERNEL_WIDTH],
                return_index=True,
            )
            pooled[rows] = np.maximum(
                pooled[rows], np.maximum.reduceat(max_activations, text_starts)
            )
        return self._decide(pooled)[1]

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> "ByteNetwork":
        """Return the gradient of the mean log loss.

        Because of max pooling, only the window with each filter's maximum activation contributes.
        """
        table = self._table()
        symbols = np.array([self._strongest_windows(table, text) for text in texts])
        windows = table[symbols].reshape(len(texts), NUM_FILTERS, -1)
        hidden, predicted = self._decide(np.einsum("tfi,if->tf", windows, self.filters))

        grad_logits = (predicted - labels) / len(texts)
        grad_pooled = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_table = np.zeros_like(table)
        grad_windows = grad_pooled[:, :, None] * self.filters.T
        np.add.at(grad_table, symbols.ravel(), grad_windows.reshape(-1, EMBEDDING_DIM))
        return ByteNetwork(
            embedding=grad_table[:_NUM_SYMBOLS] + grad_table[_NUM_SYMBOLS:],
            echo=grad_table[_NUM_SYMBOLS:].sum(axis=0),
            filters=np.einsum("tfi,tf->if", windows, grad_pooled),
            filter_bias=grad_pooled.sum(axis=0),
            output=grad_logits @ hidden,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _table(self) -> np.ndarray:
        return np.concatenate([self.embedding, self.embedding + self.echo])

    def _responses(self, embedded: np.ndarray) -> np.ndarray:
        """Convolve the filters over the embedded bytes.

        Element ``[p, i, f]`` is the activation of filter ``f`` on the window starting at
        ``KERNEL_WIDTH * i + p``. The windows for a given ``p`` are contiguous, so they can be
        reshaped into a matrix without copying.
        """
        n = len(embedded) // KERNEL_WIDTH - 1
        activations = np.empty((KERNEL_WIDTH, n, NUM_FILTERS), self.filters.dtype)
        for p in range(KERNEL_WIDTH):
            np.matmul(
                embedded[p : p + n * KERNEL_WIDTH].reshape(n, -1),
                self.filters,
                out=activations[p],
            )
        return activations

    def _strongest_windows(self, table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        activations = self._responses(table.take(symbols, axis=0))
        rows = activations.max(axis=0).argmax(axis=0)
        starts = KERNEL_WIDTH * rows + activations[
            :, rows, np.arange(NUM_FILTERS)
        ].argmax(axis=0)
        return symbols[starts[:, None] + np.arange(KERNEL_WIDTH)]

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled.astype(float) + self.filter_bias, 0)
        return hidden, 0.5 + 0.5 * np.tanh(
            (hidden @ self.output + self.output_bias) / 2
        )


def symbols_of(text: bytes) -> np.ndarray:
    """Encode a text as the embedding indices that :meth:`ByteNetwork.gradients` expects."""
    return _to_embedding_indices(_concat_with_padding([text])[0])


def train_network(
    texts: Sequence[bytes],
    labels: Sequence[int],
    steps: int = 300,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    l2_penalty: float = 0.003,
    seed: int = 0,
) -> ByteNetwork:
    """Train all weights on whole texts using Adam, with linear learning rate decay to zero.

    The L2 penalty keeps filters from overfitting a few examples. With no training examples, the
    network predicts 0.5 for every text.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not texts:
        network.output[:] = network.output_bias[:] = 0
        return network
    examples = [symbols_of(text) for text in texts]
    targets = np.array(labels)
    weights = list(vars(network).values())
    first_moments, second_moments = (
        [np.zeros_like(w) for w in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(examples), size=batch_size)
        grads = astuple(
            network.gradients(
                [examples[i] for i in batch_indices], targets[batch_indices]
            )
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, m, v, grad in zip(
            weights, first_moments, second_moments, grads, strict=True
        ):
            if weight is not network.output_bias:
                grad = grad + l2_penalty * weight
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _concat_with_padding(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into one symbol stream and return it with each text's window offset.

    Padding prevents a window from spanning two texts. The high bits store the text index, so
    repetitions are never detected across adjacent texts.
    """
    padded_lengths = np.array(
        [KERNEL_WIDTH * (2 + len(text) // KERNEL_WIDTH) for text in texts], np.int64
    )
    offsets = lengths_to_offsets(padded_lengths)
    stream = np.full(offsets[-1] + KERNEL_WIDTH, _PADDING_SYMBOL, np.uint16)
    for index, (text, start) in enumerate(
        zip(texts, offsets[:-1] + KERNEL_WIDTH, strict=True)
    ):
        index_bits = np.uint16(index % 64 << _TEXT_INDEX_SHIFT)
        stream[start : start + len(text)] = np.frombuffer(text, np.uint8) | index_bits
    return stream, offsets


def _to_embedding_indices(stream: np.ndarray) -> np.ndarray:
    """Map symbols to embedding table indices. Repeated bytes use the second half of the table."""
    repeats = np.zeros((_REPEAT_LAG, len(stream)), bool)
    for lag in range(1, _REPEAT_LAG + 1):
        np.equal(stream[lag:], stream[:-lag], out=repeats[lag - 1, lag:])
    repeats &= stream != _PADDING_SYMBOL
    run_length = 1
    while run_length < _REPEAT_RUN_LENGTH:
        repeats = repeats[:, run_length:] & repeats[:, :-run_length]
        run_length = 2 * run_length
    symbols = stream & ((1 << _TEXT_INDEX_SHIFT) - 1)
    symbols[run_length - 1 :] += repeats.any(axis=0) * np.uint16(_NUM_SYMBOLS)
    return symbols
