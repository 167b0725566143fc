"""Segmentation lattices over a subword vocabulary, marginalised with the forward-backward algorithm."""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.workers import ranges, run_start_mask

# Longer words are split into chunks that are treated as separate words, since the forward pass takes one step per byte.
MAX_WORD_BYTES = 1024

# Size budget for one lattice, measured as the number of bytes times the number of models.
_LATTICE_CELLS = 1 << 19


class Trie:
    """A compact bitmap trie (a few megabytes). Node ids are breadth-first from root 0, so siblings are consecutive.

    Each node stores its outgoing bytes in a bitmap of four 64-bit words, and children are located by popcount.
    """

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        node_ids = {
            text: node
            for node, text in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        edges = np.array(
            [node_ids[text[:-1]] << 8 | text[-1] for text in node_ids if text],
            np.uint64,
        )
        self._bits = np.zeros(4 * len(node_ids), np.uint64)
        np.bitwise_or.at(self._bits, edges >> 6, 1 << (edges & 63))
        counts = np.bitwise_count(self._bits)
        self._first_child = 1 + np.cumsum(counts, dtype=np.int32) - counts
        self.piece_of = np.full(len(node_ids), -1, np.int32)
        self.piece_of[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding next byte, or 0 if there is none."""
        word_index = 4 * nodes + (next_bytes >> 6)
        bit = np.uint64(1) << (next_bytes & 63)
        bits = self._bits.take(word_index)
        return (
            self._first_child.take(word_index) + np.bitwise_count(bits & (bit - 1))
        ) * (bits & bit != 0)


class Vocabulary:
    """A byte-level subword vocabulary backed by a trie. It includes every single byte, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )

    @classmethod
    def from_ranks(cls, content: str) -> "Vocabulary":
        """Parse a rank file in which each line starts with a Base64-encoded piece."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in content.splitlines()
                if line.strip()
            ]
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def __reduce__(self):
        return Vocabulary, (self.pieces,)

    @cached_property
    def trie(self) -> Trie:
        return Trie(self.pieces)


@dataclass(frozen=True)
class Lattice:
    """The segmentation lattice for a batch of words. Each word has a cell before every byte and one after the last.

    `edges` holds (source cells, target cells, piece ids) arrays. No cell repeats within one entry, and
    entries are in topological order: all edges into a cell precede the edges out of it.
    """

    words: np.ndarray
    first_cells: np.ndarray
    last_cells: np.ndarray
    edges: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over segmentations, per column of `log_probabilities`."""
        return self._sweep(self.first_cells, self.edges, log_probabilities)[
            self.last_cells
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, using `weights` as word frequencies."""
        forward = self._sweep(self.first_cells, self.edges, log_probabilities)
        reversed_edges = [
            (ends, starts, pieces) for starts, ends, pieces in reversed(self.edges)
        ]
        backward = self._sweep(self.last_cells, reversed_edges, log_probabilities)
        forward += np.repeat(
            np.log(weights) - forward[self.last_cells],
            self.last_cells - self.first_cells + 1,
        )
        starts, ends, pieces = map(np.concatenate, zip(*self.edges))
        posteriors = np.exp(
            forward[starts] + log_probabilities[pieces] + backward[ends]
        )
        return np.bincount(pieces, posteriors, len(log_probabilities))

    def _sweep(
        self, initial_cells: np.ndarray, edges: list, log_probabilities: np.ndarray
    ) -> np.ndarray:
        # Use a C-contiguous array; otherwise each `take` would first copy the whole model.
        log_probabilities = np.ascontiguousarray(log_probabilities)
        log_sums = np.full(
            (self.last_cells[-1] + 1, *log_probabilities.shape[1:]), -np.inf
        )
        log_sums[initial_cells] = 0
        for starts, ends, pieces in edges:
            incoming = log_sums.take(starts, axis=0) + log_probabilities.take(
                pieces, axis=0
            )
            log_sums[ends] = np.logaddexp(log_sums.take(ends, axis=0), incoming)
        return log_sums


def iter_lattices(
    words: pa.Array, vocabulary: Vocabulary, num_models: int = 1
) -> Iterator[Lattice]:
    """Yield size-bounded lattices covering all non-empty words, with each word prefixed by a space."""
    non_empty = np.flatnonzero(pc.binary_length(words).to_numpy())
    prefixed = pc.binary_replace_slice(words.take(non_empty), 0, 0, " ")
    data = np.frombuffer(prefixed.buffers()[2] or b"", np.uint8)
    sizes = pc.binary_length(prefixed).to_numpy()
    num_chunks = -(-sizes // MAX_WORD_BYTES)
    offsets = MAX_WORD_BYTES * ranges(np.zeros_like(num_chunks), num_chunks)
    starts = np.repeat(np.cumsum(sizes) - sizes, num_chunks) + offsets
    word_ids = np.repeat(non_empty, num_chunks)
    sizes = np.minimum(np.repeat(sizes, num_chunks) - offsets, MAX_WORD_BYTES)
    longest_first = np.argsort(-sizes, kind="stable")
    batch_ids = np.cumsum(sizes[longest_first]) * num_models // _LATTICE_CELLS
    for batch in np.split(longest_first, np.flatnonzero(np.diff(batch_ids)) + 1):
        if len(batch):
            yield _build_lattice(
                data, word_ids[batch], starts[batch], sizes[batch], vocabulary
            )


def _build_lattice(
    data: np.ndarray,
    word_ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    vocabulary: Vocabulary,
) -> Lattice:
    """Build a lattice by traversing the trie from every byte offset at once.

    Words must be sorted longest first. Edges are ordered by their start offset within the word.
    """
    trie = vocabulary.trie
    last_cells = np.cumsum(sizes + 1) - 1
    first_cells = last_cells - sizes
    cell_bytes = np.zeros(last_cells[-1] + 1, np.uint8)
    has_byte = np.ones(last_cells[-1] + 1, bool)
    has_byte[last_cells] = False
    cell_bytes[has_byte] = data[ranges(starts, sizes)]
    words_per_offset = np.searchsorted(-sizes, -np.arange(sizes[0]))
    offsets = np.repeat(np.arange(sizes[0], dtype=np.int16), words_per_offset)
    cells = (
        first_cells[ranges(np.zeros_like(words_per_offset), words_per_offset)] + offsets
    )
    nodes = np.zeros(len(cells), np.int32)
    length = 0
    edges_by_offset = [[] for _ in words_per_offset]
    while len(cells):
        nodes = trie.children(nodes, cell_bytes[cells])
        cells = cells + 1
        length = length + 1
        pieces = trie.piece_of[nodes]
        matches = np.flatnonzero(pieces >= 0)
        targets = cells[matches]
        pieces = pieces[matches]
        match_offsets = offsets[matches]
        sources = targets - length
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(match_offsets)).tolist(),
                len(match_offsets),
            ]
        ):
            edges_by_offset[match_offsets[start]].append(
                (sources[start:end], targets[start:end], pieces[start:end])
            )
        active = np.flatnonzero((nodes > 0) & has_byte[cells])
        nodes = nodes[active]
        cells = cells[active]
        offsets = offsets[active]
    return Lattice(
        word_ids, first_cells, last_cells, list(chain.from_iterable(edges_by_offset))
    )
