"""Vectorized word tokenization for batches of text, run on executors."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opslens.llm.arrays import GOLDEN_GAMMA, to_binary_array, flatten_bytes, mix

# The only word delimiters left after normalization. STOP also ends a run of words.
GAP, STOP = b" ", b"."


def build_translation_table(separators: bytes, terminators: bytes = b"") -> bytes:
    """Build a table that lowercases A-Z and maps separators to GAP and terminators to STOP."""
    return bytes.maketrans(
        ascii_uppercase.encode() + separators + terminators,
        ascii_lowercase.encode() + GAP * len(separators) + STOP * len(terminators),
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``edges`` holds the start and end position of each word in the normalized ``content``.
    ``offsets`` holds the index of each text's first word, followed by the total word count.
    """

    content: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> "Words":
        """Split non-null binary texts using a table from :func:`build_translation_table`."""
        flat_bytes, text_starts = flatten_bytes(
            pc.binary_join_element_wise(texts, b"", GAP)
        )
        content = np.frombuffer(flat_bytes.tobytes().translate(table), np.uint8)
        in_word = (content != ord(GAP)) & (content != ord(STOP))
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(content, edges, np.searchsorted(edges, text_starts) // 2)

    def __len__(self) -> int:
        return len(self.edges) // 2

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        words_and_delimiters = to_binary_array(
            self.content, np.append(self.edges, len(self.content))
        )
        return words_and_delimiters.take(2 * indices)

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the text index for each word index. ``indices`` must be in ascending order."""
        words_per_text = np.diff(np.searchsorted(indices, self.offsets))
        return np.repeat(np.arange(len(words_per_text)), words_per_text)

    def opens_run(self) -> np.ndarray:
        """Return a mask of the words that start a text or are the first after a ``STOP``."""
        is_run_start = np.zeros(len(self) + 1, bool)
        stop_positions = np.flatnonzero(self.content == ord(STOP))
        is_run_start[np.searchsorted(self.edges, stop_positions, "right") // 2] = (
            is_run_start[self.offsets]
        ) = True
        return is_run_start[:-1]

    def window_hashes(self, ngram_size: int) -> np.ndarray:
        """Compute a fast hash of every word n-gram from each word's length and first 8 bytes.

        Distinct n-grams can collide, so use it to select or filter candidates, never as a unique key.
        """
        starts = self.edges[::2]
        lengths = (self.edges[1::2] - starts).view(np.uint64)
        prefixes = np.ndarray(
            len(self.content), "<u8", np.pad(self.content, (0, 8)), strides=(1,)
        )
        word_hashes = mix(
            (prefixes[starts] << 64 - 8 * np.minimum(lengths, 8)) + lengths
        )
        ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
        for offset in range(ngram_size):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        return ngram_hashes
