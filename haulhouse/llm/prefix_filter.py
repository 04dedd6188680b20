"""Prefix filtering with multiple global token orderings (Rong et al., 2013), for the token sets within one task.

Two sets can reach the similarity threshold only if their prefixes share a token. This holds for any
token ordering, so a candidate pair is verified only if it passes the filter under every ordering.
"""

from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

from haulhouse.llm.words import GOLDEN_RATIO_64

FREQUENCY_SLOTS = 1 << 22

# Each set indexes a fixed number of tokens beyond its prefix, plus one per TOKENS_PER_EXTRA_PREFIX_TOKEN tokens.
EXTRA_PREFIX_TOKENS = 2
TOKENS_PER_EXTRA_PREFIX_TOKEN = 64


class TokenizedDocument(NamedTuple):
    """A document's sorted tokens and the ``label`` of the connected component it is known to belong to."""

    label: Hashable
    tokens: np.ndarray


class _TokenBitmasks(NamedTuple):
    """A token set's size, with bitmasks of the full set and its three prefixes over the task-local vocabulary."""

    size: int
    whole: int
    first: int
    second: int
    third: int


@dataclass(frozen=True)
class PrefixFilter:
    """Candidate filters for a Jaccard similarity threshold of ``percent``.

    ``frequencies`` has ``FREQUENCY_SLOTS`` entries, each the log2 document frequency of the most
    frequent token that hashes to that slot. It only affects token ordering, not correctness.
    """

    percent: int
    frequencies: np.ndarray

    def frequency(self, tokens: np.ndarray) -> np.ndarray:
        """Look up each token in ``frequencies``."""
        return self.frequencies[tokens.view(np.int64) & (FREQUENCY_SLOTS - 1)]

    def prefix_length(self, size: int) -> int:
        """Return the prefix length: one more than the number of tokens a similar set can be missing."""
        return size * (100 - self.percent) // 100 + 1

    def posted(self, tokens: np.ndarray) -> np.ndarray:
        """Return the tokens to index: the prefix of sorted ``tokens`` under the first ordering, plus a few extra.

        With k extra tokens each, similar sets share at least k + 1 indexed tokens (Wang, Li and Feng,
        2012), which prunes pairs that overlap only by chance.
        """
        return tokens[
            self.rarest(
                tokens,
                EXTRA_PREFIX_TOKENS + len(tokens) // TOKENS_PER_EXTRA_PREFIX_TOKEN,
            )
        ]

    def reach(self, sizes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set if the token at each position is among the k + 1 shared tokens."""
        min_missing = np.maximum(
            positions - EXTRA_PREFIX_TOKENS - sizes // TOKENS_PER_EXTRA_PREFIX_TOKEN, 0
        )
        return (sizes - min_missing) * (100 + self.percent) // self.percent - sizes

    def rarest(self, tokens: np.ndarray, num_extra: int = 0) -> np.ndarray:
        """Return the prefix indices into sorted ``tokens`` under the first ordering: ascending frequency, then value."""
        return np.argsort(self.frequency(tokens), kind="stable")[
            : self.prefix_length(len(tokens)) + num_extra
        ]

    def prefixes(self, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return prefix indices for all three orderings. The second reverses the tie-break; the third is pseudorandom."""
        shuffled_prefix = np.argsort(tokens * GOLDEN_RATIO_64)[
            : self.prefix_length(len(tokens))
        ]
        return (
            self.rarest(tokens),
            len(tokens) - 1 - self.rarest(tokens[::-1]),
            shuffled_prefix,
        )

    def connect(
        self,
        resident_docs: list[TokenizedDocument],
        streamed_docs: Iterable[TokenizedDocument],
        among_residents: bool,
    ) -> Iterator[tuple[Hashable, Hashable]]:
        """Union the labels of similar documents and yield each merged label with the smallest in its component.

        Streamed documents are compared with the memory-resident ones one at a time and are not retained.
        Comparison with a component stops at the first match, and a document's own component is skipped.
        """
        vocabulary = np.unique(
            np.concatenate([doc.tokens for doc in resident_docs]), return_counts=True
        )[0]
        components: dict[Hashable, list[_TokenBitmasks]] = {}
        parents = {}

        def find_root(label: Hashable) -> Hashable:
            while label in parents:
                parents[label] = label = parents.get(parents[label], parents[label])
            return label

        for index, doc in enumerate(chain(resident_docs, streamed_docs)):
            root, masks, is_resident = (
                find_root(doc.label),
                self._bits(doc.tokens, vocabulary),
                index < len(resident_docs),
            )
            if among_residents or not is_resident:
                for label in [
                    label
                    for label, component in components.items()
                    if label != root and self._meets(masks, component)
                ]:
                    root, child = sorted((root, label))
                    parents[child] = root
                    components.setdefault(root, []).extend(components.pop(child, ()))
            if is_resident:
                components.setdefault(root, []).append(masks)
        return ((label, find_root(label)) for label in parents)

    def _meets(self, masks: _TokenBitmasks, component: list[_TokenBitmasks]) -> bool:
        size, token_mask, first_prefix, second_prefix, third_prefix = masks
        for other in component:
            if (
                first_prefix & other.first
                and second_prefix & other.second
                and third_prefix & other.third
            ):
                overlap = (token_mask & other.whole).bit_count()
                if 100 * overlap >= self.percent * (size + other.size - overlap):
                    return True
        return False

    def _bits(self, tokens: np.ndarray, vocabulary: np.ndarray) -> _TokenBitmasks:
        vocab_indices = np.searchsorted(vocabulary, tokens)
        vocab_indices[vocabulary.take(vocab_indices, mode="clip") != tokens] = len(
            vocabulary
        )
        masks = np.zeros((4, len(vocabulary) + 1), bool)
        for mask, token_indices in zip(masks, (slice(None), *self.prefixes(tokens))):
            mask[vocab_indices[token_indices]] = True
        return _TokenBitmasks(
            len(tokens), *map(int.from_bytes, np.packbits(masks[:, :-1], axis=1))
        )
