"""Token ids of whole texts by a public tokenizer whose tokens never span blanks.

Such a tokenizer gives a text the ids of its words one after another.  Words repeat, so each
different word is encoded once for a worker, and a text's ids are joined from those of its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from lexigraph.llm.words import Block, Words, blocks, find_words, hash_words

#: Different words remembered for each worker before the memory is emptied.
MEMORY_WORDS = 2_000_000

_tools: dict[int, WordTokenizer] = {}


class WordTokenizer:
    """Encodes texts word by word; ``spec`` is the content of a tokenizer file."""

    def __init__(self, spec: bytes) -> None:
        # Spark runs a task for each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tool = Tokenizer.from_buffer(spec)
        self._forget()

    def _forget(self) -> None:
        """Known words by hash in rising order; where the ids of each start, and how many there are."""
        self.hashes, self.starts, self.sizes, self.ids = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _find(self, block: Block, words: Words) -> np.ndarray:
        """Places of a block's words among the known ones; new words are encoded first.

        Only the different words of the block are looked up, in rising order, so a search stays close to the one before it.
        """
        word, different = pd.factorize(hash_words(block, words, lower=False))
        order = np.argsort(different)
        hashes = different[order]
        known = self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes
        if not known.all():
            if len(self.hashes) > 1 and len(self.hashes) + np.count_nonzero(~known) > MEMORY_WORDS:
                self._forget()
                known[:] = hashes == self.hashes[0]
            sample = np.empty(len(different), np.int64)
            sample[word] = np.arange(len(word))
            new, sample = hashes[~known], sample[order[~known]]
            data = block.data.tobytes()
            texts = [data[i:j].decode("utf-8", "replace") for i, j in zip(words.start[sample].tolist(), words.end[sample].tolist())]
            found = [x.ids for x in self.tool.encode_batch_fast(texts, add_special_tokens=False)]
            place, sizes = np.searchsorted(self.hashes, new), np.array([len(x) for x in found])
            self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(sizes) - sizes)
            self.hashes, self.sizes = np.insert(self.hashes, place, new), np.insert(self.sizes, place, sizes)
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))))
        at = np.empty(len(different), np.int64)
        at[order] = np.searchsorted(self.hashes, hashes)
        return at[word]

    def encode(self, column: pa.Array, end: int | None = None) -> Iterator[np.ndarray]:
        """Ids of each text, with ``end`` behind them on request; null counts as an empty text."""
        for block in blocks(column):
            words = find_words(block)
            at = self._find(block, words)
            sizes = self.sizes[at]
            ends = np.cumsum(sizes)
            flat = self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(sizes.sum())]
            cuts = np.append(0, ends)[words.first]
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield flat[a:b] if end is None else np.append(flat[a:b], np.int32(end))


def tokenizer(spec: bytes) -> WordTokenizer:
    """The worker's tokenizer for a file's content, with the words that it knows."""
    if hash(spec) not in _tools:
        _tools[hash(spec)] = WordTokenizer(spec)
    return _tools[hash(spec)]
