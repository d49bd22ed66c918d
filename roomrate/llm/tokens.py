"""Token ids of whole texts, looked up word by word.

A byte-pair tokenizer that never merges across a word boundary gives a text the
ids of its words, one after the other. So a word is encoded once, kept in a table,
and texts are assembled from the table with array operations.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

TABLE_WORDS = 400_000
LONG_WORD = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(content: str):
    """The tokenizer with truncation and padding off, one thread per task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTable(dict):
    """Words to rows of a flat id array; unknown words wait until ``encode_pending``.

    ``start`` holds words encoded beforehand. Once the table has grown past
    ``TABLE_WORDS`` further words it falls back to ``start``, so memory is bounded.
    """

    def __init__(self, content: str, start: Iterable[tuple[str, list[int]]] = ()) -> None:
        self.tokenizer = load_tokenizer(content)
        self.start = list(start)
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.update((word, i) for i, (word, _) in enumerate(self.start))
        self.pending: list[str] = []
        self.ids = np.empty(0, np.uint32)
        self.sizes = np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)
        self._extend([ids for _, ids in self.start])

    def _extend(self, rows: list[list[int]]) -> None:
        flat = [i for row in rows for i in row]
        self.ids = np.concatenate([self.ids, np.array(flat, np.uint32)])
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, rows), np.int64, len(rows))])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __missing__(self, word) -> int:
        row = self[word] = len(self.sizes) + len(self.pending)
        self.pending.append(word if isinstance(word, str) else word.decode("utf-8"))
        return row

    def encode_texts(self, texts: list, split: Callable) -> list[np.ndarray]:
        """Ids of each text, where ``split`` cuts a text into words."""
        rows = []
        for text in texts:
            words = split(text)
            rows.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        if self.pending:
            self._extend([e.ids for e in self.tokenizer.encode_batch_fast(self.pending, add_special_tokens=False)])
            self.pending = []
        out = []
        for row in rows:
            sizes = self.sizes[row]
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            out.append(self.ids[np.repeat(self.starts[row] - (ends - sizes), sizes) + np.arange(total)])
        if len(self.sizes) > len(self.start) + TABLE_WORDS:
            self._reset()
        return out


@lru_cache(maxsize=1)
def kept_table(content: str) -> WordTable:
    """A table that stays in the worker process, so later tasks find the words of earlier ones."""
    return WordTable(content)


def slices(texts: list, size: int = 4_000_000) -> Iterable[list]:
    """Consecutive runs of texts of about ``size`` characters, a longer text alone."""
    run, held = [], 0
    for text in texts:
        run.append(text)
        held += len(text)
        if held >= size:
            yield run
            run, held = [], 0
    if run:
        yield run
