"""Turn slices of texts into token ids inside a task."""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from giftpanel.llm.words import WordBatch, lengths_to_offsets

WORD_CACHE_SIZE = 1 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 512


class TextEncoder:
    """A ``tokenizers`` file, which is read where the job starts and travels to the tasks."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has. A null text has none."""
        encode = self._tokenizer.encode
        ids = pa.array(
            [
                encode(text or "", add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            _TOKEN_IDS_TYPE,
        )
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()


class WordEncoder(TextEncoder):
    """For tokenizers that split at white space and drop it, so that a word has the same ids wherever it stands.

    It gives the ids of :class:`TextEncoder` many times faster, by remembering those of the words it has met.
    """

    def __init__(self, path: str, remembered_words: int = WORD_CACHE_SIZE):
        super().__init__(path)
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch(texts)
        numbers, distinct = words.numbered()
        ids = self._look_up(distinct).take(numbers)
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()[words.first])

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        if len(self._words) > self._remembered_words:
            # Frequent words are met early, so the older half is the one worth keeping.
            self._words, self._ids = (
                kept[: self._remembered_words // 2] for kept in (self._words, self._ids)
            )
        asked = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        entry = np.full(len(distinct), -1)
        entry[asked[asked >= 0]] = np.flatnonzero(asked >= 0)
        new = distinct.filter(entry < 0)
        entry[entry < 0] = len(self._words) + np.arange(len(new))
        added = [
            self._tokenize(new[at : at + _WORDS_PER_CALL])
            for at in range(0, len(new), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays([self._words, new]), pa.concat_arrays(
            [self._ids, *added]
        )
        return self._ids.take(entry)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        bare = pc.ascii_rtrim(words, " ").to_numpy(zero_copy_only=False).tolist()
        encoded = self._tokenizer.encode(
            bare, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), pa.array(encoded.ids, pa.uint32())
        )
