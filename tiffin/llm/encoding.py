"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tiffin.llm.tasks import to_list_array, to_utf8_bytes
from tiffin.llm.words import split_words

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_MAX_CACHE_BYTES = 24 << 20
_TEXTS_PER_CALL = 256
# The tokenizer's per-text overhead exceeds its per-word cost, so new words are batched into lines.
_WORDS_PER_LINE = 32
_SEPARATOR = "~"
# A whitespace-sensitive tokenizer produces different ids when this text is encoded word by word.
_PROBE_TEXT = " One  two's,\tthree\n\n4 56 . ́e\x0b\x0cnew york\r\n"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Encodes whole texts without adding special tokens.

    If the tokenizer discards whitespace, each distinct word is encoded once and the first words
    seen, which include the frequent ones, are cached. The resulting ids are the same either way.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        self._divider_ids = self._whole(pa.array([_SEPARATOR])).values.to_pylist()
        probe = pa.array([_PROBE_TEXT])
        self._drops_space = self._by_word(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        return self._by_word(texts) if self._drops_space else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch in batched(to_utf8_bytes(texts), _TEXTS_PER_CALL):
            strings = [text.decode(errors="replace") for text in batch]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(parts)

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        ids = self._of_words(words.vocabulary).take(words.ids)
        return to_list_array(ids.offsets.to_numpy()[words.offsets], ids.values)

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        # ``index_in`` rehashes its second argument on every call, so pass the smaller array there.
        matches = pc.index_in(self._known_words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self._known_words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses).cast(pa.string())
        ids = pa.concat_arrays([self._known_ids, self._of_new_words(new_words)])
        if self._known_words.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(indices)

    def _of_new_words(self, words: pa.Array) -> pa.ListArray:
        has_separator = pc.match_substring(words, _SEPARATOR).to_numpy(
            zero_copy_only=False
        )
        parts = [
            self._in_lines(words.filter(~has_separator)),
            self._whole(words.filter(has_separator)),
        ]
        return pa.concat_arrays(parts).take(
            has_separator.argsort(kind="stable").argsort()
        )

    def _in_lines(self, words: pa.Array) -> pa.ListArray:
        """Encode words in separator-delimited lines and split the ids on the separator token.

        Falls back to encoding each word separately if the split would be ambiguous.
        """
        bounds = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
        delimited = pc.binary_join_element_wise(words, _SEPARATOR, " ")
        ids = self._whole(
            pc.binary_join(to_list_array(bounds, delimited), " ")
        ).values.to_numpy()
        ends = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(self._divider_ids) != 1 or len(ends) != len(words):
            return self._whole(words)
        return to_list_array(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return a cached encoder that is reused across tasks in the same worker process."""
    return TextEncoder(definition)
