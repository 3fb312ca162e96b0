"""Batch encoding and decoding with the Hugging Face ``tokenizers`` library."""

import os
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickloom.llm.arrays import to_list_array, flat
from clickloom.llm.tasks import TextCache
from clickloom.llm.texts import TextArray

# The library uses on the order of 100 bytes per token and per text in a call, so keep calls small to bound memory.
_BYTES_PER_CALL = 64 << 10
_WORDS_PER_CALL = 100
_WORD_SEPARATOR = "~"
_WHITE_SPACE_PROBE = " It's  a\tprobe,\n\n12 3 \r\n! ?\fend\v"


class BatchTokenizer:
    """Produces the same ids as the wrapped tokenizer, with no added special tokens, truncation or padding.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once and cached, which is many times faster.
    """

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self.size = max(self._library.get_vocab().values()) + 1
        self._tokens = pa.array(
            [self._library.id_to_token(token_id) for token_id in range(self.size)],
            pa.string(),
        )
        self._word_ids = (
            TextCache(partial(_encode_words, self._library))
            if _drops_white_space(self._library)
            else None
        )

    def encode(self, texts: TextArray) -> pa.ListArray:
        if self._word_ids is None:
            return _encode_full_texts(self._library, texts)
        words, offsets = texts.words()
        encoded_words, word_indices = self._word_ids(words)
        ids, id_offsets = flat(encoded_words.take(word_indices))
        return to_list_array(ids, id_offsets[offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids to text, keeping special tokens. If the tokenizer has no decoder, join the tokens with spaces."""
        values, offsets = flat(ids)
        if self._library.decoder is None:
            return pc.binary_join(
                to_list_array(self._tokens.take(values), offsets), " "
            )
        id_lists = to_list_array(values, offsets)
        return pa.array(
            [
                self._library.decode(row.as_py(), skip_special_tokens=False)
                for row in id_lists
            ],
            pa.string(),
        )


def pack_token_ids(ids: pa.ListArray, width: int = 4) -> TextArray:
    """Pack each list of ids as little-endian unsigned integers of ``width`` bytes."""
    values, offsets = flat(ids)
    return TextArray(values.to_numpy().astype(f"<u{width}").tobytes(), offsets * width)


def _encode_full_texts(library: Tokenizer, texts: TextArray) -> pa.ListArray:
    encoded = (
        _encode_batch(library, chunk.to_arrow().to_pylist())
        for _, chunk in texts.portions(_BYTES_PER_CALL)
    )
    return pa.concat_arrays(
        [pa.array(ids, pa.list_(pa.int32())) for ids in chain([[]], encoded)]
    )


def _encode_words(library: Tokenizer, words: TextArray) -> pa.ListArray:
    """Encode words in groups joined by a separator, to amortise the library's per-text overhead.

    If the separator's id also occurs in a word's own encoding, that group falls back to encoding word by word.
    """
    (sep_ids,), strings, ids, ends = (
        _encode_batch(library, [_WORD_SEPARATOR]),
        words.to_arrow(),
        [np.empty(0, np.int32)],
        [0],
    )
    if len(sep_ids) != 1:
        return _encode_full_texts(library, words)
    groups = to_list_array(
        strings.cast(pa.string()),
        np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words)),
    )
    for group, joined in zip(
        groups, pc.binary_join(groups, f" {_WORD_SEPARATOR} ").to_pylist(), strict=True
    ):
        joined_ids = np.array(_encode_batch(library, [joined])[0] + sep_ids, np.int32)
        is_separator = joined_ids == sep_ids[0]
        if is_separator.sum() == len(group):
            values = joined_ids[~is_separator]
            relative_ends = np.flatnonzero(is_separator) - np.arange(len(group))
        else:
            ids_per_word = _encode_batch(library, group.as_py())
            values = np.fromiter(chain(*ids_per_word), np.int32)
            relative_ends = np.cumsum(list(map(len, ids_per_word)))
        ids.append(values)
        ends.extend((relative_ends + ends[-1]).tolist())
    return to_list_array(np.concatenate(ids), np.array(ends))


def _encode_batch(library: Tokenizer, strings: list[str]) -> list[list[int]]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        encoding.ids
        for encoding in library.encode_batch_fast(strings, add_special_tokens=False)
    ]


def _drops_white_space(library: Tokenizer) -> bool:
    added_tokens = (
        token.content for token in library.get_added_tokens_decoder().values()
    )
    if library.pre_tokenizer is None or any(
        content.split() != [content] for content in added_tokens
    ):
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            library.normalizer.normalize_str(text) if library.normalizer else text
        )
        return [
            piece for piece, _ in library.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    return pre_tokenize(_WHITE_SPACE_PROBE) == list(
        chain.from_iterable(map(pre_tokenize, _WHITE_SPACE_PROBE.split()))
    )
