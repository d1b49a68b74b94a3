"""Batch-encode texts with a ``tokenizers`` vocabulary, caching token ids per word."""

import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from string import punctuation

import numpy as np
from tokenizers import AddedToken, Tokenizer

from pagewright.llm.ragged import Ragged, lengths_to_offsets, ranges
from pagewright.llm.words import NON_WHITESPACE, Words, distinct

# A cache is cleared when it is half full, at a million words and about 50 MB.
MEMORY_SLOTS = 2**21

_WORDS_PER_CALL = 512
_SEPARATOR = "\n"
_SPACED_PROBE = "It's  a\ttest,\r\n12 \x0b\x0c é 漢字 ."

# The Latin, Greek and Cyrillic letters. None of them combines with another when normalised.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


class _WordCache:
    """Caches token ids in a linear-probing hash table keyed by 64-bit word hash."""

    def __init__(self, encode_new: Callable[[Ragged], Ragged]) -> None:
        self._encode_new = encode_new
        self._clear(MEMORY_SLOTS)

    def _clear(self, n_slots: int) -> None:
        # Each slot stores a word's hash and the offset and length of its token ids.
        self._slots = np.zeros(
            n_slots, [("hash", "u8"), ("start", "i4"), ("length", "i4")]
        )
        self._ids, self._n_words, self._n_ids = np.zeros(2 * n_slots, np.int32), 0, 0

    def _claim(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or insert each distinct hash. Return the slots and a mask of the new entries."""
        slot_hashes = self._slots["hash"]
        is_new = np.zeros(len(hashes), bool)
        slots = (hashes % np.uint64(len(slot_hashes))).view(np.int64)
        pending = np.arange(len(hashes))
        while len(pending):
            probe_slots = slots[pending]
            pending_hashes = hashes[pending]
            is_new[pending] = is_empty = slot_hashes[probe_slots] == 0
            slot_hashes[probe_slots[is_empty]] = pending_hashes[is_empty]
            pending = pending[slot_hashes[probe_slots] != pending_hashes]
            slots[pending] = (slots[pending] + 1) % len(slot_hashes)
        return slots, is_new

    def encode(self, words: Words) -> Ragged:
        """Return the concatenated token ids of each text's words, encoding only cache misses."""
        hashes = words.hashes().values
        unique_indices, inverse = distinct(hashes)
        if max(2 * (self._n_words + len(unique_indices)), self._n_ids // 2) > len(
            self._slots
        ):
            self._clear(max(MEMORY_SLOTS, 2 * len(unique_indices)))
        slots, is_new = self._claim(hashes[unique_indices])

        new_ids = self._encode_new(words.spelled(unique_indices[is_new]))
        new_slots = slots[is_new]
        end = self._n_ids + len(new_ids.values)
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end)
        self._ids[self._n_ids : end] = new_ids.values
        self._slots["start"][new_slots] = self._n_ids + new_ids.starts
        self._slots["length"][new_slots] = new_ids.lengths
        self._n_words, self._n_ids = self._n_words + len(new_ids), end

        entries = self._slots.take(slots)
        id_indices = ranges(entries["start"], entries["length"])
        return (
            id_indices.holding(self._ids[id_indices.values])
            .take(inverse)
            .joined(words.offsets)
        )


def _as_ragged(ids: list[list[int]]) -> Ragged:
    return Ragged(
        np.fromiter(chain.from_iterable(ids), np.int32),
        lengths_to_offsets([*map(len, ids)]),
    )


def _encode_each(tokenizer: Tokenizer, texts: Ragged) -> Ragged:
    strings = (text.tobytes().decode(errors="replace") for text in texts)
    # Encode one text per call so that the library uses only the task's own core.
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in strings
    ]
    return _as_ragged(ids)


def _encodings_match(tokenizer: Tokenizer, whole: str, *parts: str) -> bool:
    whole_ids, *part_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in (whole, *parts)
    )
    return whole_ids == sum(part_ids, [])


def _stem_rules(tokenizer: Tokenizer) -> tuple[re.Pattern, dict[int, str]]:
    """Return a regex that splits a line into stem and suffix, and a table to normalise stems.

    A stem is a leading run of letters that the tokenizer passes to its model as one pre-token. The
    eligible letters and trailing punctuation marks are found by probing the tokenizer with each.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    char_map, stem_pattern = {}, ""
    if tokenizer.pre_tokenizer and not any(
        token[:1].isalpha() for token in added_tokens
    ):
        letter_forms = {letter: "".join(pre_tokenize(letter)) for letter in _LETTERS}
        char_map = {
            ord(c): form
            for c, form in letter_forms.items()
            if pre_tokenize(f"a{c}a") == [f"a{form}a"]
        }
    if char_map:
        delimiters = "".join(
            mark
            for mark in punctuation
            if pre_tokenize(f"a{mark}") == ["a", *pre_tokenize(mark)]
        )
        stem_pattern = (
            f"[{''.join(map(chr, char_map))}]++(?=[\\n{re.escape(delimiters)}])|"
        )
    return re.compile(f"({stem_pattern})(.*)\\n"), char_map


def _lines_to_words(lines: str) -> Words:
    """Convert each line, including empty lines, to a single-word text."""
    data = np.frombuffer(lines.encode(), np.uint8)
    ends = np.flatnonzero(data == ord(_SEPARATOR))
    lengths = np.diff(ends, prepend=-1) - 1
    return Words(data, ends - lengths, lengths, np.arange(len(ends) + 1))


def _words_to_lines(words: Ragged) -> str:
    return words.ending_in(ord(_SEPARATOR)).values.tobytes().decode(errors="replace")


class _WordEncoder:
    """Caches words and, on a miss, stems and suffixes, so that "Word," is cheaper after "word"."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer, (self._parts, self._spelled) = tokenizer, _stem_rules(
            tokenizer
        )
        tokenizer.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._words = _WordCache(self._encode_by_stems)
        self._stems, self._endings = _WordCache(self._ask_model), _WordCache(
            self._ask_library
        )

    def _ask_model(self, stems: Ragged) -> Ragged:
        """Encode stems directly with the model, as they are already normalised and pre-tokenized."""
        tokenize = self._tokenizer.model.tokenize
        lines = _words_to_lines(stems).split(_SEPARATOR)[:-1]
        return _as_ragged([[token.id for token in tokenize(stem)] for stem in lines])

    def _ask_library(self, suffixes: Ragged) -> Ragged:
        batch_offsets = np.append(
            np.arange(0, len(suffixes), _WORDS_PER_CALL), len(suffixes)
        )
        ids = _encode_each(
            self._tokenizer, suffixes.ending_in(ord(_SEPARATOR)).joined(batch_offsets)
        ).values
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        return Ragged(
            ids[~is_separator],
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(suffixes))),
        )

    def _encode_by_stems(self, words: Ragged) -> Ragged:
        # The regex split yields three items per line: an empty string, the stem and the suffix.
        parts = [*self._parts.split(_words_to_lines(words)), "", ""]
        stem_ids = self._stems.encode(
            _lines_to_words(_SEPARATOR.join(parts[1::3]).translate(self._spelled))
        )
        suffix_ids = self._endings.encode(_lines_to_words(_SEPARATOR.join(parts[2::3])))
        ids = np.insert(
            stem_ids.values,
            np.repeat(stem_ids.offsets[1:], suffix_ids.lengths),
            suffix_ids.values,
        )
        return Ragged(ids, stem_ids.offsets + suffix_ids.offsets)

    def encode(self, texts: Ragged) -> Ragged:
        return self._words.encode(Words.split(texts, NON_WHITESPACE))


class TextEncoder:
    """Encodes whole texts to the same ids as ``tokenizers``, without adding special tokens.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words, so the
    library is called only on misses in the worker's cache. Any other tokenizer encodes the full
    texts directly. Invalid UTF-8 bytes are treated as U+FFFD.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition

    @cached_property
    def encode(self) -> Callable[[Ragged], Ragged]:
        """The function that maps texts to token ids, built once per worker."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _encodings_match(tokenizer, _SPACED_PROBE, *_SPACED_PROBE.split()):
            return _WordEncoder(tokenizer).encode
        return lambda texts: _encode_each(tokenizer, texts)
