"""Token ids of many texts, looking repeated words up instead of encoding them again."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import repeat

import numpy as np

# Words joined into one text for a call of the tokenizer.
WORDS_PER_CALL = 512
# How some vocabularies divide lower-case text before they encode it, and the same for Latin letters of either case.
PARTS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin letters, each one character before and after lower-casing, whatever stands beside it.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f"
_PART = re.compile(
    rf"[{_LETTERS}]+|[0-9]|'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|[^ \t-\r0-9\x80-\U0010ffff{_LETTERS}]+"
)
_PARTS_AND_BREAKS = re.compile(rf"\n|{_PART.pattern}")
_LATIN = rf"^[\x00-\x7f{_LETTERS}]*$"


class WordTokenizer:
    """Encodes texts with a tokenizer whose tokens never span white space.

    That holds for vocabularies with word ends that drop white space.  A
    text's ids are then those of its words in turn, so only the distinct words
    of a call are looked at, and each is encoded once and found in a table
    afterwards.  If the vocabulary divides words by ``PARTS_PATTERN``, the
    table holds the parts of words in Latin letters, of which there are fewer.
    Words that spell a special token have its id, as in whole texts.  When the
    table has ``max_words`` keys or four times as many ids, it forgets those
    that the texts at hand don't use.
    """

    def __init__(self, path: str, max_words: int = 150_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._ends = self._part_ends()
        # Parts need neither to be normalised nor to be divided again.
        self._part_tokenizer = Tokenizer(self._tokenizer.model)
        self._part_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self._max_words = max_words
        self._number = {"\n": 0}  # ends a word and has no ids
        self._ids = np.empty(0, np.uint32)
        self._lengths = self._starts = np.zeros(1, np.int64)

    def _part_ends(self) -> np.ndarray | None:
        """Which ids end a part, if this vocabulary divides words by ``PARTS_PATTERN``."""
        about = json.loads(self._tokenizer.to_str())
        suffix = about["model"].get("end_of_word_suffix")
        if not suffix or json.dumps(PARTS_PATTERN) not in json.dumps(about["pre_tokenizer"]) or '"Lowercase"' not in json.dumps(about["normalizer"]):
            return None
        ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
        ends[[i for token, i in about["model"]["vocab"].items() if token.endswith(suffix)]] = True
        return ends

    def _keep(self, used: np.ndarray) -> None:
        """Forgets all keys but those with the numbers ``used``."""
        names = list(self._number)
        self._number = {names[i]: k for k, i in enumerate(used.tolist())}
        self._ids = _taken(self._ids, self._starts[used], self._lengths[used])
        self._lengths = self._lengths[used]

    def _keys(self, words) -> tuple[list[str], np.ndarray]:
        """The parts of an Arrow array of words, a line break after each word, and the words' places in that order."""
        import pyarrow as pa
        import pyarrow.compute as pc

        if self._ends is None:
            plain = pa.repeat(False, len(words))
        else:
            plain = pc.match_substring_regex(words, _LATIN)
            for token in self._special:
                plain = pc.and_not(plain, pc.match_substring(words, token))
        latin = words.filter(plain)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(latin)], pa.int32()), latin), pa.scalar("\n", latin.type))
        keys = _PARTS_AND_BREAKS.findall(joined[0].as_py().lower() + "\n") if len(latin) else []
        for word in words.filter(pc.invert(plain)).to_pylist():
            keys += [word, "\n"] if word else ["\n"]
        plain = plain.to_numpy(zero_copy_only=False)
        return keys, np.where(plain, np.cumsum(plain), plain.sum() + np.cumsum(~plain)) - 1

    def _learn(self, keys: set[str]) -> None:
        parts = list(filter(_PART.fullmatch, keys)) if self._ends is not None else []
        others = list(keys.difference(parts))
        ids, lengths = [self._ids], [self._lengths]
        for at in range(0, len(parts), WORDS_PER_CALL):
            joined = " ".join(parts[at : at + WORDS_PER_CALL]).lower()
            own = np.array(self._part_tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            ids.append(own)
            lengths.append(np.diff(np.flatnonzero(self._ends[own]), prepend=-1))
        for at in range(0, len(others), WORDS_PER_CALL):
            words = others[at : at + WORDS_PER_CALL]
            found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
            begins = np.cumsum([0] + [len(w) + 1 for w in words[:-1]])
            owner = np.searchsorted(begins, np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0], "right") - 1
            ids.append(np.array(found.ids, np.uint32))
            lengths.append(np.bincount(owner, minlength=len(words)))
        self._number.update(zip(parts + others, range(len(self._number), len(self._number) + len(keys))))
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)
        self._starts = np.cumsum(self._lengths) - self._lengths

    def _places(self, keys: list[str]) -> np.ndarray:
        return np.fromiter(map(self._number.get, keys, repeat(-1)), np.int64, len(keys))

    def _known(self, keys: list[str]) -> np.ndarray:
        """The numbers of ``keys`` in the table, which learns those that it lacks."""
        at = self._places(keys)
        unknown = np.flatnonzero(at < 0)
        if len(unknown):
            missing = [keys[i] for i in unknown.tolist()]
            new = set(missing)
            if len(self._number) + len(new) > self._max_words or len(self._ids) > 4 * self._max_words:
                used, at = np.unique(at, return_inverse=True)
                self._keep(used[used >= 0])
                at -= 1  # the unknown ones came first
            self._learn(new)
            at[unknown] = self._places(missing)
        return at

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text; None has none."""
        import pyarrow as pa
        import pyarrow.compute as pc

        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        counts = pc.fill_null(pc.list_value_length(split), 0).to_numpy()
        words = split.flatten().dictionary_encode()
        keys, places = self._keys(words.dictionary)
        at = self._known(keys)
        ids, ends = _taken(self._ids, self._starts[at], self._lengths[at]), np.cumsum(self._lengths[at])[at == 0]
        word = places[words.indices.to_numpy()]
        lengths = np.diff(ends, prepend=0)
        text_ends = np.append(0, np.cumsum(lengths[word]))[np.cumsum(counts, dtype=np.int64)]
        return _taken(ids, (ends - lengths)[word], lengths[word]), np.diff(text_ends, prepend=0)


def _taken(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` with these starts and lengths, one after another."""
    begins = np.cumsum(lengths) - lengths
    return ids[np.arange(lengths.sum()) + np.repeat(starts - begins, lengths)]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept from task to task."""
    return WordTokenizer(path)


def slices_by_size(texts, most_chars: int):
    """Index ranges (from, to) of ``texts`` in order, each of about ``most_chars`` characters or one text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
