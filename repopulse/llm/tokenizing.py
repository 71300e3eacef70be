"""Encoding texts with a tokenizer file, fast enough for whole corpora.

``TextEncoder`` cuts many texts at once where no token can reach across, gives each distinct piece
to the tokenizers library once and remembers its ids.  The result equals encoding the whole texts.

The library takes longer to split a text for its model than to run the model.  With the settings
of GPT-2 and CLIP, words of common letters, ASCII digits and punctuation are therefore split here
and go straight to the same model, many at a time; all others take the library's whole path.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Latin, Cyrillic, kana, Han and Hangul letters that NFC keeps and whose lower case is among them.
_LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f\u0400-\u0481\u048a-\u052f" \
           "\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
_MARKS = r"!-&(-/:-@\[-`{-~"  # no apostrophe: it may start a contraction
_PLAIN = re.compile(rf"([{_LETTERS}])|([0-9])|([{_MARKS}])")
_OTHER, _DIGIT, _SPACE, _BREAK, _ODD_SPACE = 0, 2, 4, 5, 6  # kinds of characters; plain ones are 1 to 3
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_GPT2 = (None, {**_BYTE_LEVEL, "use_regex": True})
_CLIP = (
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "behavior": "Removed", "invert": True, "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
        {**_BYTE_LEVEL, "use_regex": False}]})
_AT_ONCE = 2_000  # pieces for the model, to keep its memory small
_LOADED: dict[tuple[int, int], TextEncoder] = {}


def _byte_letters() -> str:
    """The visible characters that stand for the bytes 0 to 255 in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return "".join(chr(b if b in shown else 256 + hidden.index(b)) for b in range(256))


_BYTE_LETTERS = _byte_letters()


def _kinds() -> np.ndarray:
    """The kind of each UTF-16 unit."""
    units = "".join(map(chr, range(1 << 16)))
    kinds = np.array([_ODD_SPACE if c.isspace() else _OTHER for c in units], np.uint8)
    for found in _PLAIN.finditer(units):
        kinds[found.start()] = found.lastindex
    kinds[[ord(c) for c in "\t\n\r"]] = _BREAK
    kinds[ord(" ")] = _SPACE
    return kinds


_KINDS = _kinds()


def read_tokenizer(path: str) -> str:
    """Contents of a ``tokenizers`` JSON file, to be shipped to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def portions(batch: pa.RecordBatch, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts (the second column) take about ``most`` bytes, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(batch):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def _offsets(values: pa.BinaryArray) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]


def _binary(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.BinaryArray:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


class TextEncoder:
    """Token ids of texts as little-endian bytes, ``id_type`` each.

    At most ``remembered`` pieces are kept, so memory does not grow with the corpus.  Strings
    of special tokens inside a text are ordinary text.
    """

    def __init__(self, source: str, remembered: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(source)
        self._tokenizer.encode_special_tokens = True
        self.id_type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._remembered = remembered
        self._known = self._known_ids = pa.array([], pa.binary())  # pieces in UTF-16

        settings = json.loads(source)
        layout = settings["normalizer"], settings["pre_tokenizer"]
        self._clip = layout == _CLIP
        self._splits = ((self._clip or layout == _GPT2) and settings["model"]["type"] == "BPE"
                        and all(t["special"] for t in settings["added_tokens"]))
        if self._splits:
            self._model = Tokenizer(self._tokenizer.model)
            self._model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            stop = self._model.encode(_BYTE_LETTERS[0]).ids
            self._splits, self._stop = len(stop) == 1, stop[:1]
            self._letters = np.array([ord(c) for c in _BYTE_LETTERS], "<u2")
            self._letters[[1, *(b"\t\n\r " if self._clip else b"")]] = ord(" ")  # what parts pieces for the model

    @classmethod
    def load(cls, source: str) -> TextEncoder:
        """The encoder of this process for these contents, built on first use."""
        key = (len(source), hash(source))
        if key not in _LOADED:
            _LOADED[key] = cls(source)
        return _LOADED[key]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.id_type).tobytes() for e in found]

    def _encode_plain(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """The ids of pieces that the model takes as they are."""
        every = pa.ListArray.from_arrays(pa.array([0, len(pieces)], pa.int32()), pieces)
        text = pc.binary_join(every, "\1\0\1".encode("utf-16-le"))[0].as_py().decode("utf-16-le") + "\1\0"
        data = np.frombuffer((text.lower() if self._clip else text).encode(), np.uint8)
        shown = self._letters[data].tobytes().decode("utf-16-le")
        ids = np.array(self._model.encode_batch_fast([shown])[0].ids, self.id_type)
        stops = np.flatnonzero(ids == self._stop)
        ends = (stops - np.arange(len(stops))) * self.id_type.itemsize
        return _binary(np.append(0, ends), np.delete(ids, stops))

    def _cut(self, units: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where pieces start in texts that start at ``starts``; no token reaches across.

        White space before a word is a piece up to its last character, and a last space belongs to the word.
        """
        kind = _KINDS[units]
        first = np.zeros(len(units) + 1, bool)
        first[starts] = True
        white = kind >= _SPACE
        after_white, before_word = np.append(True, white[:-1]), ~np.append(white[1:], True) & ~first[1:]
        first = first[:-1]
        words = first | (kind == _SPACE) & ~after_white & before_word
        if not self._splits:
            return np.flatnonzero(words)
        before = np.append(_OTHER, kind[:-1])
        edge = (kind != before) & (before != _SPACE)
        if self._clip:
            edge |= kind == _DIGIT
        at = np.flatnonzero(words | np.where(white, ~after_white | before_word, edge))
        # Words with any other character stay whole.
        word_starts = words[at]
        whole = np.logical_or.reduceat((kind == _OTHER) | (kind == _ODD_SPACE), at[word_starts])
        return at[word_starts | ~whole[np.cumsum(word_starts) - 1]]

    def _ids_of(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """The ids of distinct pieces, remembered or new."""
        place = pc.index_in(pieces, self._known)
        missing = place.is_null()
        new = pieces.filter(missing)
        if not len(new):
            return self._known_ids.take(place)
        at = _offsets(new) // 2
        kind = _KINDS[np.frombuffer(new.buffers()[2], "<u2", at[-1])]
        plain = ~np.logical_or.reduceat((kind == _OTHER) | (kind == _ODD_SPACE), at[:-1]) & self._splits
        order = np.argsort(~plain, kind="stable")
        new, n_plain = new.take(pa.array(order)), int(plain.sum())
        ids = pa.concat_arrays([
            self._known_ids, *[self._encode_plain(new[a:min(a + _AT_ONCE, n_plain)]) for a in range(0, n_plain, _AT_ONCE)],
            pa.array(self._encode([p.decode("utf-16-le") for p in new[n_plain:].to_pylist()]), pa.binary())])
        place = place.fill_null(0).to_numpy().copy()
        place[np.flatnonzero(missing)[order]] = len(self._known) + np.arange(len(new))
        found = ids.take(pa.array(place))
        if len(self._known) < self._remembered:
            self._known = pa.concat_arrays([self._known, new])[:self._remembered]
            self._known_ids = ids[:self._remembered]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        coded = [t.encode("utf-16-le") for t in texts]
        starts = np.cumsum([0, *map(len, coded)]) // 2
        data = b"".join(coded)
        if not data:
            return coded
        at = self._cut(np.frombuffer(data, "<u2"), starts)
        pieces = _binary(np.append(at * 2, len(data)), data).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        stops = _offsets(ids)[np.searchsorted(at, starts)].tolist()
        found = ids.buffers()[2].to_pybytes()
        pa.default_memory_pool().release_unused()  # or every worker keeps what its largest texts took
        return [found[a:b] for a, b in zip(stops, stops[1:])]
