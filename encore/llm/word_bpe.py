"""BPE with word ends, for all words of a slice at once.

Text is lower-cased and split into pieces in arrays of bytes, as the tokenizer
does it.  Distinct pieces of similar length then merge together in a matrix.
This covers tokenizers of one form, and characters that normalisation only
lower-cases.  A word with any other character is left to the tokenizer itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

from encore.llm.byte_bpe import NO_TOKEN, WIDTHS, PairTable, merge_rows
from encore.llm.tokens import distinct_spans

_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_SPLITTER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
_OPTIONS = {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "byte_fallback": False,
            "ignore_merges": False}

_SPACE, _ODD, _LETTER, _DIGIT, _OTHER = range(5)


def _kind(char: str) -> int:
    """What a character is to the splitter; odd if more than its case may change."""
    if char in " \t\n\v\f\r":
        return _SPACE
    known = "!" <= char <= "~" or "¡" <= char <= "˿" or "Ͱ" <= char <= "ԯ"
    category, lower = unicodedata.category(char), char.lower()
    if (not known or category in ("Cn", "Mn", "Me") or len(lower.encode()) != len(char.encode()) or len(lower) > 1
            or unicodedata.normalize("NFC", char) != char):
        return _ODD
    return {"L": _LETTER, "N": _DIGIT}.get(category[0], _OTHER)


#: Kind and lower case of all characters of up to two bytes.
_KINDS = np.array([_kind(chr(x)) for x in range(0x800)], np.uint8)
_LOWER = np.array([x if k == _ODD else ord(chr(x).lower()) for x, k in enumerate(_KINDS)], np.uint16)
_BYTE_KINDS = np.r_[_KINDS[:128], np.full(128, _ODD, np.uint8)]
_BYTE_LOWER = np.r_[_LOWER[:128], np.arange(128, 256)].astype(np.uint8)


def _characters(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased bytes, and the kind of the character that each belongs to."""
    low, kind = _BYTE_LOWER[raw], _BYTE_KINDS[raw]
    lead = np.flatnonzero((raw >= 0xC2) & (raw < 0xE0))
    code = (raw[lead] & np.uint16(0x1F)) << np.uint16(6) | raw[lead + 1] & np.uint16(0x3F)
    kind[lead] = kind[lead + 1] = _KINDS[code]
    low[lead], low[lead + 1] = 0xC0 | _LOWER[code] >> 6, 0x80 | _LOWER[code] & 0x3F
    return low, kind


def _pieces(low: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the pieces: runs of letters or of other characters, single digits, and endings such as 's."""
    start = np.zeros(len(low) + 4, bool)
    start[0], start[1:len(low)] = True, kind[1:] != kind[:-1]
    start[:len(low)] |= (kind == _DIGIT) & (low & 0xC0 != 0x80)
    solid = np.r_[kind > _ODD, np.zeros(4, bool)]
    start &= solid
    at = np.flatnonzero((low == ord("'")) & start[:len(low)])
    if len(at):
        padded = np.r_[low, np.zeros(3, np.uint8)]
        one, two = padded[at + 1], padded[at + 1] * np.uint16(256) + padded[at + 2]
        length = np.where(np.isin(one, list(b"stmd")), 1, np.where(np.isin(two, [int.from_bytes(x) for x in (b"re", b"ve", b"ll")]), 2, 0))
        at, length = at[length > 0], length[length > 0]
        start[at + 1] = False
        start[at + 1 + length] = solid[at + 1 + length]
    end = solid[:-1] & (start[1:] | ~solid[1:])
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(x if x in printable else next(others)) for x in range(256)]


def covered(definition: dict) -> bool:
    """Whether a tokenizer has the form that ``WordEncoder`` merges itself."""
    model = definition["model"]
    if (definition["normalizer"] != _NORMALIZER or definition["pre_tokenizer"] != _SPLITTER or not model.get("end_of_word_suffix")
            or any(model.get(x) != y for x, y in _OPTIONS.items())):
        return False
    # Ids must rise with the merges, as they serve as ranks.
    return all(x < y for x, y in pairwise(model["vocab"]["".join(x)] for x in model["merges"]))


class WordEncoder:
    """Ids of all words of a slice."""

    def __init__(self, definition: str, tokenizer: Tokenizer):
        self.tokenizer, known = tokenizer, json.loads(definition)
        self.added = re.compile(b"|".join(re.escape(x["content"].encode()) for x in known["added_tokens"]) or b"(?!)")
        self.pairs = None
        if covered(known):
            vocabulary, suffix = known["model"]["vocab"], known["model"]["end_of_word_suffix"]
            self.inside = np.array([vocabulary[x] for x in byte_characters()], np.int32)
            self.last = np.array([vocabulary[x + suffix] for x in byte_characters()], np.int32)
            self.pairs = PairTable([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in known["model"]["merges"]])

    def _merge(self, low: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of pieces in any order, and where those of each piece start and how many they are."""
        order = np.argsort(size, kind="stable")
        stops = np.searchsorted(size[order], [0, 1, *WIDTHS], "right")
        found, count = [np.zeros(0, np.int32)], np.zeros(len(size), np.int64)
        for a, b in pairwise(stops.tolist()):
            if b > a:
                rows, column = order[a:b], np.arange(size[order[b - 1]])
                at = np.minimum(begin[rows, None] + column, len(low) - 1)
                ids = np.where(column < size[rows, None], self.inside[low[at]], NO_TOKEN)
                ids[np.arange(b - a), size[rows] - 1] = self.last[low[begin[rows] + size[rows] - 1]]
                ids = merge_rows(ids, self.pairs)
                count[rows] = (ids != NO_TOKEN).sum(axis=1)
                found.append(ids[ids != NO_TOKEN])
        start = np.empty(len(size), np.int64)
        start[order] = np.cumsum(count[order]) - count[order]
        return np.concatenate(found), start, count

    def encode(self, data: bytes, edges: np.ndarray) -> list[bytes]:
        """Little-endian 32-bit ids of the texts between ``edges``, which cut no word."""
        raw = np.frombuffer(data, np.uint8)
        low, kind = _characters(raw)
        if self.pairs is None:
            kind[kind != _SPACE] = _ODD
        begin, end = _pieces(low, kind) if len(raw) else (np.zeros(0, np.int64), np.zeros(0, np.int64))

        # Words that hold something odd are left to the tokenizer, each as one piece.
        odd = np.r_[np.flatnonzero(kind == _ODD), begin[end - begin > WIDTHS[-1]], [x.start() for x in self.added.finditer(data)]].astype(np.int64)
        spaces = np.r_[-1, np.flatnonzero(kind == _SPACE), len(raw)] if len(odd) else odd
        word = np.unique(np.searchsorted(spaces, odd))
        odd_begin, odd_end = spaces[word - 1] + 1, spaces[word]
        if len(odd):
            plain = begin >= np.r_[0, odd_end][np.searchsorted(odd_begin, begin, "right")]
            begin, end = begin[plain], end[plain]

        number, first = distinct_spans(low, begin, end) if len(begin) else (begin, begin)
        ids, start, count = self._merge(low, begin[first], (end - begin)[first])
        if len(odd):
            words = [data[a:b].decode() for a, b in zip(odd_begin.tolist(), odd_end.tolist(), strict=True)]
            numbers = {x: i for i, x in enumerate(dict.fromkeys(words), len(first))}
            others = [x.ids for x in self.tokenizer.encode_batch_fast(list(numbers), add_special_tokens=False)]
            sizes = np.array([len(x) for x in others])
            start, count = np.r_[start, len(ids) + np.cumsum(sizes) - sizes], np.r_[count, sizes]
            ids = np.r_[ids, np.array([y for x in others for y in x], np.int32)]
            where = np.searchsorted(begin, odd_begin)
            begin, number = np.insert(begin, where, odd_begin), np.insert(number, where, [numbers[x] for x in words])

        count = count[number]
        ends = np.r_[0, np.cumsum(count)]
        result = ids[np.repeat(start[number] - ends[:-1], count) + np.arange(ends[-1])].astype("<u4").tobytes()
        return [result[a:b] for a, b in pairwise((4 * ends[np.searchsorted(begin, edges)]).tolist())]
