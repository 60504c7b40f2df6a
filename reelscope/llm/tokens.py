"""Token ids of whole texts, encoding each distinct word of a batch once."""

from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: How a byte-level vocabulary of this kind cuts a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that are not words between single spaces and line feeds; they are encoded whole.
ODD = (r"[\x01\x09\x0B-\x0D\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
       r"|[ \n][ \n]|^[ \n]|[ \n]$|^$")


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BatchEncoder:
    """Encodes texts with the vocabulary of a byte-level BPE ``tokenizer.json`` file.

    No piece reaches over a single space or line feed between two words, so the ids
    of a text are those of its words.  The string of a special token, such as a mark
    of a text's end, has that token's id wherever it stands, as the tokenizer itself gives it.
    """

    def __init__(self, definition: str):
        model, symbols = json.loads(definition), _byte_symbols()
        special = {token["content"]: token["id"] for token in model.get("added_tokens", [])}
        ranks = {bytes(symbols[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self._line = self._encoding.encode_single_token(b"\n")

    def _ids(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype(np.uint32)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has.  One text holds them all, a line feed behind each."""
        ids = self._ids("\n".join(words) + "\n.")[:-1]
        ends = np.flatnonzero(ids == self._line)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has.  A null is an empty text."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, ODD)
        marked = pc.binary_join_element_wise("\x01", pc.replace_substring(pc.if_else(odd, "-", texts), "\n", " \n"), "")
        words = pc.split_pattern(marked, " ")
        coded = words.flatten().dictionary_encode()
        flat, sizes = self._distinct(coded.dictionary.to_pylist())
        index = coded.indices.to_numpy()
        counts = sizes[index]
        starts = (np.cumsum(sizes) - sizes)[index]
        ends = np.cumsum(counts)
        ids = flat[np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[words.offsets.to_numpy() - words.offsets[0].as_py()] if len(texts) else np.zeros(1, np.int64)
        if not pc.any(odd).as_py():
            return ids, np.diff(bounds)
        parts = [self._ids(texts[i].as_py()) if whole else ids[bounds[i]:bounds[i + 1]] for i, whole in enumerate(odd.to_pylist())]
        return np.concatenate(parts), np.array([len(part) for part in parts])

    def _distinct(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_words`, for words that stand behind a space, a line feed or the mark of a text's start."""
        kinds = np.array([{"\x01": 1, "\n": 2}.get(word[0], 0) for word in words], np.int8)
        order = np.argsort(kinds, kind="stable")
        spaced = int((kinds == 0).sum())
        listed = [words[i] for i in order]
        flat, sizes = self._words([*(" " + word for word in listed[:spaced]), *(word[1:] for word in listed[spaced:])])
        lines = kinds[order] == 2
        flat = np.insert(flat, (np.cumsum(sizes) - sizes)[lines], self._line)
        sizes = sizes + lines
        # Back to the order of the words.
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        starts, own = (np.cumsum(sizes) - sizes)[rank], sizes[rank]
        ends = np.cumsum(own)
        return flat[np.repeat(starts - (ends - own), own) + np.arange(len(flat))], own


@cache
def encoder(definition: str) -> BatchEncoder:
    """The worker's encoder for a tokenizer definition."""
    return BatchEncoder(definition)


def definition(path: str) -> str:
    """The content of a tokenizer file on the machine that plans the job."""
    return Path(path).read_text("utf-8")
