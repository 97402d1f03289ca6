"""Token ids of whole Arrow columns of texts, by the tokenizers library.

Byte-level BPE never merges across the start of a word, so a text's ids are those of
its pieces put together. Words repeat much, so each distinct piece is encoded once a
batch, or not at all if the task has met it before.
"""

from __future__ import annotations

import os
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfspark.llm.texts import buffers

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
#: Pieces that a task remembers at once. Then it keeps the half that it met first, among which are the most frequent ones.
REMEMBERED = 200_000

_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122))
#: Marks after which a letter always begins a new piece; an apostrophe may belong to the letters after it.
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & (_BYTES != 39)
#: What may follow a space that begins a piece: not white space, nor the first byte of white space beyond ASCII.
_SOLID = (_BYTES > 32) & ~np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3))

#: Spark already runs one task for each core; threads of the tokenizers library would only compete with them.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

_LOADED: dict[str, Encoder] = {}


def default_vocabulary() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's text, which tasks get with their code, so that they need no such file."""
    with open(path or default_vocabulary(), encoding="utf-8") as f:
        return f.read()


#: Byte-level vocabularies show each byte as a visible character: bytes that aren't visible in Latin-1 take those from 256 on.
_VISIBLE = (_BYTES > 32) & (_BYTES < 127) | (_BYTES > 160) & (_BYTES != 173)
_SHOWN = np.where(_VISIBLE, _BYTES, 255 + np.cumsum(~_VISIBLE)).astype("<u4")


def _cuts(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text's first byte, and where the vocabulary's split pattern always cuts.

    That is before a space with a visible character behind it, behind the last letter of
    a word, and before a letter that follows a mark.
    """
    cut = np.zeros(len(data) + 1, bool)
    before, here = data[:-1], data[1:]
    cut[:-2] = (before == 32) & _SOLID[here]
    cut[1:-1] |= (_LETTER[before] & (here != 32) & (here < 128) & ~_LETTER[here]) | (_MARK[before] & _LETTER[here])
    last = first[first > 0] - 1  # a text's last byte has no byte behind it
    cut[last[data[last] == 32]] = False
    # A space that was a text's last byte may still follow a letter.
    cut[first] = True
    return np.flatnonzero(cut[:-1])


class Encoder:
    """Encodes columns of texts, with the ids that the tokenizers library gives for each whole text."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        # The library looks for these before it splits a text, so a text that holds one stays whole.
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where each piece stands among the remembered ones; new ones are encoded first."""
        known = self.known
        new = [p for p in pieces if p not in known]
        if known and len(known) + len(new) > REMEMBERED:
            half = min(len(known), REMEMBERED // 2)
            known = self.known = dict(islice(known.items(), half))
            self.starts = self.starts[:half + 1]
            self.ids = self.ids[:self.starts[-1]]
            new = [p for p in pieces if p not in known]
        if new:
            # A word is one piece for the model too, so it needs no splitting; that saves most of the time.
            plain = [p for p in new if (p[1:] if p[0] == " " else p).isalpha() and (p.isascii() or max(p) < "\u0250")]
            if len(plain) < len(new):
                whole = set(plain)
                new = [p for p in new if p not in whole]
            else:
                new = []
            shown = _SHOWN[np.frombuffer("\n".join(plain).encode(), np.uint8)].tobytes().decode("utf-32-le").split(chr(_SHOWN[10]))
            tokenize = self.tokenizer.model.tokenize
            got = [[t.id for t in tokenize(p)] for p in shown if p]
            got += [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            new = plain + new
            known.update(zip(new, range(len(known), len(known) + len(new))))
            size = np.fromiter(map(len, got), np.int64, len(got))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(got), np.uint32, size.sum())])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(size)])
        return np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text followed by the end id, and where each text's ids begin; the last offset is the end."""
        data, offsets = buffers(column)
        filled = np.flatnonzero(np.diff(offsets))
        begins = _cuts(data, offsets[filled])
        marked = np.zeros(len(column), bool)
        for mark in self.marks:
            marked |= pc.fill_null(pc.match_substring(column, mark), False).to_numpy(zero_copy_only=False)
        if marked.any():
            text = np.searchsorted(offsets, begins, side="right") - 1
            begins = begins[~marked[text] | (begins == offsets[text])]
        pieces = pa.LargeStringArray.from_buffers(
            len(begins), pa.py_buffer(np.append(begins, len(data)).astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        place = self._places(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[pieces.indices.to_numpy(zero_copy_only=False)]
        starts = self.starts
        size = starts[place + 1] - starts[place]
        total = np.concatenate([[0], np.cumsum(size)])
        in_text = total[np.searchsorted(begins, offsets)]  # ids before each text
        out = np.full(total[-1] + len(column), END_ID, np.uint32)
        text = np.searchsorted(offsets[filled], begins, side="right") - 1
        text = filled[text] if len(filled) else text
        to = np.repeat(total[:-1] + text, size) + (within := np.arange(total[-1]) - np.repeat(total[:-1], size))
        out[to] = self.ids[np.repeat(starts[place], size) + within]
        return out, in_text + np.arange(len(in_text))


def encoder(vocabulary: str) -> Encoder:
    """The task's encoder, made once for each Python worker."""
    key = vocabulary[:64] + str(len(vocabulary))
    if key not in _LOADED:
        _LOADED[key] = Encoder(vocabulary)
    return _LOADED[key]
