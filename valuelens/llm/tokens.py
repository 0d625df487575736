"""Token ids of documents, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from valuelens.llm.byte_bpe import byte_letters

#: Pieces that a worker remembers before it forgets those not met lately; as many older ones stay: about 60 MB in all.
REMEMBERED = 150_000
#: Characters encoded at once: the more, the fewer words are looked up again; bounds the memory it takes.
PART = 2_000_000
#: The UTF-8 bytes of a plain word: Latin letters, with one blank before them at most.
PLAIN = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
#: The letter that byte-level vocabularies write for each byte; line ends stay, to part words.
LETTERS = np.array([ord(c) for c, _ in sorted(byte_letters().items(), key=lambda x: x[1])], "<u4")
LETTERS[ord("\n")] = ord("\n")

OTHER, SPACE, MARK, LETTER = range(4)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[list(b" \n\t\r")] = SPACE
KINDS[list(b",.;:!?")] = MARK
KINDS[[b for b in range(128) if chr(b).isalnum()]] = LETTER
#: Whether a piece starts between two kinds: before white space, and between a letter and a punctuation mark.
STARTS = np.zeros((4, 4), bool)
STARTS[[OTHER, MARK, LETTER], SPACE] = STARTS[LETTER, MARK] = True
#: Second bytes of the accented letters that start with the byte 0xC3.
ACCENTED = np.zeros(256, bool)
ACCENTED[[b for b in range(0x80, 0xC0) if b not in (0x97, 0xB7)]] = True


def encoded_parts(rows: pa.RecordBatch, tokenizer: CachedTokenizer) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """``rows(text, ...)`` part by part, each with its texts' ids. Only one part's texts and ids are in Python's memory at a time."""
    for at_once in parts(rows.column("text")):
        part = rows.slice(at_once.start, at_once.stop - at_once.start)
        yield part, tokenizer.encode(part.column("text").to_pylist())


def parts(texts: pa.Array | Sequence[str | None]) -> list[slice]:
    """Runs of ``texts`` to encode at once: about ``PART`` characters each, or one longer text."""
    texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
    runs = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)) // PART
    cuts = np.unique([0, *np.flatnonzero(np.diff(runs)) + 1, len(texts)]).tolist()
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


class CachedTokenizer:
    """Encodes texts word by word and remembers the words it has seen.

    For tokenizers that split text at white space before they merge, as byte-level and
    word-end BPE do. A text in which other white space than blanks, tabs and
    line ends follows a word is encoded in one go. The strings of special tokens get those
    tokens' ids, as the library has it, or with ``special_as_text`` count as ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = special_as_text
        self.model = self.tokenizer.model
        self.seen: dict[bytes, bytes | None] = {}
        self.older: dict[bytes, bytes | None] = {}
        self.form = self._plain_form()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers. Null is the empty text."""
        data = [(t or "").encode() for t in texts]
        ends = np.cumsum([0, *map(len, data)])
        pieces, first = _pieces(b"".join(data), ends)
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = {w: self.seen[w] if w in self.seen else self.older[w] for w in words if w in self.seen or w in self.older}
        new = [w for w in words if w not in known]
        known.update(zip(new, self._ids(new)))
        if len(self.seen) + len(new) > REMEMBERED:
            self.seen, self.older = {}, self.seen
        self.seen.update(known)
        ids = pa.array([known[w] for w in words], pa.large_binary()).take(pieces.indices)
        at = np.frombuffer(ids.buffers()[1], np.int64)[first].tolist() if len(ids) else [0] * len(first)
        joined = memoryview(ids.buffers()[2] or b"")
        out = [bytes(joined[a:b]) for a, b in zip(at, at[1:])]
        if ids.null_count:
            odd = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
            for i in np.unique(np.searchsorted(first, odd, side="right") - 1).tolist():
                out[i] = _packed(self.tokenizer.encode(texts[i], add_special_tokens=False).ids)
        return out

    def _ids(self, pieces: list[bytes]) -> list[bytes | None]:
        """Ids of each piece, or None if they depend on what follows it."""
        plain = [p for p in pieces if PLAIN.fullmatch(p)] if self.form else []
        ids = {p: _packed([t.id for t in self.model.tokenize(w)]) for p, w in zip(plain, _in_letters(plain, *self.form or ()))}
        others = {p: p.decode() for p in pieces if p not in ids}
        others = {p: t for p, t in others.items() if not t[-1].isspace() or not t.strip(" \n\t\r")}
        encoded = self.tokenizer.encode_batch_fast(list(others.values()), add_special_tokens=False)
        ids.update(zip(others, (_packed(e.ids) for e in encoded)))
        return [ids.get(p) for p in pieces]

    def _plain_form(self) -> tuple[bool, bool] | None:
        """Whether the model gets plain words in lower case and without their blank; None if it gets them in another form.

        In these forms a plain word needs no further splitting, so the model alone gives its ids, in a quarter of the time.
        """
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        if splitter is None or any(map(PLAIN.fullmatch, added)):
            return None
        text = "Ab Éa"
        got = [w for w, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]
        forms = [(lower, bare) for lower in (False, True) for bare in (False, True)]
        return next((f for f in forms if _in_letters([b"Ab", " Éa".encode()], *f) == got), None)


def _pieces(data: bytes, ends: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts, which lie in ``data`` between ``ends``, where no token spans the cut; also each text's first piece.

    White space goes with the word after it. Punctuation after a letter is cut off, so "word," and "word" share a piece.
    """
    codes = np.frombuffer(data, np.uint8)
    kinds = KINDS[codes]
    kinds[1:][(codes[:-1] == 0xC3) & ACCENTED[codes[1:]]] = LETTER
    starts = np.ones(len(codes) + 1, bool)
    starts[1:-1] = STARTS.ravel()[kinds[:-1] * 4 + kinds[1:]]
    starts[ends] = True
    cuts = np.flatnonzero(starts)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
    return pieces.dictionary_encode(), np.searchsorted(cuts, ends)


def _in_letters(words: list[bytes], lower: bool = False, bare: bool = False) -> list[str]:
    """Plain words as a byte-level vocabulary writes them."""
    if not words:
        return []
    text = b"\n".join(words)
    text = text.replace(b" ", b"") if bare else text
    text = text.decode().lower().encode() if lower else text
    return LETTERS[np.frombuffer(text, np.uint8)].tobytes().decode("utf-32-le").split("\n")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_ready: dict[int, CachedTokenizer] = {}


def tokenizer_in_task(tokenizer_json: str) -> CachedTokenizer:
    """This worker's tokenizer, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _ready:
        _ready[key] = CachedTokenizer(tokenizer_json)
    return _ready[key]
