"""Byte-level BPE from a tokenizer file of the ``tokenizers`` library, with the bytes that each id stands for."""

from __future__ import annotations

import json

import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves; the others take the letters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Gives the ids that ``tokenizers`` gives for a byte-level file without special tokens, in a third of the time.

    The file must merge in the order of its ids and have no normaliser, as public byte-level vocabularies do.
    """

    def __init__(self, tokenizer_json: str):
        parts = json.loads(tokenizer_json)
        self._json = tokenizer_json
        letters = byte_letters()
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in added}
        #: The bytes of every id.
        self.token_bytes = [b""] * (1 + max([*ranks.values(), *added.values()]))
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in added.items())]:
            self.token_bytes[i] = token
        self._encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str, added_tokens: bool = True) -> list[int]:
        """Ids of ``text``. The strings of added tokens get their own ids, or else count as ordinary text."""
        try:
            return self._encoding.encode(text, allowed_special="all") if added_tokens else self._encoding.encode_ordinary(text)
        except ValueError:  # white space of many thousand characters is too much for this pattern matcher
            whole = Tokenizer.from_str(self._json)
            whole.encode_special_tokens = not added_tokens
            return whole.encode(text, add_special_tokens=False).ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_ready: dict[int, ByteBpe] = {}


def byte_bpe_in_task(tokenizer_json: str) -> ByteBpe:
    """This worker's tokenizer, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _ready:
        _ready[key] = ByteBpe(tokenizer_json)
    return _ready[key]
