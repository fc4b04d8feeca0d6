"""Token ids of whole texts from a ``tokenizers`` JSON file, through a cache of pre-tokens.

Encoding a text costs far more than looking its words up, and words repeat. A text is cut
where the tokenizer itself always cuts, each distinct piece is encoded once per worker by
the library, and the pieces' ids are joined. The cuts are only used for the two tokenizer
layouts they are proven for; any other file is encoded text by text.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct

# White space as Unicode defines it, which is what the tokenizers' \s means.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and numbers below U+02B0, where no character composes with its neighbour.
LETTER = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u02af"
NUMBER = "0-9\xb2\xb3\xb9\xbc-\xbe"
CONTRACTION = "'(?:[stmd]|re|ve|ll)"

# Texts with a character outside this range are cut at white space only. The three
# within it whose lower case lies beyond it are outside as well.
WIDE = re.compile("[^\x00-\u012f\u0131-\u0239\u023b-\u023d\u023f-\u02af]")

WORD_PIECES = re.compile(f"{CONTRACTION}|[{LETTER}]+|[{NUMBER}]|[^{LETTER}{NUMBER}{SPACE}]+")
WORD_CHUNKS = re.compile("[^ \n]+")
BYTE_PIECES = re.compile(
    f"{CONTRACTION}| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{LETTER}{NUMBER}{SPACE}]+"
    f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
BYTE_CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

# The split pattern of the word-end layout, as its JSON file states it.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Entries a worker gathers before it sets them aside: about 50 MB. One such generation is kept, and
# what is still in use moves on from it without being encoded again.
CACHE_ENTRIES = 300_000


def layout(spec: dict) -> str:
    """``word`` (lower case, white space dropped), ``byte`` (byte level) or ``other``."""
    pre, norm = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    if pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space") \
            and norm is None:
        return "byte"
    steps = pre.get("pretokenizers") or [{}]
    kinds = [x["type"] for x in (norm or {}).get("normalizers", [])]
    to_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
    if steps[0].get("pattern") == {"Regex": WORD_SPLIT} and steps[1:] == [to_bytes] \
            and kinds == ["NFC", "Replace", "Lowercase"]:
        return "word"
    return "other"


class Pieces:
    """Cuts texts into pieces whose tokens don't depend on what stands around them."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.layout = layout(spec)
        self.added = [x["content"] for x in spec.get("added_tokens", [])]

    def cut(self, text: str) -> list[str]:
        """The pieces of ``text``; the whole text where no safe cut is known."""
        added = "<" in text and any(x in text for x in self.added)
        if self.layout == "word":
            # an added token has no white space, so a chunk holds it whole
            if added or WIDE.search(text):
                return WORD_CHUNKS.findall(text)
            return WORD_PIECES.findall(text.lower())
        if self.layout == "byte" and not added:
            return (BYTE_CHUNKS if WIDE.search(text) else BYTE_PIECES).findall(text)
        return [text] if text else []


class IdCache(dict):
    """Piece -> its ids as little-endian unsigned 32-bit integers; encodes on first use."""

    def __init__(self, tokenizer_json: str, entries: int = CACHE_ENTRIES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.byte_signs = {n: to_bytes(chr(n))[0][0] for n in range(0x2b0)}
        self.pieces = Pieces(tokenizer_json)
        self.entries = entries
        self.aside: dict[str, bytes] = {}

    def _encode(self, piece: str) -> list[int]:
        """A single word goes straight to the model, as the steps before it would only hand it on in
        lower case and as byte signs; they take most of the time."""
        if self.pieces.layout == "word" and not WIDE.search(piece):
            word = piece.lower()
            if WORD_PIECES.fullmatch(word):
                return [t.id for t in self.model.tokenize(word.translate(self.byte_signs))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def __missing__(self, piece: str) -> bytes:
        found = self.aside.get(piece)
        if found is None:
            ids = self._encode(piece)
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            if len(self) >= self.entries:
                self.aside = dict(self)
                self.clear()
            self[piece] = found
        return found

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text, packed four bytes each."""
        return b"".join(map(self.__getitem__, self.pieces.cut(text or "")))


@functools.lru_cache(maxsize=2)
def id_cache(tokenizer_json: str) -> IdCache:
    """One cache per worker and tokenizer, kept between tasks."""
    return IdCache(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read where the job is planned and sent with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
