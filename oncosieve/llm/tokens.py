"""Token ids of whole texts from a tokenizer file, word by word through a cache."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 300_000
SLICE_BYTES = 1 << 23  # text to look up at once: the more, the more often its words repeat

# Lower-case Latin letters, none of which combines with its neighbours, and marks after them.
_WORD = re.compile(r"([a-zß-öø-ɏ]*)([!-/:-@\[-`{-~]*)")


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


class _Letters(dict):
    """How the tokenizer's model spells each letter, by code point."""

    def __init__(self, tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = spelled = self.split(chr(code))[0][0]
        return spelled


class WordIds(dict):
    """Ids, as little-endian unsigned 32-bit integers, of the pieces of a text between spaces.

    For tokenizers that drop white space, lower-case, and never join words across
    spaces or letters with marks, a text's ids are those of its pieces in a row.
    Most words repeat, so the tokenizer's model sees each only once per process. A
    full cache takes no more words; those are then encoded each time.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, _Letters(self.tokenizer)

    def __missing__(self, piece: str) -> bytes:
        # Words with a mark or capitals aren't kept themselves: they follow from the plain word.
        small = piece.lower()
        plain = _WORD.fullmatch(small)
        if plain and plain[1]:
            if plain[2]:
                return self[plain[1]] + self[plain[2]]
            if small != piece:
                return self[small]
            ids = [token.id for token in self.model.tokenize(
                piece if piece.isascii() else piece.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        ids = pack(f"<{len(ids)}I", *ids)
        if len(self) < CACHED_WORDS and len(piece) < 64:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def encode_column(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text ending in ``end_id``, and where each text starts (one more at the end).

        Each distinct piece of the column is looked up once.
        """
        pieces = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " "), " ")
        rows = pieces.offsets.to_numpy().astype(np.int64)
        distinct = pieces.values.dictionary_encode()
        known = [self[piece] for piece in distinct.dictionary.to_numpy(zero_copy_only=False).tolist()]
        known.append(pack("<I", end_id))
        at = np.insert(distinct.indices.to_numpy(), rows[1:], len(known) - 1)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        n = sizes[at]
        ends = np.cumsum(n)
        shift = (np.cumsum(sizes) - sizes)[at] - (ends - n)
        ids = np.frombuffer(b"".join(known), "<u4")[np.repeat(shift, n) + np.arange(len(n) and ends[-1])]
        return ids, np.concatenate(([0], ends[rows[1:] + np.arange(len(texts))]))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One cache per tokenizer file and Python process."""
    return WordIds(path)
