"""Byte-pair encoding of whole texts by their space-delimited pieces.

The tokenizers used here never build a token across the start of a run of
white space.  A text's tokens are therefore those of its pieces, each with
the single space before it.  Pieces repeat a lot, so each worker encodes a
new piece once and keeps the outcome; the kept pieces are
dropped when they exceed a fixed number.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

# White space followed by a space: here pieces are no longer independent.
SPACE_RUN = re.compile(r"\s ")
MAX_PIECES = 1_000_000
_tokenizers: dict[int, object] = {}


def load_tokenizer(definition: str):
    """The tokenizer with this JSON definition, loaded once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers[key] = Tokenizer.from_str(definition)
    return _tokenizers[key]


class Pieces:
    """Remembers ``measure(ids)`` for pieces; ``lead`` stands before each."""

    def __init__(self, tokenizer, lead: str, measure: Callable) -> None:
        self.tokenizer, self.lead, self.measure = tokenizer, lead, measure
        self.known: dict[str, object] = {}
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.units: dict[str, list[int]] = {}
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.model = tokenizer.model
        # What the splitter makes of the lead, if it keeps a plain word whole
        # and cuts a mark off its end; None if it doesn't.
        units = [unit for unit, _ in self.splitter.pre_tokenize_str(f"{lead}word.")]
        whole = len(units) == 2 and units[0].endswith("word") and units[1] == "."
        self.lead_unit = units[0][:-4] if whole and self.normalizer is None else None

    def learn(self, pieces: Iterable[str]) -> dict[str, object]:
        """The table of known pieces, in which all of ``pieces`` are present."""
        wanted = set(pieces)
        new = list(wanted.difference(self.known))
        if len(self.known) + len(new) > MAX_PIECES:
            self.known, self.units, new = {}, {}, list(wanted)
        for piece in new:
            word = piece.removesuffix(".").removesuffix(",") if self.lead_unit else ""
            if len(piece) - len(word) <= 1 and word.isascii() and word.isalpha():
                ids = [token.id for token in self.model.tokenize(self.lead_unit + word)]
                if word != piece:
                    ids += self._encode(piece[-1])
            else:
                ids = self._encode(self.lead + piece)
            self.known[piece] = self.measure(ids)
        return self.known

    def _encode(self, piece: str) -> list[int]:
        """Ids of one piece, by the tokenizer's own steps.

        Words with different marks around them share the units they are
        split into, so most units are known when a new piece comes up.
        """
        if any(mark in piece for mark in self.special):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        if self.normalizer is not None:
            piece = self.normalizer.normalize_str(piece)
        ids: list[int] = []
        for unit, _ in self.splitter.pre_tokenize_str(piece):
            if unit not in self.units:
                self.units[unit] = [token.id for token in self.model.tokenize(unit)]
            ids += self.units[unit]
        return ids
