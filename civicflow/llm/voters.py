"""Lexicon and regex labeling functions for toxicity. Each is a weak signal, not used alone."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from civicflow.llm.words import tokenize_normalized, short_hash


@dataclass(frozen=True)
class Voter:
    """A labeling function that fires if a text has any of ``words`` or matches ``pattern``.

    ``words`` holds hashes from `word_ids`, and ``pattern`` is an RE2 regular expression.
    ``trust`` is only the label model's initial estimate of the voter's accuracy.
    """

    name: str
    trust: float
    words: tuple[int, ...] = ()
    pattern: str | None = None


def word_ids(words: str) -> tuple[int, ...]:
    """Tokenize ``words`` and return the token hashes used for lexicon lookups."""
    return tuple(short_hash(tokenize_normalized(pa.array([words])).hashes).tolist())


# Common English abusive terms, by category.
INSULTS = (
    "cretin cretins dimwit dumbass halfwit idiot idiotic idiots imbecile imbeciles jackass loser "
    "losers moron moronic morons nitwit stupid"
)
CONTEMPT = (
    "clown degenerate despicable disgusting filth lowlife pathetic repulsive scum scumbag subhuman "
    "trash vermin vile worthless"
)
PROFANITY = (
    "arsehole asshole assholes bastard bastards bitch bitches bullshit dickhead fuck fucked fucker "
    "fucking motherfucker shit shitty wanker"
)

VOTERS = (
    Voter("insults", 0.9, word_ids(INSULTS)),
    Voter("contempt", 0.8, word_ids(CONTEMPT)),
    Voter("profanity", 0.9, word_ids(PROFANITY)),
    Voter(
        "personal attack",
        0.9,
        pattern=r"(?i)\byou(?: are|'re|r)? (?:such |so )?(?:an? )?"
        r"(?:dumb|fool|freak|garbage|idiot|liar|loser|moron|stupid|ugly|useless)\b",
    ),
    Voter(
        "threat",
        0.9,
        pattern=r"(?i)\b(?:(?:will|'ll|gonna|going to) (?:beat|destroy|hurt|kill) you"
        r"|kill yourself|hope you die|deserves? to die)\b",
    ),
    Voter(
        "dismissal",
        0.7,
        pattern=r"(?i)\b(?:shut up|go to hell|get lost|nobody (?:likes|wants) you|i hate you)\b",
    ),
    Voter(
        "masked profanity",
        0.8,
        pattern=r"(?i)\b(?:f[*#@]{2}k|f[*#@]ck|sh[*!1]t|b[*!1]tch|a\$\$h)",
    ),
)


class VoterEnsemble:
    """Applies a set of voters to a chunk of texts."""

    def __init__(self, voters: Sequence[Voter]) -> None:
        self._patterns = [
            (1 << i, v.pattern) for i, v in enumerate(voters) if v.pattern
        ]
        word_masks: dict[int, int] = {}
        for index, voter in enumerate(voters):
            word_masks |= {
                word: word_masks.get(word, 0) | 1 << index for word in voter.words
            }
        self._words = pd.Index(list(word_masks), dtype=np.int64)
        self._bits = np.array(list(word_masks.values()), np.int64)

    def votes(
        self, texts: pa.Array, text_indices: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Return a bitmask of the voters that fire on each text, given the texts' token ids."""
        masks = np.zeros(len(texts), np.int64)
        matches = self._words.get_indexer(token_ids)
        np.bitwise_or.at(
            masks, text_indices[matches >= 0], self._bits[matches[matches >= 0]]
        )
        for bit, pattern in self._patterns:
            masks[
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            ] |= bit
        return masks
