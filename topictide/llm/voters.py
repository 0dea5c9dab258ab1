"""Heuristic labeling functions that flag potentially toxic text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topictide.llm.terms import count_terms

# Common abusive words. A trailing hyphen marks a stem of four to seven letters.
LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass fool idiot- imbecil- moron- stupid-",
    "contempt": "coward creep jerk loser losers pathetic scum scumbag useless worthless",
    "disgust": "disgust- filth- garbage parasite repulsive trash vermin vile",
    "profanity": "asshole- bastard- bitch- bullshit crap damn fuck- piss shit shitty",
    "german": "abschaum arschlo- depp dummkopf scheiß- trottel vollidi- widerlich",
    "french": "abruti- connard- connasse crétin- imbécil- merde ordure salaud",
    "spanish": "asquero- cabrón estúpid- gilipol- imbécil- mierda pendej-",
}

# RE2 patterns for abusive phrases and hostile writing styles.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:complete|total|stupid))\b",
    "threat": r"(?i)\b(?:kill|hurt|destroy|strangle) (?:you|yourself)\b|\bhope you die\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you|i hate you)\b",
    "masked_word": r"\b[A-Za-z][*#@$]{2,}[a-z]+\b",
    "shouting": r"(?:[A-Z]{3,} ){2}[A-Z]{3,}!",
}

# Density threshold: more than one match per this many characters, excluding the first match.
_DENSITY_CHARACTERS = 1_000


@dataclass(frozen=True)
class LabelingFunctions:
    """One labeling function per pattern and two per lexicon (term presence and term density)."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """The labeling function names, in bitmask order."""
        return [
            *self.lexicons,
            *(f"{name}_dense" for name in self.lexicons),
            *self.patterns,
        ]

    @property
    def vocabulary(self) -> list[str]:
        """The sorted, distinct terms of all lexicons."""
        return sorted({term for terms in self.lexicons.values() for term in terms})

    def vote(self, texts: pa.StringArray) -> np.ndarray:
        """Return a bitmask per full text, with a bit set for each labeling function that fires."""
        term_counts = count_terms(texts, pa.array(self.vocabulary, pa.string()))
        match_counts = []
        for terms in self.lexicons.values():
            in_lexicon = np.asarray(
                pc.is_in(term_counts.vocabulary, pa.array(terms, pa.string()))
            )
            match_counts.append(
                np.bincount(
                    term_counts.rows,
                    term_counts.counts * in_lexicon[term_counts.columns],
                    len(texts),
                )
            )
        density_threshold = 1 + pc.utf8_length(texts).to_numpy() / _DENSITY_CHARACTERS
        votes = [
            count > threshold
            for threshold in (0, density_threshold)
            for count in match_counts
        ]
        votes += [
            pc.match_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        ]
        return (1 << np.arange(len(votes))) @ np.array(votes, np.int64)

    def unpack(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack the bitmasks from `vote` into a binary label matrix."""
        return (vote_masks[:, None] >> np.arange(len(self.names))) & 1


DEFAULT_LABELING_FUNCTIONS = LabelingFunctions(
    {name: words.split() for name, words in LEXICONS.items()}, PATTERNS
)
