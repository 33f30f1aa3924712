"""Heuristic labelling functions for weak supervision. Each votes for a fixed label or abstains."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorelake.llm.arrays import KeySet, hash_slot
from scorelake.llm.toxicity.terms import TERMS_PER_WORD, extract_terms
from scorelake.llm.words import Words

# Abusive words, grouped by category or language.
ABUSE_LEXICONS = {
    "stupidity": "cretin dumbass fool halfwit idiot idiotic idiots imbecile moron morons stupid",
    "contempt": "clown clowns coward disgrace freak jerk loser losers lowlife pathetic worthless",
    "disgust": "degenerate disgusting filth parasite scum scumbag subhuman trash vermin vile",
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucker fucking motherfucker shit",
    "german": "abschaum arschloch dummkopf hurensohn mistkerl trottel versager vollidiot",
    "french": "abruti connard connasse crétin enfoiré imbécile ordure salaud salope",
    "spanish": "cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo",
}
# Words that indicate non-toxic text.
CIVILITY_LEXICONS = {
    "courtesy": "appreciate danke gracias grateful merci please regards sincerely thank thanks",
    "argument": "according evidence furthermore however nevertheless perhaps therefore whereas",
}


@dataclass(frozen=True)
class LexiconLabellingFunction:
    """Votes if the words matching its lexicon meet both ``min_hits`` and ``min_share``."""

    name: str
    terms: KeySet
    says_toxic: bool = True
    min_hits: int = 1
    min_share: float = 0.0

    def votes(self, texts: pa.Array, words: Words, terms: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the texts that this labelling function votes on."""
        matched_words = np.unique(self.terms.find(terms)[0] // TERMS_PER_WORD)
        hit_counts = np.bincount(words.text_of(matched_words), minlength=len(texts))
        return (hit_counts >= self.min_hits) & (
            hit_counts >= self.min_share * words.counts
        )


@dataclass(frozen=True)
class PatternLabellingFunction:
    """Votes if a regular expression (RE2 syntax) matches anywhere in the text."""

    name: str
    pattern: str
    says_toxic: bool = True

    def votes(self, texts: pa.Array, words: Words, terms: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the texts that this labelling function votes on."""
        return pc.match_substring_regex(texts, self.pattern).to_numpy(
            zero_copy_only=False
        )


LabellingFunction = LexiconLabellingFunction | PatternLabellingFunction


def build_lexicon(words: str) -> KeySet:
    """Build a set of whole-word hashes from a space-separated string."""
    return KeySet(Words(pa.array([words])).hashes)


def builtin_labelling_functions() -> list[LabellingFunction]:
    """Return the built-in labelling functions, which need no training data."""
    abuse_words = " ".join(ABUSE_LEXICONS.values())
    insult_pattern = abuse_words.replace(" ", "|")
    return [
        *(
            LexiconLabellingFunction(name, build_lexicon(words))
            for name, words in ABUSE_LEXICONS.items()
        ),
        *(
            LexiconLabellingFunction(name, build_lexicon(words), says_toxic=False)
            for name, words in CIVILITY_LEXICONS.items()
        ),
        LexiconLabellingFunction(
            "repeated_abuse", build_lexicon(abuse_words), min_hits=2, min_share=0.005
        ),
        PatternLabellingFunction(
            "name_calling",
            rf"(?i)\byou(?: are|'re)?(?: such)?(?: an?)? (?:{insult_pattern})\b",
        ),
        PatternLabellingFunction(
            "threat", r"(?i)\b(?:(?:kill|hurt|beat|destroy) you(?:rself)?|go die)\b"
        ),
        PatternLabellingFunction(
            "dismissal", r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you)\b"
        ),
        PatternLabellingFunction(
            "masked_profanity",
            r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
        ),
        PatternLabellingFunction("shouting", r"[A-Z]{3}!!"),
    ]


def mined_labelling_functions(terms: KeySet) -> list[LabellingFunction]:
    """Return labelling functions for terms mined from labelled texts in any language."""
    buckets = hash_slot(terms.keys, 1)
    return [
        LexiconLabellingFunction(
            "mined_first_half", KeySet(terms.keys[buckets == 0]), min_share=0.003
        ),
        LexiconLabellingFunction(
            "mined_second_half", KeySet(terms.keys[buckets == 1]), min_share=0.003
        ),
        LexiconLabellingFunction("mined_repeated", terms, min_hits=2, min_share=0.005),
    ]


def compute_vote_masks(
    labelling_functions: Sequence[LabellingFunction], texts: pa.Array
) -> np.ndarray:
    """Return a bitmask per text, with bit ``i`` set if labelling function ``i`` votes."""
    words = Words(texts)
    terms = extract_terms(words)
    masks = np.zeros(len(texts), np.int64)
    for index, labelling_function in enumerate(labelling_functions):
        masks |= labelling_function.votes(texts, words, terms).astype(np.int64) << index
    return masks
