"""Toxicity feature extraction from lexicon matches, weighted by their surrounding context."""

import math
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedmart.llm.arrays import counts_to_offsets
from deedmart.llm.fuzzy_lexicon import FuzzyLexicon
from deedmart.llm.words import split_words

# Letters and digits, plus the symbols used to obfuscate letters inside a word.
TERM = re.compile(r"\w++(?:[*@$!]\w++)*+")
# Longer words also count towards their stem: a prefix of this length followed by a hyphen.
STEM_LETTERS = 5
EXACT, STEM, MISSPELT = range(3)
N_FEATURES = 6

# An entry must reach MIN_LIFT (its frequency in toxic texts relative to clean ones) and
# MIN_EVIDENCE (a log-likelihood ratio). Its weight saturates at 1 once it reaches FULL_LIFT.
MIN_LIFT, FULL_LIFT = 5, 50
MIN_EVIDENCE = 6

CONTEXT_WORDS, CUE_WORDS = 12, 4
QUOTED_FACTOR = 0.25
# English, German, French and Spanish cue words, and their weight multipliers for nearby matches.
REPORTING_WORDS = frozenset(
    "said says wrote writes called quoted quote reported alleged word term slur insult"
    " sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)
NEGATION_WORDS = frozenset("not never isn aren nicht kein nie pas jamais nunca".split())
SECOND_PERSON_WORDS = frozenset(
    "you your du dich dir tu toi vous tú usted eres".split()
)
REPORTING_FACTOR = 0.5
NEGATING_FACTOR = 0.75
ADDRESSING_FACTOR = 1.5

_QUOTE_CHARACTERS = 400
_OPEN_QUOTE = re.compile(r"""(?:(?<!\S)["'‘]|[“„«])(?:[^"'“”’»]|(?<=\w)['’](?=\w))*$""")
_CLOSE_QUOTE = re.compile(r"""[”“»]|["'’](?!\w)""")


def stem_of(word: str) -> str | None:
    """Return the lexicon entry for the word's prefix, or None if the word is too short."""
    return word[:STEM_LETTERS] + "-" if len(word) > STEM_LETTERS else None


def extract_words_and_stems(text: str) -> list[str]:
    """Return a text's distinct words and their stems, with a stem repeated for each word sharing it."""
    words = set(TERM.findall(text.casefold()))
    return [*words, *filter(None, map(stem_of, words))]


def entry_weight(toxic_count: int, clean_count: int, toxic_rate: float) -> float:
    """Compute a lexicon entry's weight in [0, 1] from its counts in toxic and clean texts."""
    if toxic_count <= 0 or clean_count < 0 or not 0 < toxic_rate < 1:
        return 0.0
    class_stats = ((toxic_count, toxic_rate), (clean_count, 1 - toxic_rate))
    log_likelihood_ratio = sum(
        n * math.log(n / (prior * (toxic_count + clean_count)))
        for n, prior in class_stats
        if n
    )
    lift = (toxic_count / toxic_rate + 2) / (clean_count / (1 - toxic_rate) + 2)
    if log_likelihood_ratio < MIN_EVIDENCE or lift < MIN_LIFT:
        return 0.0
    return min(math.log(lift, FULL_LIFT), 1.0)


def context_factor(before: list[str], word: str, after: list[str]) -> float:
    """Return the weight multiplier for a match in ``word`` given the surrounding words.

    Quoted, reported or negated insults are down-weighted, and insults addressed to the reader are
    up-weighted.
    """
    term_match = TERM.search(word)
    prefix, suffix = (
        (word[: term_match.start()], word[term_match.end() :])
        if term_match
        else ("", "")
    )
    left = " ".join([*before, prefix])[-_QUOTE_CHARACTERS:]
    right = " ".join([suffix, *after])
    preceding_terms = TERM.findall(" ".join(before[-CUE_WORDS:]).casefold())
    nearby_terms = preceding_terms + TERM.findall(
        " ".join(after[:CUE_WORDS]).casefold()
    )
    factor = 1.0
    if _CLOSE_QUOTE.search(right) and _OPEN_QUOTE.search(left):
        factor = QUOTED_FACTOR
    elif not SECOND_PERSON_WORDS.isdisjoint(nearby_terms):
        factor = ADDRESSING_FACTOR
    if not REPORTING_WORDS.isdisjoint(nearby_terms):
        factor *= REPORTING_FACTOR
    return (
        factor
        if NEGATION_WORDS.isdisjoint(preceding_terms)
        else factor * NEGATING_FACTOR
    )


@dataclass(frozen=True)
class Lexicon:
    """Term and stem ``weights``, plus an allowlist (``innocent``) of benign look-alike words."""

    weights: dict[str, float]
    innocent: frozenset[str] = frozenset()

    def hit(self, word: str) -> tuple[int, float] | None:
        """Return the match type and weight of a case-folded word, or None if it does not match.

        Fuzzy matches are discounted by their edit distance relative to the term length.
        """
        if weight := self.weights.get(word):
            return EXACT, weight
        if word in self.innocent:
            return None
        if weight := self.weights.get(stem_of(word)):
            return STEM, weight
        if fuzzy_match := self._automaton.nearest(word):
            edit_distance, term = fuzzy_match
            return MISSPELT, self.weights[term] * (1 - edit_distance / len(term))
        return None

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return log-scaled weighted match counts and rates per 100 words, by text and match type."""
        words, counts = split_words(texts)
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = counts_to_offsets(counts)
        matches = self._hits(encoded.dictionary)
        positions = np.flatnonzero(
            np.isin(codes, np.fromiter(matches, np.int32), kind="table")
        )
        rows = np.searchsorted(offsets, positions, "right") - 1

        weighted_counts = np.zeros((len(counts), 3))
        for position, row in zip(positions.tolist(), rows.tolist()):
            window_start = max(position - CONTEXT_WORDS, offsets[row])
            window = words[
                window_start : min(position + CONTEXT_WORDS + 1, offsets[row + 1])
            ]
            window = window.to_numpy(zero_copy_only=False).tolist()
            match_index = position - window_start
            factor = context_factor(
                window[:match_index], window[match_index], window[match_index + 1 :]
            )
            for match_type, weight in matches[codes[position]]:
                weighted_counts[row, match_type] += weight * factor
        # Each match type includes the stricter ones, so misspellings count even if the training
        # data contains none.
        weighted_counts = np.cumsum(weighted_counts, axis=1)
        return np.log1p(
            np.hstack(
                [weighted_counts, 100 * weighted_counts / (counts[:, None] + 100)]
            )
        )

    def _hits(self, words: pa.Array) -> dict[int, list[tuple[int, float]]]:
        """Map each matching word's index to its matches. A prefix filter rules out most words."""
        trimmed = pc.utf8_trim(words, ".,;:!?()\"'")
        prefixes = pc.utf8_slice_codeunits(trimmed, 0, STEM_LETTERS).dictionary_encode()
        prefix_may_match = [
            stem_of(prefix + "-") in self.weights or self._automaton.may_begin(prefix)
            for prefix in map(
                str.casefold, prefixes.dictionary.to_numpy(zero_copy_only=False)
            )
        ]
        is_non_alpha = ~pc.utf8_is_alpha(trimmed).to_numpy(zero_copy_only=False)
        candidate_indices = np.flatnonzero(
            is_non_alpha | np.array(prefix_may_match, bool)[prefixes.indices]
        )
        candidate_matches = (
            [*filter(None, map(self.hit, TERM.findall(word.casefold())))]
            for word in words.take(candidate_indices).to_numpy(zero_copy_only=False)
        )
        return {
            index: matches
            for index, matches in zip(candidate_indices.tolist(), candidate_matches)
            if matches
        }

    @cached_property
    def _automaton(self) -> FuzzyLexicon:
        return FuzzyLexicon(term for term in self.weights if not term.endswith("-"))
