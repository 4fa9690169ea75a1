"""Candidate detection and feature extraction for secret scanning."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np

CONTEXT_CHARACTERS = 48

# Deliberately broad, since the random forest filters out false positives. Matches, in order: a
# private key body, a password in a URL, an assigned value, and a long run of token characters. The
# pattern behaves identically in the Python and Arrow regex engines.
CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[ \t\r\n]*([A-Za-z0-9+/=][A-Za-z0-9+/=\r\n]{19,})",
        r"://[A-Za-z0-9._-]+:([^ \t\r\n@/]{4,128})@",
        r"""[=:][ \t]*["']?([^ \t\r\n"'/=:,;][^ \t\r\n"':,;]{7,})""",
        r"([A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{16,})*(?:==)?)",
    ]
)

# Key prefixes of well-known services, plus the JSON Web Token prefix.
ISSUER_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "sk_live_", "xoxb-", "eyJ")

_CANDIDATE_RE = re.compile(CANDIDATE_PATTERN)
_NAME_PART_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[^\W\d_A-Z]+")
_ASSIGNMENT_RE = re.compile(r"""[=:][ \t]*["']?$""")
# Character classes: 0 = other, 1 = lowercase, 2 = uppercase, 3 = digit.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_CLASS_BY_CHAR = {
    char: class_id for class_id, chars in enumerate(_CHAR_CLASSES, 1) for char in chars
}
_NEIGHBOURS = 3
_DICTIONARY_WORDS = 20_000
_NEIGHBOUR_WORDS = 48
_PATH_WORDS = 12


class Finding(NamedTuple):
    """A candidate secret with its surrounding context and document path."""

    value: str
    before: str
    after: str
    path: str

    def neighbours(self) -> dict[str, float]:
        """Map the nearest context words to proximity weights. Preceding words weigh more."""
        after = _split_identifiers(self.after)[:_NEIGHBOURS]
        before = _split_identifiers(self.before)[-_NEIGHBOURS:]
        preceding_weights = {
            word: 1 / (len(before) - index) for index, word in enumerate(before)
        }
        return dict.fromkeys(after, 1 / (_NEIGHBOURS + 1)) | preceding_weights


def _split_identifiers(text: str) -> list[str]:
    """Split text into lowercase alphabetic tokens, also breaking at ``camelCase`` boundaries."""
    return [part.lower() for part in _NAME_PART_RE.findall(text)]


def candidates(text: str, path: str) -> Iterator[tuple[int, int, Finding]]:
    """Yield ``(start, stop, finding)`` for each non-overlapping candidate match."""
    for match in _CANDIDATE_RE.finditer(text):
        start, stop = match.span(match.lastindex)
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        after = text[stop : stop + CONTEXT_CHARACTERS]
        yield start, stop, Finding(text[start:stop], before, after, path)


def _select_discriminative_words(
    word_sets: Sequence[set[str]], labels: Sequence[bool], max_words: int
) -> dict[str, float]:
    """Return the words that best separate the labels, by z-score. Positive scores indicate secrets."""
    positive_rate = sum(labels) / len(labels)
    word_counts, residuals = Counter(), Counter()
    for words, label in zip(word_sets, labels):
        word_counts.update(words)
        residuals.update(dict.fromkeys(words, label - positive_rate))
    scores = {
        word: residuals[word] / math.sqrt(word_counts[word]) for word in word_counts
    }
    top_words = sorted(scores, key=lambda word: (-abs(scores[word]), word))[:max_words]
    return {word: scores[word] for word in top_words}


@dataclass(frozen=True)
class Vocabulary:
    """Words used for feature extraction, all learned from labelled findings."""

    dictionary: tuple[str, ...]
    neighbour_words: dict[str, float]
    path_words: tuple[str, ...]

    @classmethod
    def learn(cls, findings: Sequence[Finding], labels: Sequence[bool]) -> Vocabulary:
        """Build the dictionary from context text and select discriminative context and path words."""
        word_counts = Counter(
            word
            for finding in findings
            for word in _split_identifiers(f"{finding.before} {finding.after}")
        )
        words_by_frequency = sorted(
            word_counts, key=lambda word: (-word_counts[word], word)
        )
        dictionary = [word for word in words_by_frequency if len(word) >= 3][
            :_DICTIONARY_WORDS
        ]
        neighbour_word_sets = [set(finding.neighbours()) for finding in findings]
        path_word_sets = [set(_split_identifiers(finding.path)) for finding in findings]
        return cls(
            tuple(dictionary),
            _select_discriminative_words(neighbour_word_sets, labels, _NEIGHBOUR_WORDS),
            tuple(_select_discriminative_words(path_word_sets, labels, _PATH_WORDS)),
        )

    def describer(self) -> Callable[[Finding], list[float]]:
        """Return a function that extracts the feature vector of a finding."""
        automaton = ahocorasick.Automaton()
        for word in self.dictionary:
            automaton.add_word(word, len(word))
        automaton.make_automaton()

        def compute_dictionary_coverage(value: str) -> float:
            is_covered = np.zeros(len(value), bool)
            for end, length in automaton.iter(value) if self.dictionary else ():
                is_covered[end + 1 - length : end + 1] = True
            return np.count_nonzero(is_covered) / len(value)

        def extract_features(finding: Finding) -> list[float]:
            neighbour_weights = finding.neighbours()
            path_tokens = set(_split_identifiers(finding.path))
            return [
                *_shape_features(finding.value),
                compute_dictionary_coverage(finding.value.lower()),
                _ASSIGNMENT_RE.search(finding.before) is not None,
                sum(
                    self.neighbour_words.get(word, 0) * weight
                    for word, weight in neighbour_weights.items()
                ),
                *(neighbour_weights.get(word, 0) for word in self.neighbour_words),
                *(word in path_tokens for word in self.path_words),
            ]

        return extract_features


def _shape_features(value: str) -> list[float]:
    """Return the length, entropy, issuer prefix flag and character class transition rates."""
    length = len(value)
    class_ids = [_CLASS_BY_CHAR.get(char, 0) for char in value]
    transitions = [0.0] * 16
    for (prev_class, next_class), count in Counter(
        zip(class_ids, class_ids[1:])
    ).items():
        transitions[4 * prev_class + next_class] = count / length
    entropy = sum(
        count / length * math.log2(length / count) for count in Counter(value).values()
    )
    class_change_rate = sum(transitions) - sum(transitions[::5])
    return [
        length,
        entropy,
        value.startswith(ISSUER_PREFIXES),
        class_change_rate,
        *transitions,
    ]
