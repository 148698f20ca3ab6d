"""Weak supervision for text quality: heuristic labelling functions and a label model.

No heuristic detects every junk type, and each has false positives on clean text. The label model
(Dawid and Skene 1979) uses only their agreement to estimate each one's accuracy on clean text and
on each junk type, then combines their votes into the probability that a text is clean. With a
single junk class, the most common junk type would dominate the others.
"""

import string
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from operator import eq
from typing import NamedTuple

import numpy as np

JUNK, ABSTAIN, CLEAN = -1, 0, 1
JUNK_TYPES = ("noise", "repetition")

# Character class per byte. Non-ASCII bytes count as lowercase letters, so any script can be clean.
_CHAR_CLASSES = {
    "A": string.ascii_uppercase,
    "9": string.digits,
    ".": ".?!",
    ",": ",;:'\"()-",
    "\n": "\n",
    " ": string.whitespace,
    "a": string.ascii_lowercase + "".join(map(chr, range(128, 256))),
}
BYTE_CLASSES = bytes(
    ord(
        next(
            (name for name, members in _CHAR_CLASSES.items() if chr(byte) in members),
            "#",
        )
    )
    for byte in range(256)
)


class LabellingFunction(NamedTuple):
    """Thresholds on a ratio that is high for junk. Abstains between them and on short texts."""

    measure: str
    aimed_at: str
    clean_below: float
    junk_above: float
    min_words: int


LABELLERS = (
    LabellingFunction("non_letters", "noise", 0.10, 0.22, 12),
    LabellingFunction("symbols_per_word", "noise", 0.05, 0.25, 5),
    LabellingFunction("marks_per_word", "noise", 0.50, 0.90, 12),
    LabellingFunction("capitals", "noise", 0.15, 0.50, 5),
    LabellingFunction("words_without_letters", "noise", 0.10, 0.30, 12),
    LabellingFunction("unusual_words", "noise", 0.40, 0.80, 20),
    LabellingFunction("commonest_word", "repetition", 0.15, 0.30, 20),
    LabellingFunction("doubled_words", "repetition", 0.05, 0.25, 20),
    LabellingFunction("repeated_pairs", "repetition", 0.30, 0.60, 20),
    LabellingFunction("repeated_lines", "repetition", 0.15, 0.50, 20),
)


def _compute_text_metrics(text: bytes, words: list[bytes]) -> dict[str, float]:
    classes = text.translate(BYTE_CLASSES)
    shape_counts = Counter(classes.split())
    num_uppercase, num_symbols = classes.count(b"A"), classes.count(b"#")
    num_letters = num_uppercase + classes.count(b"a")
    num_non_whitespace = sum(map(len, words))
    num_punctuation = num_symbols + classes.count(b".") + classes.count(b",")
    num_non_alpha_words = sum(
        count for shape, count in shape_counts.items() if not shape.strip(b"9.,#")
    )
    num_unusual_words = sum(
        count for shape, count in shape_counts.items() if shape[1:].strip(b"a.,")
    )
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "non_letters": 1 - num_letters / num_non_whitespace,
        "symbols_per_word": (num_symbols + classes.count(b"..")) / len(words),
        "marks_per_word": num_punctuation / len(words),
        "capitals": num_uppercase / max(num_letters, 1),
        "words_without_letters": num_non_alpha_words / len(words),
        "unusual_words": num_unusual_words / len(words),
        "commonest_word": max(Counter(words).values()) / len(words),
        "doubled_words": sum(map(eq, words, words[1:])) / len(words),
        "repeated_pairs": 1 - (len(set(pairwise(words))) + 1) / len(words),
        "repeated_lines": 1 - sum(map(len, set(lines))) / sum(map(len, lines)),
    }


def votes_on(text: bytes) -> list[int]:
    """Apply each of the :data:`LABELLERS` to the full text and return their votes."""
    words = text.split()
    metrics = _compute_text_metrics(text, words) if words else {}

    def vote(labeller: LabellingFunction) -> int:
        if len(words) < labeller.min_words:
            return ABSTAIN
        if metrics[labeller.measure] > labeller.junk_above:
            return JUNK
        return CLEAN if metrics[labeller.measure] < labeller.clean_below else ABSTAIN

    return list(map(vote, LABELLERS))


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) for clean text and each junk type, and per-labeller ``accuracy``.

    Row 0 is the clean class. Accuracy is the fraction of a labeller's votes on a class that are
    correct, excluding abstentions.
    """

    shares: np.ndarray
    accuracy: np.ndarray

    def class_probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for one row of votes or a batch of rows."""
        clean_vote_probs = np.vstack([self.accuracy[:1], 1 - self.accuracy[1:]]).T
        log_likelihood = (votes == CLEAN) @ np.log(clean_vote_probs) + (
            votes == JUNK
        ) @ np.log1p(-clean_vote_probs)
        joint = self.shares * np.exp(log_likelihood)
        return joint / joint.sum(axis=-1, keepdims=True)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the clean class."""
        return self.class_probabilities(votes).take(0, axis=-1)


# Priors used as the initial estimates, and their weight as a pseudo-count of texts.
_JUNK_SHARE = 0.15
_ON_CLEAN = 0.99
_ON_OWN_KIND = 0.6
_ON_OTHER_KIND = 0.1
_GUESS_WEIGHT = 10
# Accuracy floors keep a vote from supporting the opposite label, even in a single-class corpus.
_LEAST_ON_CLEAN, _LEAST_ON_JUNK = 0.9, 0.1
_MAX_ROUNDS, _TOLERANCE = 1_000, 1e-9
_TARGET_MASK = np.equal.outer(JUNK_TYPES, [labeller.aimed_at for labeller in LABELLERS])


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, target_mask: np.ndarray = _TARGET_MASK
) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote patterns and their counts.

    ``target_mask`` has one row per junk type, flagging the labellers that target it.
    """
    num_junk_types, num_labellers = target_mask.shape
    prior = LabelModel(
        np.array([1 - _JUNK_SHARE, *[_JUNK_SHARE / num_junk_types] * num_junk_types]),
        np.vstack(
            [
                np.full(num_labellers, _ON_CLEAN),
                np.where(target_mask, _ON_OWN_KIND, _ON_OTHER_KIND),
            ]
        ),
    )
    min_accuracy = np.array([[_LEAST_ON_CLEAN], *[[_LEAST_ON_JUNK]] * num_junk_types])
    probabilities = prior.class_probabilities(patterns)
    for _ in range(_MAX_ROUNDS):
        soft_counts = probabilities.T * counts
        correct_votes = np.vstack(
            [
                soft_counts[:1] @ (patterns == CLEAN),
                soft_counts[1:] @ (patterns == JUNK),
            ]
        )
        total_votes = soft_counts @ (patterns != ABSTAIN)
        model = LabelModel(
            (soft_counts.sum(axis=1) + _GUESS_WEIGHT * prior.shares)
            / (counts.sum() + _GUESS_WEIGHT),
            np.maximum(
                (correct_votes + _GUESS_WEIGHT * prior.accuracy)
                / (total_votes + _GUESS_WEIGHT),
                min_accuracy,
            ),
        )
        previous = probabilities
        probabilities = model.class_probabilities(patterns)
        if np.allclose(probabilities, previous, rtol=0, atol=_TOLERANCE):
            break
    return model
