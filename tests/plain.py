"""Simple, unoptimized reference implementations used to test the library's algorithms."""

import hashlib
import math

import numpy as np


def _parse_mapping(text: str) -> dict[str, str]:
    return dict(pair.split(">") for pair in text.split())


# Stemmer exceptions and the suffixes for Porter steps 2 to 4, defined independently of the library's tables.
FIXED_STEMS = _parse_mapping(
    """sky>sky skies>sky dying>die lying>lie tying>tie news>news inning>inning innings>inning outing>outing
    outings>outing canning>canning cannings>canning howe>howe proceed>proceed exceed>exceed succeed>succeed"""
)
STEP_2_SUFFIXES = _parse_mapping(
    """ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble entli>ent eli>e ousli>ous ization>ize ation>ate
    ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble fulli>ful"""
)
STEP_3_SUFFIXES = _parse_mapping("icate>ic ative> alize>al iciti>ic ical>ic ful> ness>")
STEP_4_SUFFIXES = (
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize".split()
)


def shuffle_line_numbers(line_numbers, seed: int = 42) -> list[int]:
    return sorted(
        line_numbers,
        key=lambda line_no: hashlib.md5(f"{seed}:{line_no}".encode()).hexdigest(),
    )


def _consonant_vowel_pattern(word: str) -> str:
    """Return the word with each consonant replaced by c and each vowel by v."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_short_syllable(word: str) -> bool:
    return _consonant_vowel_pattern(word) == "vc" or (
        _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, replacements: dict[str, str], min_measure: int) -> str:
    suffix = max(
        (suffix for suffix in replacements if word.endswith(suffix)),
        key=len,
        default=None,
    )
    if suffix and _measure(word.removesuffix(suffix)) >= min_measure:
        return word.removesuffix(suffix) + replacements[suffix]
    return word


def _strip_participle_suffix(word: str) -> str:
    if word.endswith("ied"):
        return word[:-1] if len(word) == 4 else word[:-2]
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    base = _replace_suffix(word, {"ed": "", "ing": ""}, 0)
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base[-2:] == base[-1] * 2 and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return (
        base + "e"
        if base.endswith(("at", "bl", "iz"))
        or (_measure(base) == 1 and _ends_with_short_syllable(base))
        else base
    )


def stem(word: str) -> str:
    """Stem a single word by applying each step of the Porter algorithm in turn."""
    if len(word) < 3 or word in FIXED_STEMS:
        return FIXED_STEMS.get(word, word)
    word = _replace_suffix(
        word,
        {"sses": "ss", "ies": "ie" if len(word) == 4 else "i", "ss": "ss", "s": ""},
        0,
    )
    word = _strip_participle_suffix(word)
    if (
        len(word) > 2
        and word.endswith("y")
        and _consonant_vowel_pattern(word)[-2] == "c"
    ):
        word = word[:-1] + "i"
    word = _replace_suffix(word, {"alli": "al"}, 1)
    word = _replace_suffix(
        word, {"ogi": "og"} if word.endswith("logi") else STEP_2_SUFFIXES, 1
    )
    word = _replace_suffix(word, STEP_3_SUFFIXES, 1)
    word = _replace_suffix(
        word,
        dict.fromkeys(
            ["ion"] if word.endswith(("sion", "tion")) else STEP_4_SUFFIXES, ""
        ),
        2,
    )
    if word.endswith("e") and _measure(word[:-1]) >= (
        2 if _ends_with_short_syllable(word[:-1]) else 1
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def convnet_logits(network, weights: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    """Compute logits for sequences of vectors by looping over every filter and window."""
    kernels, bias, output_weights, output_bias = network.tensors(weights)
    pooled = np.zeros((len(sequences), len(network.widths)))
    for i, kernel in enumerate(np.split(kernels, np.cumsum(network.widths)[:-1])):
        for start in range(sequences.shape[1] - len(kernel) + 1):
            responses = (sequences[:, start : start + len(kernel)] * kernel).sum(
                axis=(1, 2)
            ) + bias[i]
            pooled[:, i] = np.maximum(pooled[:, i], responses)
    return pooled @ output_weights[0] + output_bias


def numeric_gradient(func, values: np.ndarray) -> np.ndarray:
    """Approximate the gradient of a scalar function at ``values`` using central differences."""
    gradient = np.zeros_like(values)
    for index in np.ndindex(values.shape):
        delta = np.zeros_like(values)
        delta[index] = 1e-6
        gradient[index] = (func(values + delta) - func(values - delta)) / 2e-6
    return gradient


def cross_entropy(logits, labels) -> float:
    return float(
        np.mean(
            [
                math.log1p(math.exp(-logit if label else logit))
                for logit, label in zip(logits, labels)
            ]
        )
    )


class Adam:
    """Adam optimizer as described in the original paper, with an L2 penalty added to the gradient."""

    def __init__(self, values: np.ndarray, learning_rate: float, l2: float):
        self.values = values.astype(np.float64)
        self.learning_rate = learning_rate
        self.l2 = l2
        self.mean = self.square = self.steps = 0

    def update(self, gradient: np.ndarray) -> None:
        gradient = gradient + self.l2 * self.values
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient**2
        m_hat = self.mean / (1 - 0.9**self.steps)
        v_hat = self.square / (1 - 0.999**self.steps)
        self.values = self.values - self.learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
