"""Candidate segment generation and feature extraction for PII detection.

Every contiguous token span is a candidate, regardless of position or whitespace, up to
``MAX_TOKENS`` or the length of the longest annotated span, whichever is greater.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Sequence
from itertools import accumulate, pairwise

from barmill.llm.pii_patterns import extract_digits, passes_luhn
from barmill.llm.semi_crf import Lattice

MAX_TOKENS = 9

# Number of preceding tokens used for a segment's context features.
CONTEXT_TOKENS = 4

# Digit counts in features are capped at this value.
MAX_DIGITS = 24

# Placeholder for out-of-vocabulary words, which include most names.
UNKNOWN = "\0"

# Access key prefixes of some widely used services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk_live_", "xoxb-")

_PIECE_PATTERN = re.compile(r"\s*+(?:\+?\w++(?:[-.@+%/']\w++)*+|\S)")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+")


def split_pieces(text: str) -> list[str]:
    """Split text into pieces (tokens with leading whitespace), padded with "" at both ends."""
    return [*[""] * CONTEXT_TOKENS, *_PIECE_PATTERN.findall(text.rstrip()), ""]


def get_token_offsets(pieces: list[str]) -> tuple[list[int], list[int]]:
    """Return the start and end character offsets of a text's tokens."""
    ends = list(accumulate(map(len, pieces)))
    return [end - len(piece.lstrip()) for piece, end in zip(pieces, ends)], ends


def token_of(piece: str) -> tuple[str, str, str, str]:
    """Parse a piece into its normalized whitespace, shape, lowercase word (if any) and digits."""
    token = piece.lstrip()
    gap = "\n" if "\n" in piece else " " if len(token) < len(piece) else ""
    if token.isalpha() and token.islower():
        return gap, "a", token, ""
    word = token.lower() if token[:1].isalpha() else ""
    return gap, token and _word_shape(token), word, extract_digits(token)


def enumerate_segments(pieces: list[str], max_tokens: int) -> list[tuple[int, int]]:
    """Return the sorted (start, exclusive end) token indices of a text's candidate segments."""
    max_end = len(pieces) - 1
    return [
        (start, end)
        for start in range(CONTEXT_TOKENS, max_end)
        for end in range(start + 1, min(start + max_tokens, max_end) + 1)
    ]


def build_vocabulary(tokenized_texts: Iterable[list[str]]) -> set[str]:
    """Return the words found in more than one text. The rest train the ``UNKNOWN`` features."""
    doc_freqs = Counter(
        word for pieces in tokenized_texts for word in {token_of(p)[2] for p in pieces}
    )
    return {"", *(word for word, count in doc_freqs.items() if count > 1)}


def build_lattice(
    pieces: list[str], candidates: Sequence[tuple[int, int]], vocabulary: Container[str]
) -> Lattice:
    """Yield the feature lattice for sorted candidates, indexed from the first candidate's start."""
    offset = candidates[0][0]
    starts_by_end = defaultdict(list)
    for start, end in candidates:
        starts_by_end[end - offset].append(start - offset)
    tokens = list(
        map(token_of, pieces[offset - CONTEXT_TOKENS : offset + max(starts_by_end) + 1])
    )
    gaps, shapes, raw_words, _ = zip(*tokens)
    words = [word if word in vocabulary else UNKNOWN for word in raw_words]
    boundaries = list(zip(("", *shapes), gaps, shapes))
    token_features = list(map(own_features, words, shapes))
    inner_features = [
        joint_features(*b) + names for b, names in zip(boundaries, token_features)
    ]

    def extract_features(start: int, end: int) -> list[str]:
        *_, earlier, cue = "", "", *filter(None, words[start - CONTEXT_TOKENS : start])
        return [
            *extract_segment_features(tokens[start - 1 : end + 1]),
            *phrase_features(earlier, cue),
            *cue_features(cue, shapes[start - 1], shapes[start]),
            *opening_features(*boundaries[start]),
            *token_features[start],
            *(name for names in inner_features[start + 1 : end] for name in names),
            *last_features(words[end - 1], shapes[end - 1]),
            *closing_features(*boundaries[end]),
        ]

    for end in range(1, max(starts_by_end) + 1):
        yield [
            (start, extract_features(start + CONTEXT_TOKENS, end + CONTEXT_TOKENS))
            for start in starts_by_end[end]
        ]


def extract_segment_features(tokens: Iterable[tuple[str, str, str, str]]) -> list[str]:
    """Return segment-level features. ``tokens`` includes one context token on each side."""
    gaps, shapes, words, token_digits = zip(*tokens)
    n_tokens = len(words) - 2
    digits = "".join(token_digits[1:-1])
    luhn_valid = 12 < len(digits) < 20 and passes_luhn(digits)
    has_repeat = any(word and word == next_word for word, next_word in pairwise(words))
    shape = "".join(map(str.__add__, gaps[1:-1], shapes[1:-1])).strip()
    size_features = extract_size_features(
        n_tokens, min(len(digits), MAX_DIGITS), luhn_valid, has_repeat
    )
    return [f"outline {n_tokens} {shape}", *size_features]


def extract_size_features(
    n_tokens: int, n_digits: int, luhn_valid: bool, has_repeat: bool
) -> list[str]:
    """Return features for length, Luhn validity, and a repeated word in or next to a segment."""
    flags = [f"checked {n_digits}"] * luhn_valid + ["repeats"] * has_repeat
    return [
        f"size {n_tokens} {n_digits}",
        f"digits {n_digits}",
        f"tokens {n_tokens}",
        *flags,
    ]


def phrase_features(earlier: str, cue: str) -> list[str]:
    """Return features for the two words preceding a segment."""
    return [f"near {earlier}", f"near {cue}", f"phrase {earlier} {cue}"]


def cue_features(cue: str, left: str, shape: str) -> list[str]:
    """Return features combining the preceding word with the shapes around a segment's start."""
    return [f"after {cue}", f"cue {cue} {left}", f"cued {cue} {shape}"]


def opening_features(left: str, gap: str, shape: str) -> list[str]:
    """Return features for the two tokens at a segment's left boundary."""
    return [f"first {shape}", f"left {left}{gap}", f"left edge {left}{gap}{shape}"]


def own_features(word: str, shape: str) -> list[str]:
    """Return features for a single token in a segment."""
    return [f"word {word}", f"holds {shape}", f"known {word != UNKNOWN} {shape}"]


def joint_features(left: str, gap: str, shape: str) -> list[str]:
    """Return the shape bigram feature for two adjacent tokens in a segment."""
    return [f"joint {left}{gap}{shape}"]


def last_features(word: str, shape: str) -> list[str]:
    """Return features for a segment's last token."""
    return [f"last {shape}", f"last word {word}"]


def closing_features(shape: str, gap: str, right: str) -> list[str]:
    """Return features for the two tokens at a segment's right boundary."""
    return [f"right {gap}{right}", f"right edge {shape}{gap}{right}"]


def get_feature_symbols(features: Iterable[str]) -> list[str]:
    """Return the sorted whitespace, shape and word symbols that make up a model's features."""
    symbols = (
        name.partition(" ")[2]
        for name in features
        if name.startswith(("word ", "holds "))
    )
    return sorted({"", " ", "\n", *symbols})


def count_shape_tokens(feature: str) -> int:
    """Return the token count of a segment shape feature, or zero for any other feature."""
    return int(feature.split(" ")[1]) if feature.startswith("outline ") else 0


def _char_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "9" if character.isdigit() else character


def _word_shape(word: str) -> str:
    """Return a token's shape: digit run lengths for numbers, a coarser pattern otherwise."""
    if word.isalpha() and word[0].isupper() and word[1:].islower():
        return "Aa"
    shape = _REPEATED_CHAR_PATTERN.sub(r"\1", "".join(map(_char_class, word)))
    if "@" in shape:
        return "a@a.a" if "." in shape.rpartition("@")[2] else "a@a"
    if len(word) >= 20 and word.startswith(KEY_PREFIXES):
        return "key"
    if "9" not in shape:
        return (
            shape[:2] if word[0].isalpha() else shape if shape in '()[].,:-+="' else "*"
        )
    if "a" not in shape.lower():
        return re.sub(r"\d+", lambda match: f"<{min(len(match[0]), MAX_DIGITS)}>", word)
    if "." in shape or "/" in shape:
        return "path"
    return f"{shape if len(shape) <= 2 else 'mixed'}<{min(len(word) // 8, 2)}>"
