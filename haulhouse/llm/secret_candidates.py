"""Regex detection of candidate secrets, and feature extraction for the secret classifier."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

CONTEXT_CHARACTERS = 48

# Context keywords that indicate a credential, a non-secret value or a placeholder, respectively.
CREDENTIAL_WORDS = "apikey auth authorization bearer credential credentials key passwd password pwd secret token".split()
NON_SECRET_WORDS = "build checksum commit digest etag hash id integrity md order request revision sha trace uuid".split()
PLACEHOLDER_WORDS = "changeme dummy example insert placeholder redacted replace sample xxxx your".split()

# Path keywords that indicate test files, generated files or production config, respectively.
PATH_WORDS = (
    "docs example examples fixture fixtures mock sample spec test tests".split(),
    "checksums dist lock manifest min sum vendor".split(),
    "config credentials deploy env prod production secrets settings".split(),
)

# Documented access token formats of common providers.
_PROVIDER_TOKEN_PATTERN = "|".join(
    [
        r"(?:AKIA|ASIA)[A-Z0-9]{16}",
        r"AIza[\w-]{35}",
        r"eyJ[\w-]{8,512}\.eyJ[\w-]{8,}\.[\w-]{8,}",
        r"(?:gh[opsur]|github_pat|hf|npm)_\w{30,}",
        r"(?:glpat|sk|xox[abprs])-[\w-]{20,}",
        r"[rs]k_(?:live|test)_\w{16,}",
    ]
)
_PRIVATE_KEY_HEADER_PATTERN = r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY(?: BLOCK)?-----"
_PRIVATE_KEY_BODY_PATTERN = (
    r"(?:\s|\\[nr]|[\w-]{1,16}: [^\n]{0,80}|[A-Za-z0-9+/=]{16,})*+"
)
_PRIVATE_KEY_FOOTER_PATTERN = r"(?:[A-Za-z0-9+/=\s\\]{0,48}-----END [A-Z ]{0,40}-----)?"
_URL_PASSWORD_PATTERN = r"://[^\s/:@]{0,64}:([^\s/@]{3,256})@"
_CREDENTIAL_NAME_PATTERN = (
    r"""(?i:password|passwd|pwd|secret|token|credentials?|(?:access|api|auth|private|secret)[_ -]?key)"""
    r"""["']?[ \t]{0,8}(?::=|=>|[:=])"""
)
_CREDENTIAL_VALUE_PATTERN = r"""[ \t]{0,8}["'`]?([^\s"'`,;]{5,}[^\s"'`,;.])"""
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

# Detector regexes keyed by kind, in precedence order. Group 1 captures the candidate.
_DETECTORS = {
    kind: re.compile(pattern, re.ASCII)
    for kind, pattern in {
        "private_key": f"({_PRIVATE_KEY_HEADER_PATTERN}{_PRIVATE_KEY_BODY_PATTERN}{_PRIVATE_KEY_FOOTER_PATTERN})",
        "issued_token": rf"\b({_PROVIDER_TOKEN_PATTERN})",
        "url_password": _URL_PASSWORD_PATTERN,
        "assigned_value": _CREDENTIAL_NAME_PATTERN + _CREDENTIAL_VALUE_PATTERN,
        "long_token": f"(?<!{_TOKEN_CHAR_PATTERN})(?=[A-Za-z+/_-]*+[0-9])({_TOKEN_CHAR_PATTERN}{{16,}}={{0,2}})",
    }.items()
}

# Matches every text that contains a candidate. Compatible with non-backtracking regex engines such as RE2.
PREFILTER_PATTERN = "|".join(
    [
        _PRIVATE_KEY_HEADER_PATTERN,
        _PROVIDER_TOKEN_PATTERN,
        "://[^/]*@",
        _CREDENTIAL_NAME_PATTERN,
        f"{_TOKEN_CHAR_PATTERN}{{8}}[0-9]|[0-9]{_TOKEN_CHAR_PATTERN}{{8}}",
    ]
)

_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[^\W\dA-Z_]+")
_HEX_PATTERN = re.compile("[0-9a-f]+|[0-9A-F]+")
_VARIABLE_PATTERN = re.compile(r"[$%<{\[]|\w+\.\w+[.(\[]|\w+\(")

SHORTEST_WORD, LONGEST_WORD = 4, 14


class Candidate(NamedTuple):
    """A text span matched by a detector, with its surrounding context."""

    start: int
    end: int
    kind: str
    value: str
    before: str
    after: str


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the matches of all detectors in text order, resolving overlaps by detector precedence."""
    matched_mask, spans = bytearray(len(text)), []
    for kind, detector in _DETECTORS.items():
        for match in detector.finditer(text):
            start, end = match.span(1)
            if matched_mask.find(1, start, end) < 0:
                matched_mask[start:end] = b"\1" * (end - start)
                spans.append((start, end, kind))
    for start, end, kind in sorted(spans):
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + CONTEXT_CHARACTERS]
        yield Candidate(start, end, kind, text[start:end], before, after)


class FeatureExtractor:
    """Converts candidates to feature vectors, using a dictionary of common corpus words."""

    def __init__(self, dictionary: Iterable[str]):
        self._dictionary = frozenset(
            [*dictionary, *CREDENTIAL_WORDS, *NON_SECRET_WORDS, *PLACEHOLDER_WORDS]
        )

    def features(
        self, kind: str, value: str, before: str, after: str, path: str
    ) -> list[float]:
        """Return features for the detector kind, length, character transitions, dictionary coverage, path and context."""
        path_words = _words(path)
        return [
            *(kind == detector_kind for detector_kind in _DETECTORS),
            len(value),
            *_extract_character_features(value),
            self._coverage(value.lower()),
            any(word in value.lower() for word in PLACEHOLDER_WORDS),
            bool(_VARIABLE_PATTERN.match(value)),
            *(any(word in keywords for word in path_words) for keywords in PATH_WORDS),
            *_extract_context_features(before, after),
        ]

    def _coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words, using greedy left-to-right longest match."""
        covered = 0
        for letters in re.findall(rf"[^\W\d_]{{{SHORTEST_WORD},}}", value):
            start = 0
            while start < len(letters):
                ends = range(
                    min(start + LONGEST_WORD, len(letters)),
                    start + SHORTEST_WORD - 1,
                    -1,
                )
                end = next(
                    (end for end in ends if letters[start:end] in self._dictionary),
                    start,
                )
                covered += end - start
                start = max(end, start + 1)
        return covered / max(len(value), 1)


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _extract_character_features(value: str) -> list[float]:
    num_chars = max(len(value), 1)
    num_pairs = max(len(value) - 1, 1)
    char_classes = [
        char.isdigit() + 2 * char.isupper() + 3 * char.islower() for char in value
    ]
    entropy = -sum(
        count / num_chars * math.log2(count / num_chars)
        for count in Counter(value).values()
    )
    delta_counts = Counter(ord(right) - ord(left) for left, right in pairwise(value))
    return [
        *(char_classes.count(char_class) / num_chars for char_class in range(4)),
        bool(_HEX_PATTERN.fullmatch(value)),
        entropy,
        sum(left != right for left, right in pairwise(char_classes)) / num_pairs,
        delta_counts[0] / num_pairs,
        delta_counts[1] / num_pairs,
    ]


def _extract_context_features(before: str, after: str) -> list[float]:
    words_before = _words(before)
    words_after = _words(after)
    return [
        before.rstrip(" \t\"'`").endswith(("=", ":", ">")),
        *(
            any(word in keywords for word in window)
            for keywords in (CREDENTIAL_WORDS, NON_SECRET_WORDS, PLACEHOLDER_WORDS)
            for window in (words_before[-1:], words_before[-4:], words_after[:3])
        ),
    ]
