"""Candidate secret detection, and the features a classifier uses to separate real credentials from false positives."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

# Private key lines may be indented (YAML), or separated by escaped newlines (JSON) or spaces (web pages).
# Encrypted and OpenPGP keys begin with a few header lines.
_LINE_BREAK = r"(?:(?:[\r\n]|\\[rn])[ \t]*)+"
_KEY_HEADER = (
    rf"(?:(?:{_LINE_BREAK}[A-Za-z-]+: [^\r\n\\]*){{1,4}}{_LINE_BREAK}|(?:\s|\\[rn])+)"
)
_KEY_LINES = (
    rf"[A-Za-z0-9+/=]{{16,}}(?:{_LINE_BREAK}[A-Za-z0-9+/=]+| [A-Za-z0-9+/=]{{16,}})*"
)

# Deliberately broad. Each group captures the value and is named after the kind of finding. Valid in RE2 and Python.
CANDIDATE_PATTERN = "|".join(
    [
        rf"PRIVATE KEY(?: BLOCK)?-----{_KEY_HEADER}(?P<private_key>{_KEY_LINES})",
        r"://[^\s:/@]*:(?P<url_password>[^\s:/@]+)@",
        r"""(?i:password|passwd|passphrase|pwd|secret|token|key)["']? *[:=] *["']?(?P<assigned>[^\s"',;]{6,})""",
        r"(?P<opaque>[A-Za-z0-9][A-Za-z0-9_+/-]{15,}(?:\.[A-Za-z0-9_-]{16,})*)",
    ]
)

# Credential prefixes used by well-known services.
ISSUER_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "npm_",
    "hf_",
    "eyJ",
)

# Context keywords that suggest a credential or a benign value.
_SECRET_WORDS = "pass|pwd|secret|token|key|auth|bearer|credential"
_BENIGN_WORDS = r"sha\d|md5|hash|commit|checksum|digest|etag|integrity|revision|public|(?<![a-z])(uu)?id(?![a-z])"
# Common markers of placeholder values.
_PLACEHOLDER_PATTERN = (
    r"example|your|change_?me|dummy|redacted|xxxx|\*\*\*\*|^[$<{%\[]|[()\[]$"
)
# Path patterns for config files, examples, and generated lock or checksum files.
_PATH_PATTERNS = (
    r"env|conf|setting|secret|credential|deploy|\.pem",
    r"test|example|sample|doc|readme",
    r"lock|\.sum",
)

CONTEXT_CHARS = 48
MIN_WORD_LETTERS = 4

_CHARACTER_CLASSES = str.maketrans(
    string.ascii_lowercase
    + string.ascii_uppercase
    + string.digits
    + string.punctuation,
    "a" * 26 + "A" * 26 + "0" * 10 + "." * len(string.punctuation),
)


class Candidate(NamedTuple):
    """A potential secret located at `text[start:end]`."""

    start: int
    end: int
    kind: str


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield non-overlapping candidate secrets in order of appearance."""
    pattern = re.compile(CANDIDATE_PATTERN, re.ASCII)
    position = 0
    while match := pattern.search(text, position):
        start, end = match.span(match.lastgroup)
        # A long identifier such as `database_password` is not a value, but its suffix may start an assignment match.
        suffix = match.lastgroup == "opaque" and re.search(
            "(?i)(pass[a-z]+|pwd|secret|token|key)$", match[0][-12:]
        )
        assignment = suffix and pattern.match(text, end - len(suffix[0]))
        if assignment and assignment.lastgroup == "assigned":
            match, (start, end) = assignment, assignment.span("assigned")
        yield Candidate(start, end, match.lastgroup)
        position = match.end()


class Lexicon:
    """Frequent corpus words, used to measure how closely a string resembles the language of the corpus."""

    def __init__(self, words: Sequence[str]):
        self.words = tuple(words)
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in self.words:
            self._matcher.add_word(word)
        self._matcher.make_automaton()
        self._letter_pairs = {
            bigram for word in self.words for bigram in pairwise(word)
        }

    def coverage(self, value: str) -> float:
        """Return the fraction of characters covered by a lexicon word."""
        matches = self._matcher.iter(value) if self.words else ()
        return len(
            {i for last, length in matches for i in range(last - length + 1, last + 1)}
        ) / len(value)

    def familiarity(self, value: str) -> float:
        """Return the number of character bigrams that also occur in a lexicon word, divided by the value's length."""
        return sum(bigram in self._letter_pairs for bigram in pairwise(value)) / len(
            value
        )


def describe(
    text: str, start: int, end: int, path: str | None, lexicon: Lexicon
) -> list[float]:
    """Extract length, entropy, character class, transition, lexicon, path and context features of a non-empty value."""
    value = text[start:end]
    lower = value.lower()
    char_classes = value.translate(_CHARACTER_CLASSES)
    length = len(value)
    transitions = Counter(pairwise(char_classes))
    before = text[max(0, start - CONTEXT_CHARS) : start].lower()
    after = text[end : end + CONTEXT_CHARS].lower()
    context = f"{before} {after}"
    is_in_url = before.endswith(":") and after.startswith("@")
    name = "password" if is_in_url else "".join(re.findall(r"[\w-]*\w", before)[-1:])
    return [
        length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(char_classes.count(char_class) / length for char_class in "aA0."),
        sum(count for (first, second), count in transitions.items() if first != second)
        / length,
        transitions["a", "A"] / length,
        (transitions["0", "a"] + transitions["0", "A"]) / length,
        lexicon.familiarity(lower),
        lexicon.coverage(lower),
        value.startswith(ISSUER_PREFIXES),
        bool(re.search(_PLACEHOLDER_PATTERN, lower)),
        *(bool(re.search(pattern, (path or "").lower())) for pattern in _PATH_PATTERNS),
        bool(re.search(r"""[:=] *["']?$""", before)),
        is_in_url,
        *(
            bool(re.search(pattern, scope))
            for pattern in (_SECRET_WORDS, _BENIGN_WORDS)
            for scope in (name, context)
        ),
    ]
