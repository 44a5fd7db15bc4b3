"""Synthetic labelled findings to bootstrap the secret classifier when no reviewed findings are available.

All values are randomly generated in publicly documented formats. None is, or ever was, a real credential.
"""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardiosift.llm.secret_features import ISSUER_PREFIXES, find_candidates
from cardiosift.sources.tables import create_small_df

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE36 = string.ascii_lowercase + string.digits
_BASE64 = _ALPHANUMERIC + "+/"

# Typical variable names for credentials and for benign random values.
_SECRET_NAMES = (
    "password",
    "passwd",
    "db_password",
    "token",
    "access_token",
    "secret",
    "client_secret",
    "api_key",
)
_BENIGN_NAMES = (
    "commit",
    "sha256",
    "md5",
    "checksum",
    "etag",
    "request_id",
    "uuid",
    "integrity",
    "public_key",
)
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
)
_PLACEHOLDERS = (
    "<your-{}>",
    "${{{}}}",
    "YOUR_{}_HERE",
    "example_{}",
    "read_{}()",
    "self.{}",
    "xxxxxxxxxxxx",
    "********",
)
_CODE_WORDS = (
    "request",
    "handler",
    "service",
    "factory",
    "message",
    "context",
    "manager",
    "default",
    "content",
)
_SECRET_PATHS = (".env", "config/settings.py", "deploy/values.yaml")
_BENIGN_PATHS = (
    "README.md",
    "docs/setup.md",
    "tests/test_client.py",
    "package-lock.json",
    "go.sum",
)
_OTHER_PATHS = (None, "web", "forum", "src/client.py")


def generate_synthetic_findings(
    spark: SparkSession, words: Sequence[str], count: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate about `count` findings for `fit_secret_model`, with context sampled from the corpus `words`."""
    generator = _ExampleGenerator(random.Random(seed), [*words, *_CODE_WORDS])
    findings = []
    for i in range(count):
        is_secret = i % 5 < 2
        line, value = generator.credential() if is_secret else generator.look_alike()
        text, path = generator.passage(line), generator.path(is_secret)
        start = text.rindex(value)
        findings += [
            {
                "text": text,
                "start": candidate.start,
                "end": candidate.end,
                "path": path,
                "is_secret": is_secret,
            }
            for candidate in find_candidates(text)
            if candidate.start < start + len(value) and candidate.end > start
        ]
    return create_small_df(
        spark,
        findings,
        "text string, start int, end int, path string, is_secret boolean",
    )


class _ExampleGenerator:
    """Generates synthetic examples as `(line, value)` pairs, where the line contains the value."""

    def __init__(self, rng: random.Random, words: Sequence[str]):
        self._chance, self._pick = rng, rng.choice
        self._words = words
        self._plain_words = [word for word in words if word.isascii()]

    def credential(self) -> tuple[str, str]:
        kind = self._pick(
            [
                "issued",
                "issued",
                "assigned",
                "assigned",
                "assigned",
                "header",
                "url",
                "private key",
            ]
        )
        if kind == "issued":
            prefix = self._pick(ISSUER_PREFIXES)
            alphabet = string.ascii_uppercase + self._pick(
                ["", "234567", string.digits]
            )
            value = prefix + (
                self._draw(alphabet, 16, 16)
                if prefix.isupper()
                else self._draw(_ALPHANUMERIC, 20, 60)
            )
            return (
                self._pick([value, value, self._assigned(_SECRET_NAMES, value)]),
                value,
            )
        if kind == "private key":
            return self._private_key()
        if kind == "header":
            value = self._random_value(20)
            return f"Authorization: Bearer {value}", value
        password = (
            self._pick(self._plain_words).title()
            + self._draw(string.digits, 2, 4)
            + self._pick(["", "!", "#"])
        )
        value = self._pick(
            [
                password,
                self._random_value(8),
                self._random_value(8),
                self._random_value(16),
            ]
        )
        if kind == "url":
            return (
                f"postgres://{self._pick(self._plain_words)}:{value}@db.invalid/main",
                value,
            )
        return self._assigned(_SECRET_NAMES, value), value

    def look_alike(self) -> tuple[str, str]:
        kind = self._pick(
            [
                "name",
                "name",
                "name",
                "number",
                "digest",
                "digest",
                "stand-in",
                "word",
                "link",
            ]
        )
        if kind == "name":
            sep = self._pick(["", "", "", "_", "-", "/"])
            case_fn = self._pick([str.lower, str.upper, str.title])
            value = sep.join(
                map(
                    case_fn,
                    self._chance.choices(
                        self._plain_words, k=self._chance.randint(2, 5)
                    ),
                )
            )
            value = self._pick(
                [
                    value,
                    value.capitalize(),
                    value + self._draw(string.ascii_lowercase, 2, 6),
                ]
            )
            return self._pick([value, value, value, f"{value}@mail.invalid"]), value
        if kind == "number":
            digit_groups = (self._draw(string.digits, 4, 5) for _ in range(4))
            uuid = "-".join(self._draw(_HEX, size, size) for size in (8, 4, 4, 4, 12))
            value = self._pick([self._pick(["", "", "-"]).join(digit_groups), uuid])
            return (
                self._pick([value, value, self._assigned(_BENIGN_NAMES, value)]),
                value,
            )
        if kind == "digest":
            value = self._random_value(16)
            inline_mention = f"{self._pick(_BENIGN_NAMES)} {value}"
            return (
                self._pick(
                    [value, inline_mention, self._assigned(_BENIGN_NAMES, value)]
                ),
                value,
            )
        if kind == "link":
            value = f"{self._pick(self._plain_words)}/{self._draw(self._pick([_HEX, string.digits]), 6, 32)}"
            return f"https://www.site.invalid/{value}", value
        placeholder = self._pick(_PLACEHOLDERS).format(self._pick(_SECRET_NAMES))
        value = self._pick(self._plain_words) if kind == "word" else placeholder
        return (
            self._pick(
                [
                    *3 * [self._assigned(_SECRET_NAMES, value)],
                    f"https://user:{value}@host.invalid",
                ]
            ),
            value,
        )

    def passage(self, line: str) -> str:
        before, after = (
            " ".join(self._chance.choices(self._words, k=self._chance.randint(0, 8)))
            for _ in range(2)
        )
        # Config entries are often adjacent, so a nearby keyword may belong to a different value.
        distractor = self._pick(
            [*6 * [""], self._pick(_SECRET_NAMES), self._pick(_BENIGN_NAMES)]
        )
        return self._pick([" ", " ", "\n"]).join([before, line, distractor, after])

    def path(self, is_secret: bool) -> str | None:
        likely_paths = _SECRET_PATHS if is_secret else _BENIGN_PATHS
        return self._pick(
            self._pick(
                [
                    likely_paths,
                    _OTHER_PATHS,
                    _OTHER_PATHS,
                    _SECRET_PATHS + _BENIGN_PATHS,
                ]
            )
        )

    def _private_key(self) -> tuple[str, str]:
        sep = self._pick(["\n", "\n", "\n    ", "\\n", " "])
        value = sep.join(
            self._draw(_BASE64, 64, 64) for _ in range(self._chance.randint(1, 6))
        )
        cipher_headers = [
            "Proc-Type: 4,ENCRYPTED",
            f"DEK-Info: AES-128-CBC,{self._draw(_HEX.upper(), 32, 32)}",
            "",
        ]
        headers = [] if sep == " " else self._pick([[], [], cipher_headers])
        return (
            sep.join(
                [
                    "-----BEGIN PRIVATE KEY-----",
                    *headers,
                    value,
                    "-----END PRIVATE KEY-----",
                ]
            ),
            value,
        )

    def _assigned(self, names: Sequence[str], value: str) -> str:
        name = self._pick(names)
        return self._pick(_ASSIGNMENT_TEMPLATES).format(
            self._pick([name, name, name.upper()]), value
        )

    def _random_value(self, min_length: int) -> str:
        alphabet = self._pick(
            [
                _HEX,
                _HEX,
                _HEX.upper(),
                string.ascii_letters,
                _ALPHANUMERIC,
                _BASE64,
                _BASE36,
            ]
        )
        return self._draw(alphabet, min_length, self._pick([24, 44, 64]))

    def _draw(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._chance.choices(
                alphabet, k=self._chance.randint(min_length, max_length)
            )
        )
