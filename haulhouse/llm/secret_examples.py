"""Synthetic training data to bootstrap the secret classifier until hand-labelled findings are available.

Every value is randomly generated to resemble a credential or a common false positive.
None of them is a real credential.
"""

import string
import uuid
from collections.abc import Iterator, Sequence
from random import Random

from haulhouse.llm.secret_candidates import (
    CREDENTIAL_WORDS,
    NON_SECRET_WORDS,
    PLACEHOLDER_WORDS,
    find_candidates,
)

_HEX_DIGITS = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits

# (prefix, alphabet, length) of common providers' access tokens.
_PROVIDER_TOKEN_FORMATS = (
    ("AIza", _BASE62 + "_-", 35),
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("hf_", string.ascii_letters, 34),
    ("sk-", _BASE62, 48),
    ("sk_live_", _BASE62, 24),
    ("xoxb-", _BASE62 + "-", 44),
)
_CREDENTIAL_NAMES = "access_token api_key client_secret db_password passwd password secret secret_key token".split()
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
)
_VARIABLE_TEMPLATES = (
    "${{{}}}",
    "${}",
    "%{}%",
    "<{}>",
    "{{{{{}}}}}",
    "config.get({})",
    "process.env.{}",
    "read_{}()",
)

_PRODUCTION_PATHS = (
    "",
    "",
    "",
    "",
    ".env",
    "app/main.py",
    "config/production.yml",
    "deploy/settings.ini",
)
_TEST_PATHS = (
    "docs/setup.md",
    "examples/quickstart.py",
    "spec/mock.js",
    "tests/fixtures/login.json",
)
_GENERATED_PATHS = (
    "",
    "",
    "",
    "app/main.py",
    "dist/manifest.json",
    "go.sum",
    "package-lock.json",
)


def generate_synthetic_findings(
    dictionary: Sequence[str], count: int = 6000, seed: int = 0
) -> Iterator[dict]:
    """Yield roughly ``count`` findings labelled with ``is_secret``, using random dictionary words as context."""
    generator = _SnippetGenerator([*dictionary] or NON_SECRET_WORDS, seed)
    for _ in range(count):
        is_secret = generator.random() < 0.45
        snippet, path = generator.leak() if is_secret else generator.look_alike()
        text = f"{generator.prose()} {snippet}{generator.choice(['', '', '', '.', ',', ')', '!!'])} {generator.prose()}"
        for candidate in find_candidates(
            text.upper() if generator.random() < 0.05 else text
        ):
            yield {**candidate._asdict(), "path": path, "is_secret": is_secret}


class _SnippetGenerator(Random):
    """Generates random text snippets, each paired with a file path."""

    def __init__(self, words: list[str], seed: int):
        super().__init__(seed)
        self._words = words

    def prose(self) -> str:
        return " ".join(self.choices(self._words, k=self.randrange(8)))

    def leak(self) -> tuple[str, str]:
        snippet_factories = (
            self._issued,
            lambda: self._assigned(_CREDENTIAL_NAMES, self._issued()),
            lambda: self._assigned(_CREDENTIAL_NAMES, self._opaque()),
            lambda: self._assigned(_CREDENTIAL_NAMES, self._opaque()),
            lambda: self._assigned(_CREDENTIAL_NAMES, self._password()),
            lambda: self._url(self._password()),
            lambda: f"{self.choice(CREDENTIAL_WORDS)}{self.choice([' ', ' is ', ': '])}{self._opaque()}",
            lambda: f"Authorization: Bearer eyJ{self._opaque(_BASE62)}.eyJ{self._opaque(_BASE62)}.{self._opaque(_HEX_DIGITS)}",
            lambda: self._key_file(
                "\n".join(
                    self._draw(_BASE62 + "+/", 64) for _ in range(self.randint(1, 12))
                )
            ),
        )
        return self.choice(snippet_factories)(), self.choice(
            _TEST_PATHS if self.random() < 0.1 else _PRODUCTION_PATHS
        )

    def look_alike(self) -> tuple[str, str]:
        if self.random() < 0.6:
            value = self.choice(
                (self._opaque, self._opaque, self._number, self._uuid, self._identifier)
            )()
            snippets = (
                value,
                value,
                self._assigned(NON_SECRET_WORDS, value),
                f"{self.choice(NON_SECRET_WORDS)} {value}",
            )
            return self.choice(snippets), self.choice(_GENERATED_PATHS)
        prefix, _, length = self.choice(_PROVIDER_TOKEN_FORMATS)
        snippet_factories = (
            lambda: self._assigned(_CREDENTIAL_NAMES, self._stand_in()),
            lambda: self._assigned(_CREDENTIAL_NAMES, self._variable()),
            lambda: self._assigned(
                _CREDENTIAL_NAMES,
                self.choice(self.choice((self._words, _CREDENTIAL_NAMES))),
            ),
            lambda: self._url(self.choice((self._stand_in, self._variable))()),
            lambda: prefix + self._filler(length).upper(),
            lambda: prefix
            + self._draw(string.ascii_uppercase, length - len("EXAMPLE"))
            + "EXAMPLE",
            lambda: f"{self.choice(CREDENTIAL_WORDS)} {self.choice((self._identifier, self._number))()}",
            lambda: self._key_file(self.choice(["", "...", self._stand_in()])),
        )
        return self.choice(snippet_factories)(), self.choice(
            _TEST_PATHS + _PRODUCTION_PATHS
        )

    def _draw(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def _issued(self) -> str:
        prefix, alphabet, length = self.choice(_PROVIDER_TOKEN_FORMATS)
        return prefix + self._draw(alphabet, length)

    def _opaque(self, alphabet: str | None = None) -> str:
        length = self.choice((16, 20, 24, 32, 40, 64, self.randint(16, 90)))
        return self._draw(
            alphabet
            or self.choice((_HEX_DIGITS, _HEX_DIGITS, _BASE62, _BASE62 + "+/")),
            length,
        )

    def _password(self) -> str:
        if self.random() < 0.3:
            word = self.choice((str.lower, str.title))(self.choice(self._words))
            return (
                word
                + self._draw(string.digits, self.randint(1, 4))
                + self._draw("!#$*", self.randrange(2))
            )
        return self._draw(
            self.choice((_HEX_DIGITS, _BASE62, _BASE62 + "!#&*+?")), self.randint(8, 24)
        )

    def _number(self) -> str:
        return self.choice(("", "", "-")).join(
            self._draw(string.digits, 4) for _ in range(self.randint(4, 6))
        )

    def _uuid(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128), version=4))

    def _identifier(self) -> str:
        parts = [
            *self.choices(self._words, k=self.randint(2, 5)),
            str(self.randrange(3000)),
        ]
        self.shuffle(parts)
        return self.choice(
            (
                "-".join(parts),
                "_".join(parts),
                "/".join(parts),
                "".join(map(str.title, parts)),
            )
        )

    def _filler(self, length: int) -> str:
        return (
            self.choice(("x", "0", "1234567890", _HEX_DIGITS, string.ascii_lowercase))
            * length
        )[:length]

    def _stand_in(self) -> str:
        words = [
            self.choice(PLACEHOLDER_WORDS),
            self.choice(_CREDENTIAL_NAMES),
            "here",
        ][: self.randint(1, 3)]
        name = "_".join(words)
        length = self.randint(8, 40)
        return self.choice(
            (name, "-".join(words), name.upper(), self._filler(length), "*" * length)
        )

    def _variable(self) -> str:
        return self.choice(_VARIABLE_TEMPLATES).format(
            self.choice((str.lower, str.upper))(self.choice(_CREDENTIAL_NAMES))
        )

    def _assigned(self, names: list[str], value: str) -> str:
        return self.choice(_ASSIGNMENT_TEMPLATES).format(
            self.choice((str.lower, str.upper))(self.choice(names)), value
        )

    def _url(self, password: str) -> str:
        return f"{self.choice(('https', 'postgres', 'redis'))}://{self.choice(self._words)}:{password}@host/main"

    def _key_file(self, body: str) -> str:
        key_type = self.choice(("", "EC ", "OPENSSH ", "RSA "))
        return f"-----BEGIN {key_type}PRIVATE KEY-----\n{body}\n-----END {key_type}PRIVATE KEY-----"
