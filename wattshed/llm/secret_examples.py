"""Synthetic secrets and hard negatives for training a detector before any findings have been reviewed.

All values are randomly generated. None is or was a real credential.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from functools import cached_property
from random import Random

from wattshed.llm.char_cnn import CONTEXT, Candidate

# API key prefixes used by well-known services.
KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "AIza",
    "npm_",
    "hf_",
    "eyJ",
)

# (prefix, suffix) pairs that surround secret and benign values.
SECRET_CONTEXTS = (
    ("Authorization: Bearer ", "\n"),
    ("pwd=", ";"),
    ("passphrase: ", "\n"),
    ('"access_key": "', '",'),
    ("private_key = '", "'"),
    ("export AUTH_KEY=", "\n"),
    ("://admin:", "@"),
    ("the password is ", " "),
)
BENIGN_CONTEXTS = (
    ("version = '", "'"),
    ('"name": "', '",'),
    ("path: ", "\n"),
    ("id=", "&"),
    ("https://", " "),
    ("import ", "\n"),
    ("(", ")"),
    ("@", " "),
    (" ", "@"),
)

# Variable names for secret and benign values, and the (operator, terminator) pairs used to assign them.
_SECRET_NAMES = (
    "password",
    "password",
    "passwd",
    "pwd",
    "pwd",
    "passphrase",
    "db_pass",
    "secret",
    "token",
    "api_key",
)
_BENIGN_NAMES = (
    "user",
    "name",
    "host",
    "mail",
    "title",
    "note",
    "mode",
    "type",
    "class",
    "path",
    "database",
)
_ASSIGNMENTS = (
    ("=", "\n"),
    ("=", " "),
    ("=", ";"),
    (": ", "\n"),
    (": ", " "),
    (" = '", "'"),
    ('": "', '",'),
)

# Words that describe a credential without revealing it.
_STATUS_WORDS = (
    "required",
    "incorrect",
    "invalid",
    "missing",
    "expired",
    "changed",
    "stored",
    "string",
    "null",
    "false",
)

_CONSONANTS = 3 * "tnsrl" + 2 * "cdghmp" + "bfjkqvwxz"
_BASE62 = string.ascii_letters + string.digits
_KEY_ALPHABETS = (
    _BASE62,
    _BASE62 + "+/",
    _BASE62 + "-_",
    string.ascii_uppercase + string.digits,
)


class _ExampleGenerator(Random):
    def letters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def number(self, min_length: int, max_length: int) -> str:
        return self.letters(string.digits, min_length, max_length)

    def words(self, min_count: int, max_count: int) -> list[str]:
        def make_syllable() -> str:
            return (
                self.letters(_CONSONANTS, 0, 2)
                + self.choice("aaeeeiioouy")
                + self.letters(_CONSONANTS, 0, 1)
            )

        return [
            "".join(make_syllable() for _ in range(self.randint(1, 3)))
            for _ in range(self.randint(min_count, max_count))
        ]

    def key(self) -> str:
        return self.choice(("", self.choice(KEY_PREFIXES))) + self.letters(
            self.choice(_KEY_ALPHABETS), 20, 64
        )

    def password(self) -> str:
        return (
            self.letters(_BASE62, 2, 3)
            + self.letters(_BASE62 + "!#$%*", 5, 14)
            + self.number(1, 2)
        )

    def chosen_password(self) -> str:
        """Generate a human-style password: concatenated words, or a shorter string with symbols or digits."""
        phrase = self.choice(("", "", "", "-", "_")).join(self.words(8, 8))[
            : self.randint(8, 28)
        ]
        leetspeak = phrase[: self.randint(6, 12)].title().translate(
            str.maketrans("aeo", "@30")
        ) + self.choice("!?#1")
        random_chars = self.letters(_BASE62 + "!#$%*@&?^~+", 5, 14) + self.number(1, 1)
        return self.choice(
            (phrase, phrase, leetspeak, random_chars, phrase[:6] + self.number(1, 4))
        )

    def name(self) -> str:
        """Generate a product- or function-style identifier from mixed-case words, acronyms and numbers."""
        parts = []
        separators = self.choice(("", "", "", "_", "-", "-_."))
        while len("".join(parts)) < 8 or self.random() < 0.35:
            word = self.words(1, 1)[0][: self.randint(2, 9)]
            acronym = self.letters(string.ascii_uppercase, 1, 4)
            part = self.choice(
                (
                    word,
                    word,
                    word.title(),
                    word.title(),
                    word.title(),
                    acronym,
                    self.number(1, 4),
                )
            )
            parts.append(self.choice(["", *separators * 2]) + part if parts else part)
        return "".join(parts)

    def look_alike(self) -> str:
        """Generate a benign value that resembles a secret.

        Outside a credential context, a short random string is far more often a public id than a password.
        """
        return self.choice(
            (
                self.name,
                self.name,
                self.name,
                self.formatted,
                self.formatted,
                self.password,
            )
        )()

    def formatted(self) -> str:
        first, second, *_ = words = self.words(2, 4)
        return self.choice(
            (
                str(uuid.UUID(int=self.getrandbits(128), version=4)),
                self.number(8, 19),
                "-".join(self.number(2, 4) for _ in range(self.randint(2, 4))),
                ".".join(self.number(1, 3) for _ in range(4)),
                f"v{self.number(1, 2)}.{self.number(1, 2)}.{self.number(1, 2)}-{first}",
                f"{first}{self.number(1, 2)}.{second}.{self.choice(('com', 'org', 'net'))}",
                f"{first}{self.choice(('.', '_', '-', ''))}{second}{self.choice(('.', ''))}{self.number(1, 4)}",
                f"{'/'.join(words)}_{self.number(1, 8)}.{self.choice(('html', 'png', 'txt'))}",
                f"{self.choice('._').join(words).upper()}{self.number(1, 3)}",
            )
        )

    def prose_word(self) -> str:
        """Generate a filler word and its trailing separator.

        All character classes are included so the model does not treat unusual nearby characters as a signal.
        """
        (word,) = self.words(1, 1)
        rare_token = self.choice(
            (word.upper(), f"é{word}", self.name(), self.number(1, 6))
        )
        separator = self.choice(
            (
                *[" "] * 5,
                ", ",
                ". ",
                ".\n",
                f"{self.letters(string.punctuation, 1, 3)} ",
            )
        )
        return (
            self.choice((word, word, word, word[:2], word.title(), rare_token))
            + separator
        )

    @cached_property
    def _lexicon(self) -> list[str]:
        return [self.prose_word() for _ in range(3000)]

    def prose(self) -> str:
        return "".join(self.choices(self._lexicon, k=self.randint(0, 8)))

    def placed(self, value: str, contexts: tuple[tuple[str, str], ...]) -> Candidate:
        prefix, suffix = self.choice(contexts)
        return Candidate(
            (self.prose() + prefix.lstrip())[-CONTEXT:],
            value,
            (suffix + self.prose())[:CONTEXT],
        )

    def assigned(self, value: str, names: tuple[str, ...]) -> Candidate:
        name, (operator, terminator) = self.choice(names), self.choice(_ASSIGNMENTS)
        return self.placed(
            value,
            (
                (
                    self.choice((name, name, name, name.title(), name.upper()))
                    + operator,
                    terminator,
                ),
            ),
        )

    def announced_secret(self) -> Candidate:
        value = self.chosen_password()
        user = self.choice(("admin", "root", "user", self.words(1, 1)[0][:8]))
        scheme = self.choice(("https", "ftp", "postgres", "mysql", "redis", "amqp"))
        inline_candidate = self.placed(
            value, (*2 * [(f"{scheme}://{user}:", "@")], ("the password is ", " "))
        )
        return (
            self.assigned(value, _SECRET_NAMES)
            if self.random() < 0.7
            else inline_candidate
        )

    def announced_look_alike(self) -> Candidate:
        """Generate a hard negative: a value assigned to a benign name, or an ordinary word after a credential keyword."""
        word, other_word = self.words(2, 2)
        status_word = self.choice((word[:5], self.choice(_STATUS_WORDS)))
        keyword = self.choice(
            (
                "password",
                "pass",
                "secret",
                "token",
                "key",
                "basic",
                "key is",
                "secret is",
            )
        )
        return self.choice(
            (
                self.assigned(self.chosen_password(), _BENIGN_NAMES),
                self.assigned(self.chosen_password(), (other_word,)),
                self.assigned(
                    self.choice(
                        (self.prose_word().strip(), f"{word}@{other_word}.org")
                    ),
                    (other_word,),
                ),
                self.assigned(status_word, _SECRET_NAMES),
                self.placed(
                    status_word, (("the password is ", " "), ("the password is ", ". "))
                ),
                self.placed(word, ((f"{keyword} ", " "), (f"{keyword} ", ". "))),
            )
        )


def generate_synthetic_findings(
    count: int, seed: int = 0
) -> Iterator[tuple[Candidate, bool]]:
    """Yield class-balanced (candidate, is_secret) pairs.

    Keys may also appear in plain prose, while passwords always have a credential context.
    """
    generator = _ExampleGenerator(seed)
    prose_contexts = ((" ", " "), (" ", ". "), ('"', '" '), ("\n", "\n"))
    for i in range(count):
        if i % 8 in (2, 3):
            yield (
                (generator.announced_look_alike(), False)
                if i % 2
                else (generator.announced_secret(), True)
            )
        elif i % 2:
            yield generator.placed(
                generator.look_alike(), BENIGN_CONTEXTS + 2 * prose_contexts
            ), False
        elif i % 8:
            yield generator.placed(
                generator.key(), SECRET_CONTEXTS + 2 * prose_contexts
            ), True
        else:
            yield generator.placed(generator.password(), SECRET_CONTEXTS), True
