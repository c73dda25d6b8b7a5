"""Synthetic labelled findings to bootstrap the classifier until enough real findings have been labelled.

All values are fake. Positives are random strings in publicly documented credential formats. Negatives are common
scanner false positives: digests, ids, names and placeholders.
"""

import random
import string
import uuid
from collections.abc import Iterator, Sequence

BASE62 = string.ascii_letters + string.digits
BASE64 = BASE62 + "+/"
BASE64_URL = BASE62 + "-_"
HEX = string.digits + "abcdef"

# Common words in source code identifiers. Always included in the dictionary.
CODE_WORDS = (
    "access account address application backup buffer cache client cluster config connection controller customer "
    "database default device environment event factory handler header here index manager message network number "
    "password payment provider request resource response secret server service session settings storage stream string "
    "token update user value window your"
).split()
CREDENTIAL_NAMES = (
    "token password secret api_key apiKey access_token client_secret DB_PASSWORD auth_token SECRET_KEY"
).split()
IDENTIFIER_NAMES = (
    "commit sha256 md5 checksum digest etag request_id trace_id uuid revision integrity cache_hash"
).split()
PLAIN_NAMES = (
    "title author status color region category description host created type".split()
)
ASSIGNMENT_TEMPLATES = (
    '{} = "|"',
    "{}=|",
    "{}: |",
    '"{}": "|",',
    "{} = '|'",
    "export {}=|",
)
SETTINGS_PATHS = ("config/settings.py", ".env", "deploy/prod.yaml", "app.properties")
OTHER_PATHS = (
    "tests/fixtures/login.json",
    "docs/README.md",
    "package-lock.json",
    "logs/server.log",
)
NEUTRAL_PATHS = ("", "web", "forum/thread", "src/main.py")


def starter_findings(
    words: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, str, int, int, bool]]:
    """Yield ``count`` findings as ``(text, path, start, end, is_secret)``, with filler text sampled from ``words``."""
    rng = random.Random(seed)
    for i in range(count):
        is_secret = i % 5 < 2
        value, template = rng.choice(
            _generate_secrets(rng)
            if is_secret
            else _generate_hard_negatives(rng, words)
        )
        if rng.random() < 0.1:
            value, template = value.upper(), template.upper()
        prefix, suffix = template.split("|")
        before = " ".join([*rng.choices(words, k=rng.randint(0, 8)), prefix])
        after = " ".join([suffix, *rng.choices(words, k=rng.randint(0, 8))])
        likely_paths, unlikely_paths = (
            (SETTINGS_PATHS, OTHER_PATHS)
            if is_secret
            else (OTHER_PATHS, SETTINGS_PATHS)
        )
        path = rng.choice(4 * NEUTRAL_PATHS + 2 * likely_paths + unlikely_paths)
        yield before + value + after, path, len(before), len(before) + len(
            value
        ), is_secret


def _random_string(rng: random.Random, alphabet: str, *lengths: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice(lengths)))


def _random_assignment(rng: random.Random, names: Sequence[str]) -> str:
    return rng.choice(ASSIGNMENT_TEMPLATES).format(rng.choice(names))


def _generate_secrets(rng: random.Random) -> list[tuple[str, str]]:
    """Return fake secrets as ``(value, template)`` pairs, where ``|`` marks the value's position in the template."""
    assignment = _random_assignment(rng, CREDENTIAL_NAMES)
    provider_token = rng.choice(
        [
            "AKIA" + _random_string(rng, string.ascii_uppercase + "234567", 16),
            "AIza" + _random_string(rng, BASE64_URL, 35),
            rng.choice("ghp_ gho_ hf_ npm_ sk_live_ sk- glpat-".split())
            + _random_string(rng, BASE62, 24, 36, 48),
            f"xoxb-{_random_string(rng, string.digits, 12)}-{_random_string(rng, BASE62, 24)}",
            f"eyJ{_random_string(rng, BASE62, 33)}.eyJ{_random_string(rng, BASE62, 40, 90)}.{_random_string(rng, BASE64_URL, 43)}",
        ]
    )
    human_password = (
        rng.choice(CODE_WORDS).title()
        + _random_string(rng, string.digits, 3, 4)
        + rng.choice("!#$*")
    )
    short_password = _random_string(
        rng, string.ascii_lowercase, 3, 4, 5, 6
    ) + _random_string(rng, string.digits, 1, 2)
    delimited_password = (
        _random_string(rng, BASE62, 3, 5, 8)
        + rng.choice(",; ")
        + _random_string(rng, BASE62, 4, 6, 8)
    )
    return [
        (
            rng.choice(
                [short_password, short_password, _random_string(rng, BASE62, 5, 6, 7)]
            ),
            assignment,
        ),
        (
            delimited_password,
            (
                f'{rng.choice(CREDENTIAL_NAMES)} = "|"'
                if " " in delimited_password
                else assignment
            ),
        ),
        (provider_token, assignment),
        (provider_token, "|"),
        (provider_token, _random_assignment(rng, PLAIN_NAMES)),
        (_random_string(rng, HEX, 32, 40, 64), assignment),
        (_random_string(rng, BASE64, 20, 32, 40, 44), assignment),
        (
            _random_string(
                rng,
                rng.choice([HEX, string.ascii_lowercase + string.digits]),
                *range(10, 32),
            ),
            assignment,
        ),
        (
            rng.choice(
                [_random_string(rng, BASE62 + "!#$%*", 8, 10, 12, 16), human_password]
            ),
            assignment,
        ),
        (
            _random_string(rng, rng.choice([BASE62, HEX]), 32, 40, 64),
            "Authorization: Bearer |",
        ),
        (
            _random_string(rng, BASE62, 8, 12, 20),
            f"postgres://{rng.choice(CODE_WORDS)}:|@{rng.choice(CODE_WORDS)}/main",
        ),
        (
            "\n".join(
                _random_string(rng, BASE64, 64) for _ in range(rng.randint(1, 6))
            ),
            "BEGIN PRIVATE KEY-----\n|\n-----END",
        ),
    ]


def _generate_hard_negatives(
    rng: random.Random, words: Sequence[str]
) -> list[tuple[str, str]]:
    parts = rng.choices(rng.choice([CODE_WORDS, words]), k=rng.randint(2, 4))
    digest = _random_string(rng, HEX, 32, 40, 64)
    opaque_id = rng.choice(
        [
            digest,
            str(uuid.UUID(int=rng.getrandbits(128))),
            _random_string(rng, BASE64, 27, 43, 86) + "=",
        ]
    )
    name = rng.choice(
        [
            "_".join(parts),
            "".join(map(str.title, parts)),
            ".".join(parts),
            "/".join(parts),
        ]
    )
    host_or_filename = (
        f"{parts[0]}{rng.randint(0, 99)}.{rng.choice(['example', parts[1]])}"
    )
    host_or_filename += rng.choice([".com", ".org", ".txt"])
    timestamp = f"20{rng.randint(10, 30)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}:00:00Z"
    word = rng.choice(CODE_WORDS)
    placeholder = rng.choice(
        [
            f"your_{word}_here",
            f"<insert-{word}>",
            "${" + "_".join(parts).upper() + "}",
            rng.choice(
                [
                    "changeme",
                    "[REDACTED]",
                    "password",
                    "1234567890abcdef",
                    "abcdefghijklmnop",
                ]
            ),
            rng.choice(["", "ghp_", "sk-", "AKIA"])
            + rng.choice("xX0*") * rng.randint(8, 40),
        ]
    )
    generic_template = rng.choice(
        ["|", _random_assignment(rng, PLAIN_NAMES + IDENTIFIER_NAMES)]
    )
    plain_value = rng.choice(
        [
            parts[0],
            parts[0].title(),
            rng.choice("null None true false str 0 1 *** ...".split()),
        ]
    )
    return [
        (plain_value, _random_assignment(rng, CREDENTIAL_NAMES)),
        (opaque_id, _random_assignment(rng, IDENTIFIER_NAMES)),
        (opaque_id, rng.choice([f"{rng.choice(IDENTIFIER_NAMES)} |", "|"])),
        (_random_string(rng, string.digits, 10, 16, 19), generic_template),
        (name + rng.choice(["", "2", "_v1", "64"]), generic_template),
        (rng.choice([host_or_filename, timestamp, "".join(parts)]), generic_template),
        (placeholder, _random_assignment(rng, CREDENTIAL_NAMES)),
        (
            placeholder,
            rng.choice(
                ["|", "Authorization: Bearer |", f"postgres://{word}:|@localhost/main"]
            ),
        ),
        (name, _random_assignment(rng, CREDENTIAL_NAMES)),
    ]
