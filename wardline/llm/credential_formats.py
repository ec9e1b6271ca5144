"""Made-up tokens to learn formats from: credentials as their issuers document them, and what only looks like them.

A corpus has few credentials of most kinds, and what patterns find in it says nothing
about identifiers that are no secret. Every value here is random.
"""

from __future__ import annotations

import random
import string

HEX = "0123456789abcdef"
ALNUM = string.ascii_letters + string.digits
BASE64 = ALNUM + "+/"
URL64 = ALNUM + "_-"

#: A format is a list of fixed texts and (characters, least length, greatest length).
Format = list[str | tuple[str, int, int]]

CREDENTIALS: dict[str, Format] = {
    "github": ["ghp_", (ALNUM, 36, 36)],
    "github_app": ["ghs_", (ALNUM, 36, 36)],
    "gitlab": ["glpat-", (URL64, 20, 20)],
    "slack": ["xoxb-", (string.digits, 11, 12), "-", (string.digits, 11, 12), "-", (ALNUM, 24, 24)],
    "stripe": ["sk_live_", (ALNUM, 24, 24)],
    "google": ["AIza", (URL64, 35, 35)],
    "npm": ["npm_", (ALNUM, 36, 36)],
    "sendgrid": ["SG.", (URL64, 22, 22), ".", (URL64, 43, 43)],
    "aws_secret": [(BASE64, 40, 40)],
}
ORDINARY: dict[str, Format] = {
    "uuid": [(HEX, 8, 8), "-", (HEX, 4, 4), "-4", (HEX, 3, 3), "-", (HEX, 4, 4), "-", (HEX, 12, 12)],
    "short_commit": [(HEX, 7, 12)],
    "short_digest": [(HEX, 16, 23)],
    "lower_case_id": [(string.ascii_lowercase + string.digits, 16, 26)],
    "constant": [(string.ascii_uppercase, 3, 9), "_", (string.ascii_uppercase, 3, 9), "_", (string.ascii_uppercase, 3, 9)],
    "path": [(string.ascii_lowercase, 3, 8), "/", (string.ascii_lowercase, 3, 8), "/", (string.ascii_lowercase, 3, 8), ".", (string.ascii_lowercase, 2, 3)],
    "time": ["20", (string.digits, 2, 2), "-0", (string.digits, 1, 1), "-1", (string.digits, 1, 1), "T", (string.digits, 6, 6), "Z"],
}


def made_up(form: Format, n: int, seed: int) -> list[str]:
    """``n`` random tokens of a format."""
    chance = random.Random(seed)
    return [
        "".join(p if isinstance(p, str) else "".join(chance.choices(p[0], k=chance.randint(p[1], p[2]))) for p in form) for _ in range(n)
    ]
