"""Labelled findings from which the secret scan learns.

A finding is a line of text with one candidate string and the verdict whether that is a secret.  The lines are made up here from patterns
of configuration, code and prose; every key in them is random and belongs to nothing.  A team with reviewed findings of its own passes those.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

SECRET_LINES = ['token = "{}"', "api_key: {}", 'password="{}"', "export SECRET_KEY={}", "Authorization: Bearer {}", 'client_secret = "{}" # production',
                "aws_secret_access_key = {}", "{} is the access token", 'the key = "{}" for the service', "auth_token={}", "private key {}", 'TOKEN = "{}"!!']
# Lines in which a short string can be a secret, too.
ASSIGNED_LINES = ['password = "{}"', "password: {}", "DB_PASSWORD={}", '"secret": "{}"', "api_key={}", "pwd = '{}'", "the password is “{}”", "token: «{}»", "密钥 key：{}。", "passwd: {}…",
                  "postgres://admin:{}@db.example.org/main", "redis://:{}@cache:6379", "https://deploy:{}@example.org/repo.git"]
OTHER_LINES = ["commit {} fixes the build", "see {} for details", "sha256 checksum {}", "the word {} in a sentence", "file {} was opened", "request id {}", "{} and other words",
               "version {} released", "mail to {}", "image digest {}", "import {} from module", "a long list of {} things", "write to {}@example.org", "clone ssh://{}@example.org/repo", "“{}”", "see {}…", 'name = "{}"', 'title: "{}"']
# Harmless strings of words, where {w} is a word of the dictionary, {h8} and the like are so many hexadecimal digits, {d4} digits and {b} base64.
WORD_LINES = ["see https://www.{w}{w}.com/{d4}/{d2}/{w}-{w}-{w}-{w} today", "https://{w}.org/{w}/{w}_{w}?page={d2}", "https://doi.org/10.{d4}/{w}.{d4}.{d4}", "doi.org/10.{d4}/s{d4}-{d3}-{d5}-{d1}",
              "id {h8}-{h4}-{h4}-{h4}-{h12} was found", "uuid: {h8}-{h4}-{h4}-{h4}-{h12}", "md5 {h32}", "MD5 ({w}.zip) = {h32}", "etag: {h32}", '"integrity": "sha512-{b}=="', "integrity sha256-{b}=",
              "password = {w}_{w}_from_{w}()", "token = {w}.{w}_{w}(self)", "api_key = os.environ['{w}_{w}_{w}']", "secret = config.{w}.{w}.{w}", "{w}/{w}/{w}/{w}.{w}", "the {w}-{w}-{w}-{w} way", "from {w}.{w}.{w} import {w}{w}",
              "data:image/png;base64,{b}", "{w}.{w}.{w}.example.com"]
# Keys with a known beginning are secrets wherever they stand.
ISSUED_KEYS = [("AKIA", string.ascii_uppercase + string.digits, 16), ("ghp_", string.ascii_letters + string.digits, 36), ("AIza", string.ascii_letters + string.digits + "_-", 35),
               ("xoxb-", string.ascii_letters + string.digits + "-", 50), ("sk_live_", string.ascii_letters + string.digits, 24), ("glpat-", string.ascii_letters + string.digits, 20)]
URL_SECRET_LINES = ["https://example.org/hook?token={}", "GET /v1/items?api_key={}&page=2", "https://example.org/a?access_token={}"]
SYLLABLES = "the ing tion er ent lich keit ment que ación ver sch ble over port data user page line test view name form able main item list node type read call en ung tz ein ch der au be ge eau eux ou ai re on es ti ando ado os as la el"


def _secret(rng: random.Random) -> str:
    kind = rng.randrange(7)
    if kind == 5:
        return "".join(rng.choices(rng.choice([string.ascii_lowercase, string.ascii_uppercase]), k=rng.randint(16, 40)))
    if kind == 6:
        sizes = rng.choice([(2, 22, 43), (36, rng.randint(40, 120), 43), (24, 6, 27)])
        return ".".join("".join(rng.choices(string.ascii_letters + string.digits + "_-", k=k)) for k in sizes)
    if kind < 2:
        text = "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40, 40, 64])))
        return text.upper() if rng.random() < 0.25 else text
    if kind == 2:
        return rng.choice(["AKIA", "sk_live_", "ghp_", ""]) + "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 40)))
    return "".join(rng.choices(string.ascii_letters + string.digits + rng.choice(["+/", "_-", "+/_-"]), k=rng.choice([40, rng.randint(20, 64)])))


def _short_secret(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return "".join(rng.choices(SYLLABLES.split()[:20], k=2)).capitalize() + str(rng.randint(10, 9999)) + rng.choice(["", "!", "#", "$"])
    return "".join(rng.choices(string.ascii_letters + string.digits + rng.choice(["", "#$%*_-"]), k=rng.randint(7, 15))) + rng.choice(string.digits)


def _harmless(rng: random.Random) -> str:
    parts = [s for s in SYLLABLES.split() if s.isascii()]
    words = ["".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(5)]
    kind = rng.randrange(9)
    if kind == 0:
        return "".join(rng.choices(parts, k=rng.randint(4, 9))).capitalize()
    if kind == 6:
        return rng.choice([str.lower, str.upper])("".join(rng.choices(parts, k=rng.randint(4, 9))))
    if kind == 7:
        return ".".join(words[:rng.randint(3, 5)]) + rng.choice(["", ".com", ".org/" + words[0], ".py"])
    if kind == 8:
        return rng.choice(["required", "None", "string", "invalid", "missing", "expired", "optional", "your_password", "process.env.TOKEN", "<hidden>", "********", words[0]])
    if kind == 1:
        return "_".join(words[:rng.randint(3, 5)])
    if kind == 2:
        return "/" + "/".join(words[:rng.randint(3, 5)])
    if kind == 3:
        return "".join(w.capitalize() for w in words[:rng.randint(3, 4)])
    if kind == 4:
        return rng.choice(["-", "=", "_", "0", "x", "1234567890"]) * rng.randint(16, 24)
    return "".join(rng.choices("0123456789", k=rng.randint(16, 24)))


def _word_line(rng: random.Random, words: list[str]) -> tuple[str, str]:
    """A made-up harmless line and the part of it that looks most like a key: its longest run of key characters."""
    def fill(kind: re.Match) -> str:
        if kind[1] == "w":
            return rng.choice(words)
        letters = {"h": "0123456789abcdef", "d": string.digits, "b": string.ascii_letters + string.digits + "+/"}[kind[1]]
        return "".join(rng.choices(letters, k=int(kind[2] or 86)))

    line = re.sub(r"\{(\w)(\d*)\}", fill, rng.choice(WORD_LINES))
    return line, max(re.findall(rng.choice([r"[\w+/.-]+=*", r"[\w+/-]+"]), line), key=len)


def labelled_findings(words: Iterable[str], count: int = 10000, seed: int = 7) -> list[tuple[str, str, int]]:
    """``count`` findings as ``(line, candidate, is_secret)``, half of them secrets; the same on every call.

    Harmless lines also hold random strings (digests and commit ids), and harmless strings also stand after names of secrets."""
    rng, out, words = random.Random(seed), [], sorted(words)
    for i in range(count):
        if i % 2 and rng.random() < 0.25:
            start, letters, size = rng.choice(ISSUED_KEYS)
            candidate, line = start + "".join(rng.choices(letters, k=size)), rng.choice(["{}", "{}.", *OTHER_LINES[:5], *SECRET_LINES])
        elif i % 2:
            short = rng.random() < 0.25
            candidate = _short_secret(rng) if short else _secret(rng)
            line = rng.choice(ASSIGNED_LINES if short else SECRET_LINES + ASSIGNED_LINES + URL_SECRET_LINES)
        elif words and rng.random() < 0.4:
            line, candidate = _word_line(rng, words)
            line = line.replace("{", "").replace("}", "").replace(candidate, "{}", 1)
        elif rng.random() < 0.25:
            candidate = "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40, 64])))
            line = rng.choice([x for x in OTHER_LINES if x.split()[0] in ("commit", "sha256", "image", "request")])
        else:
            candidate = _harmless(rng)
            line = rng.choice(OTHER_LINES + SECRET_LINES[:4] + ASSIGNED_LINES[:5])
        around = [" ".join("".join(rng.choices(SYLLABLES.split(), k=2)) for _ in range(rng.randint(0, 5))) for _ in range(2)]
        out.append((f"{around[0]} {line.format(candidate)} {around[1]}", candidate, i % 2))
    return out
