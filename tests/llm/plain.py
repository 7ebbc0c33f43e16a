"""Plain versions of what the operators compute, one text at a time, to compare them with."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def joined(spans) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (2 if i % 2 else 1)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def personal(text: str) -> dict[str, list[tuple[str, int, int]]]:
    out = {}
    for kind, pattern in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ):
        kept = []
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                kept.append((kind, *m.span()))
        out[kind] = kept
    return out


def secrets(text: str) -> list[tuple[str, int, int]]:
    found = []
    for place, (kind, pattern, group, least) in enumerate((
        ("assign", r"((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]"
                   r"|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))"
                   r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    )):
        found += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text)
                  if len(m[group]) >= least]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def lowered_words(text: str) -> list[str]:
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def license_phrases(text: str) -> tuple[int, list[tuple[int, str]]]:
    words = lowered_words(text)
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache",
               ("general", "public", "license"): "gpl"}
    return len(words), sorted((i, label) for p, label in phrases.items()
                              for i in range(len(words)) if tuple(words[i:i + len(p)]) == p)


def shingles(text: str | None, k: int) -> frozenset:
    words = (text or "").encode().lower().split()
    if len(words) < k:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + k]) for i in range(len(words) - k + 1))


def components(ids, linked) -> dict:
    """The smallest id that each id reaches, comparing all pairs."""
    own = {i: i for i in ids}
    changed = True
    pairs = [(a, b) for a in ids for b in ids if a < b and linked(a, b)]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(own[a], own[b])
            changed |= own[a] != own[b]
            own[a] = own[b] = low
    return own


def byte_bpe():
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def crc_of_ids(ids) -> int:
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
