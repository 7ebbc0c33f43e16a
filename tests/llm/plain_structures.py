"""Plain versions of phrase collocations and of conversation repair, to compare the operators with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict


def collocations(rows, k=2000, support=10, percent=50):
    """``(lang, rank, phrase, a, l, r, n, score)`` of ``(lang, text)`` rows."""
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                found[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        inside = {part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:])
                  if 100 * a >= percent * counts[part]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((1000000 * a * a // (counts[p[:i]] * counts[p[i:]]), i)
                                 for i in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:k], start=1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


def least_edits(rows: str, state="", ends=("", "a")):
    """``(cost, edits)``: the cheapest edits of coded messages, by growing all paths row by row."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    paths = {state: (0, "")}

    def offer(to, where, path):
        to[where] = min(to.get(where, path), path)

    for row in [*rows, None]:
        for _ in range(4):  # more inserts in a row never pay
            for (a, initial), b in after.items():
                if a in paths and initial != "s":
                    offer(paths, b, (paths[a][0] + 2, paths[a][1] + "I"))
        if row is None:
            break
        grown = {}
        for a, (cost, edits) in paths.items():
            offer(grown, a, (cost + 3, edits + "D"))
            for (before, initial), b in after.items():
                if before == a and row != "x":
                    cut = row.isupper()
                    if initial != "s":
                        offer(grown, b, (cost + 2 + cut, edits + "R"))
                    if initial == row.lower():
                        offer(grown, b, (cost + cut, edits + "K"))
        paths = grown
    return min(paths[s] for s in ends if s in paths)


def conversation_reports(rows):
    """``conv: (gaps, blank, duplicate, truncated, illegal, cost, audit, digest)``."""
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conv[conv].append((turn, role or "", text or ""))
    out = {}
    for conv, messages in by_conv.items():
        messages.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
        turns = {m[0] for m in messages if m[0] is not None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        seen, codes, faults = set(), "", Counter()
        for _, role, text in messages:
            letters = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = ("blank" if not letters else "duplicate" if (role, text) in seen
                     else "truncated" if letters[-1] not in ".!?" else None)
            seen.add((role, text))
            faults[fault] += 1
            code = role[:1] if role[:1] in ("s", "u", "a") else "o"
            codes += "x" if fault in ("blank", "duplicate") else code.upper() if fault else code
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au")
                      for a, b in zip(messages, messages[1:]))
        cost, audit = least_edits(codes)
        at, lines = 0, []
        for edit in audit:
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
            if edit == "K":
                role = messages[at][1]
            if edit != "D":
                lines.append(f"{role}:{'' if edit == 'I' else messages[at][2]}")
            at += edit != "I"
        out[conv] = (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
                     audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out
