"""Plain Python versions of the operators' results, slow and direct, to compare with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def line_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def secrets(text: str | None) -> tuple[int, int, int, str]:
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = (("assign", assign, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24))
    spans = []
    for k, (_, pattern, group, least) in enumerate(kinds):
        found = re.compile(pattern, re.ASCII).finditer(text or "")
        spans += [(m.start(), k, m.end()) for m in found if len(m[group]) >= least]
    joined = ",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
    return *(sum(s[1] == k for s in spans) for k in range(3)), digest(joined.encode())


def without_repeats(docs: list[tuple[int, str | None]], size: int = 13) -> dict[int, tuple[int, int, str]]:
    first: dict[tuple, int] = {}
    split = {i: WORD.findall(t or "") for i, t in docs}
    for i, words in split.items():
        for k in range(len(words) - size + 1):
            run = tuple(words[k : k + size])
            first[run] = min(first.get(run, i), i)
    out = {}
    for i, words in split.items():
        gone = {j for k in range(len(words) - size + 1) if first[tuple(words[k : k + size])] < i for j in range(k, k + size)}
        out[i] = len(words), len(gone), digest(" ".join(w for j, w in enumerate(words) if j not in gone).encode())
    return out


def shingles(text: str | None, size: int) -> set[tuple]:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def components(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    root = {i: i for i in ids}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def similar_documents(docs: list[tuple[int, str | None]], size: int = 4, percent: int = 85) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t, size) for i, t in docs}
    holders = defaultdict(set)
    for i, s in sets.items():
        for x in s:
            holders[x].add(i)
    links = []
    for i, s in sets.items():
        common = Counter(j for x in s for j in holders[x] if j < i)
        links += [(j, i) for j, n in common.items() if 100 * n >= percent * (len(s) + len(sets[j]) - n)]
    of = components(list(sets), links)
    return {i: (len(s), of[i]) for i, s in sets.items()}


def likelihoods(docs: list[tuple[int, str | None]], train: set[int], order: int) -> dict[int, tuple[int, int, int, float, float]]:
    """Tokens, known tokens, training tokens, and the log10 probabilities of single words and of the model."""
    texts = {i: [*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), None] for i, t in docs}
    runs = lambda words: [tuple((["^"] * order + words)[k + 1 : k + order + 1]) for k in range(len(words))]
    single = Counter(w for i in train for w in texts[i])
    counts = {order: Counter(r for i in train for r in runs(texts[i]))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(r[1:] for r in counts[n + 1])

    off, after = {}, {n: defaultdict(Counter) for n in counts}
    for n, found in counts.items():
        seen = [max(sum(c == k for c in found.values()), 0.5) for k in range(1, 5)]
        y = seen[0] / (seen[0] + 2 * seen[1])
        off[n] = [0, *(min(max(k - (k + 1) * y * seen[k] / seen[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))]
        for r, c in found.items():
            after[n][r[:-1]][min(c, 3)] += 1
            after[n][r[:-1]]["all"] += c

    def chance(run: tuple) -> float:
        n, context = len(run), after[len(run)][run[:-1]]
        shorter = chance(run[1:]) if n > 1 else 1 / (len(single) + 1)
        c = counts[n][run]
        return (c - off[n][min(c, 3)] + sum(off[n][k] * context[k] for k in (1, 2, 3)) * shorter) / context["all"] if context["all"] else shorter

    n_tokens = single.total()
    base = lambda words: sum(math.log10((single[w] + 1) / (n_tokens + len(single) + 1)) for w in words)
    return {i: (len(t), sum(single[w] > 0 for w in t), n_tokens, base(t), sum(math.log10(chance(r)) for r in runs(t))) for i, t in texts.items()}
