"""Plain-Python versions of what the operators compute, for small inputs."""

import hashlib
import re
import struct
from collections import Counter, defaultdict
from functools import cache


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def contamination(documents, items, window=10):
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = set()
    for item, text in items:
        words = re.findall(word, lower(text))
        size = min(window, len(words))
        windows |= {(item, tuple(words[i:i + size])) for i in range(len(words) - size + 1) if words}
    found = {}
    for doc, text in documents:
        words, hit, names = re.findall(word, lower(text)), set(), set()
        for item, w in windows:
            for i in range(len(words) - len(w) + 1):
                if tuple(words[i:i + len(w)]) == w:
                    hit |= set(range(i, i + len(w)))
                    names.add(str(item))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        found[doc] = (len(words), len(hit), len(names), digest, bool(hit))
    return found


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def similar_groups(documents, percent, shingle):
    sets = {}
    for doc, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: (len(s), find(doc)) for doc, s in sets.items()}


def without_repeats(documents, length, keep_first):
    seen, first = Counter(), {}
    texts = sorted((doc, (text or "").encode()) for doc, text in documents)
    for doc, text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] += 1
            first.setdefault(text[i:i + length], (doc, i))
    left = {}
    for doc, text in texts:
        gone = set()
        for i in range(len(text) - length + 1):
            part = text[i:i + length]
            if seen[part] > 1 and not (keep_first and first[part] == (doc, i)):
                gone |= set(range(i, i + length))
        left[doc] = bytes(c for i, c in enumerate(text) if i not in gone)
    return left


def longest_common(a, b):
    table = defaultdict(int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i, j] = table[i - 1, j - 1] + 1 if x == y else max(table[i - 1, j], table[i, j - 1])
    return table[len(a) - 1, len(b) - 1]


def repaired(rows):
    """Cost, edits and turns of the cheapest repair of sorted (role, text) rows, by trying everything."""
    faults, seen = [], set()
    for role, text in rows:
        seen_before, visible = (role, text) in seen, re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("delete" if not visible or seen_before else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))

    def follows(before, role):
        return role[:1] and before + role[:1] in ("s", "u", "su", "ua", "au")

    @cache
    def best(i, before, inserted):
        ways = [(0, "", ())] if i == len(rows) and before in ("", "a") else []
        for role in ("user", "assistant"):
            if inserted < 3 and follows(before, role):
                ways.append((3, "I", (role, ""), best(i, role[0], inserted + 1)))
        if i < len(rows):
            ways.append((4, "D", None, best(i + 1, before, 0)))
            for edit, role in (("K", rows[i][0]), ("R", "user"), ("R", "assistant")):
                if faults[i] != "delete" and follows(before, role):
                    cost = 3 * (edit == "R") + 3 * (faults[i] == "truncated")
                    ways.append((cost, edit, (role, rows[i][1]), best(i + 1, role[:1], 0)))
        return min([w if len(w) == 3 else (w[0] + w[3][0], w[1] + w[3][1], ((w[2],) if w[2] else ()) + w[3][2]) for w in ways],
                   default=(1 << 30, "~", ()))

    return best(0, "", 0)


def token_places(documents, encode):
    """Start, number and bytes of each document's ids, in order of their keys."""
    found, start = [], 0
    for key, text in sorted(documents, key=lambda d: (d[0] is not None, d[0] or 0, len(encode(d[1] or "")))):
        ids = [*encode(text or ""), 0]
        found.append((key, start, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    return found


def hard_negatives(rows, anchors, positives, negatives):
    """All pairs of (key, label, whole vector), scored and sorted."""
    score, found = lambda a, b: sum(x * y for x, y in zip(a[2], b[2])), []
    for a in rows:
        if a[0] in anchors:
            order = sorted((b for b in rows if b[0] != a[0]), key=lambda b: (-score(a, b), b[0]))
            for p in [b for b in order if b[1] == a[1]][:positives]:
                own = score(a, p)
                fit = [b for b in order if b[1] != a[1] and 30 * own <= 100 * score(a, b) <= 90 * own][:negatives]
                found += [(a[0], p[0], i + 1, b[0], own, score(a, b)) for i, b in enumerate(fit)]
    return found


def capped_targets(sizes, weights, most=3.0):
    """Each source's share of all sizes by weight; what lies above ``most`` times its size is shared again."""
    free, left, targets = {s for s in sizes if sizes[s]}, float(sum(sizes.values())), dict.fromkeys(sizes, 0.0)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit > most * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in free}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return targets
