"""Texts made up for the tests: copies, near copies, empty and odd ones."""

import random
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def made_documents():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéü") for _ in range(rng.randrange(2, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    def edited(text, edits):
        parts = text.split(" ")
        for _ in range(edits):
            parts[rng.randrange(len(parts))] = rng.choice(words)
        return " ".join(parts)

    base, line = prose(120), prose(30)
    texts = [base, base, base.upper(), None, "", " \n\t ", "one", "one", "two words", "a" * 400, "ab " * 200]
    texts += [edited(base, n) for n in (1, 1, 2, 3, 4, 5, 8, 12, 20)]
    texts += [prose(60) + "\n" + line + "\n" + prose(40) for _ in range(12)]
    texts += [edited(line, 1) + "\n" + prose(50), line + "\n" + line, "x\r\n" + line + "\n\n"]
    texts += [" ".join([edited(base, 1)] * 40)]
    return {10 * i + 3: x for i, x in enumerate(texts)}


def frame(spark, docs):
    """Documents with an extra column whose name operators use themselves."""
    return spark.createDataFrame([(i, x, i % 3) for i, x in docs.items()], "doc_id long, text string, n_bytes long")


def shingle_set(text, size=5):
    words = WORD.findall(lower(text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def groups(sets):
    """Smallest key reachable over links of similarity 0.75, by comparing all."""
    label = {x: x for x in sets}
    keys = sorted(x for x in sets if sets[x])
    changed = True
    links = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1:]
             if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def repeat_counts(text):
    """Words in three-word windows found twice, and lines that repeat."""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(covered), len(lines) - len(set(lines))
