"""Plain, slow versions of the operators' results, for comparison."""

from __future__ import annotations

import re
import string
from collections import defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, length=5):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def near_groups(rows):
    """{doc_id: (set size, smallest doc_id linked at 75 %)}"""
    sets = {doc: shingles(text) for doc, text in rows}
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = defaultdict(list)
    for doc, own in sets.items():
        for s in own:
            holders[s].append(doc)
    for doc, own in sets.items():
        for other in {o for s in own for o in holders[s] if o < doc}:
            common = len(own & sets[other])
            if 100 * common >= 75 * (len(own) + len(sets[other]) - common):
                a, b = sorted((find(doc), find(other)))
                root[b] = a
    return {doc: (len(own), find(doc)) for doc, own in sets.items()}


def repeated_bytes(rows, length=50):
    """{doc_id: kept bytes and number of removed runs} without the bytes of
    strings of ``length`` that also start in a document of smaller id."""
    first = {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i:i + length], doc)
    out = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < doc:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc] = (len(data), sum(gone), runs, kept)
    return out
