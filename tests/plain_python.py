"""Plain-Python versions of the jobs' rules, used only to check the Spark jobs.

They are deliberately naive: a recursive-descent parser that builds the
expression tree, tree evaluation in float32/float64, and brute-force
cosine ranking over the whole vocabulary.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

WS = " \t\n\r\f\x0b"


class ParseError(Exception):
    pass


def _lex(text: str) -> list[str]:
    out = []
    i = 0
    while i < len(text):
        ch = text[i]
        if ch in WS:
            i += 1
            continue
        m = re.match(r"[A-Za-z0-9_]+", text[i:])
        if m:
            out.append(m.group(0))
            i += len(m.group(0))
            continue
        out.append(ch)
        i += 1
    return out


def parse(text: str | None):
    """Tree: ("w", word) | ("+", l, r) | ("-", l, r); raises ParseError."""
    if text is None:
        raise ParseError("null")
    toks = _lex(text)
    pos = 0

    def word(t):
        return re.fullmatch(r"[A-Za-z0-9_]+", t) is not None

    def factor():
        nonlocal pos
        if pos < len(toks) and word(toks[pos]):
            pos += 1
            return ("w", toks[pos - 1])
        if pos < len(toks) and toks[pos] == "(":
            pos += 1
            e = expr()
            if pos < len(toks) and toks[pos] == ")":
                pos += 1
                return e
        raise ParseError(text)

    def expr():
        nonlocal pos
        left = factor()
        while pos < len(toks) and toks[pos] in "+-" and len(toks[pos]) == 1:
            op = toks[pos]
            pos += 1
            left = (op, left, factor())
        return left

    tree = expr()
    if pos != len(toks):
        raise ParseError(text)
    return tree


def signed_terms(tree, sign: int = 1) -> list[tuple[str, int]]:
    """Leaves in text order with their signs (iterative: trees can be deep)."""
    out = []
    stack = [(tree, sign)]
    while stack:
        node, s = stack.pop()
        if node[0] == "w":
            out.append((node[1], s))
            continue
        stack.append((node[2], s if node[0] == "+" else -s))
        stack.append((node[1], s))
    return out


def round6(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def cosine_all(query: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    q = query.astype(np.float64)
    m = matrix.astype(np.float64)
    qn = np.sqrt(q @ q)
    mn = np.sqrt(np.einsum("ij,ij->i", m, m))
    dots = m @ q
    denom = qn * mn
    return np.divide(dots, denom, out=np.zeros_like(dots), where=denom != 0.0)


def rank(words: list[str], sims: np.ndarray, k: int, exclude: str | None = None, skip_best: bool = False):
    """[(rank, word, sim)] by rounded similarity desc, then word."""
    pairs = [(round6(float(s)), w, float(s)) for w, s in zip(words, sims) if w != exclude]
    pairs.sort(key=lambda p: (-p[0], p[1]))
    if skip_best:
        pairs = pairs[1:]
    return [(i + 1, w, s) for i, (_, w, s) in enumerate(pairs[:k])]


def java_split_tokens(text: str | None) -> list[str] | None:
    """Tokens by the trainer's rules: lower, strip symbols, split(" ")."""
    if text is None:
        return None
    clean = re.sub(r"[^a-z0-9 \t\n\x0b\f\r]", "", text.lower())
    if clean == "":
        return [""]
    parts = clean.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts
