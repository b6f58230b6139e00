"""Plain-Python definitions used as the expected values of the Spark expressions."""

from __future__ import annotations

from collections import Counter


def frequency(s: str) -> float:
    c = Counter(s)
    n = len(s)
    if len(c) < 2:
        return 0.0
    s2 = sum(v * v for v in c.values())
    s3 = sum(v * v * v for v in c.values())
    return (n * s3 - s2 * s2) / (n * n)


def alternating(s: str) -> float:
    n = len(s)
    if n < 2:
        return 0.0
    m = n - 1
    u = sum(1 for a, b in zip(s, s[1:]) if ord(b) > ord(a))
    d = sum(1 for a, b in zip(s, s[1:]) if ord(b) < ord(a))
    return (m * (u - d) - (u + d) ** 2) / (m * m)


def periodicity(s: str) -> float:
    n = len(s)
    if n < 3:
        return 0.0
    return float(sum(n - len({(p % j, ch) for p, ch in enumerate(s)}) for j in range(2, n)))


def repetitions(s: str) -> float:
    n = len(s)
    if n < 3:
        return 0.0
    return float(sum(n - L + 1 - len({s[i:i + L] for i in range(n - L + 1)}) for L in range(2, n)))


def cleared(i, t):
    if i is None:
        return None
    if t in ("email", "login"):
        return i.split("@")[0]
    if t in ("idfa", "gaid"):
        return i.upper().replace("-", "")
    return i
