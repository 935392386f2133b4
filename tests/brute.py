"""Plain-Python versions of the recommenders, written from their
definitions, for checking the Spark jobs on small inputs."""

from __future__ import annotations

import math
from collections import defaultdict


def cosine_users(r: dict) -> dict:
    """r: {user: {movie: rating}} -> {(u, v): sim} for sim > 0."""
    norms = {u: math.sqrt(sum(x * x for x in m.values())) for u, m in r.items()}
    out = {}
    for u in r:
        for v in r:
            if u == v:
                continue
            dot = sum(x * r[v].get(i, 0) for i, x in r[u].items()
                      if x > 0 and r[v].get(i, 0) > 0)
            if dot > 0:
                out[(u, v)] = dot / (norms[u] * norms[v])
    return out


def walk_order(u, r, sims):
    others = [v for v in r if v != u]
    return sorted(others, key=lambda v: (-round(sims.get((u, v), 0.0), 9), -v))


def user_based(r: dict, sims: dict, top_n: int = 20) -> dict:
    out = {}
    for u in r:
        firsts, cands = {}, []
        for p, v in enumerate(walk_order(u, r, sims), start=1):
            for i, x in r[v].items():
                if x == 5 and r[u].get(i, 0) <= 0:
                    cands.append((i, p))
                    firsts.setdefault(i, p)
        if not firsts or top_n <= 0:
            continue
        ordered = sorted(firsts.values())
        cutoff = ordered[top_n - 1] if len(ordered) >= top_n else math.inf
        score = defaultdict(float)
        for i, p in cands:
            if p <= cutoff:
                score[i] += 1.0 / (1 + p)
        ranked = sorted(score, key=lambda i: (-round(score[i], 9), firsts[i], i))
        out[u] = [(i, round(score[i], 9)) for i in ranked[:top_n]]
    return out


def user_based_with_seen(r: dict, sims: dict, top_n: int = 20) -> dict:
    out = {}
    for u in r:
        firsts = {}
        for p, v in enumerate(walk_order(u, r, sims), start=1):
            for i, x in r[v].items():
                if x > 0:
                    firsts.setdefault(i, p)
        ranked = sorted(firsts, key=lambda i: (firsts[i], i))[:top_n]
        if ranked:
            out[u] = [(i, firsts[i]) for i in ranked]
    return out


def item_based(r: dict, features: dict, item_sims: dict, min_seed: int,
               drop_seen: bool, top_n: int = 20) -> dict:
    out = {}
    for u, rated in r.items():
        liked = sorted(i for i, x in rated.items() if x >= min_seed)
        if not liked:
            continue
        seed = liked[0]
        cands = [i for i in features
                 if not (drop_seen and rated.get(i, 0) > 0)]
        score = {i: round(item_sims.get((seed, i), 0.0), 9) for i in cands}
        ranked = sorted(cands, key=lambda i: (-score[i], _desc(i)))[:top_n]
        if ranked:
            out[u] = [(i, seed, score[i]) for i in ranked]
    return out


class _desc(str):
    """Sort key that orders strings in reverse."""

    def __lt__(self, other):
        return str.__gt__(self, other)


def cosine_items(features: dict) -> dict:
    out = {}
    for a, ga in features.items():
        for b, gb in features.items():
            if a != b and ga and gb:
                s = len(set(ga) & set(gb)) / math.sqrt(len(ga) * len(gb))
                if s > 0:
                    out[(a, b)] = s
    return out
