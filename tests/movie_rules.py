"""A plain-Python statement of the movie loader and search rules, for tests.

It walks the landings one element at a time, which is only practical on the
small test tables, and gives the expected rows the Spark queries must match.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import regex

TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*")
NUMERIC = regex.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
ABSENT = object()
FIELDS = ("title", "year", "genre", "director", "rating", "description")
TEXT_FIELDS = ("title", "director", "description")


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int | float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def scalar_text(v):
    return v if isinstance(v, str) else json.dumps(v)


class Reject(Exception):
    pass


def _text(v):
    if v is ABSENT or v is None:
        return None
    if kind(v) in ("object", "array"):
        raise Reject
    return scalar_text(v)


def _number(v):
    """Exact decimal of a number or numeric string, else Reject."""
    k = kind(v)
    if k == "number":
        if isinstance(v, float) and not math.isfinite(v):
            return v
        return decimal.Decimal(repr(v)) if isinstance(v, float) else decimal.Decimal(v)
    if k == "string":
        s = v.strip()
        if NUMERIC.fullmatch(s):
            return decimal.Decimal(s)
    raise Reject


def _year(v):
    if v is ABSENT or v is None:
        return None
    d = _number(v)
    if isinstance(d, float):
        raise Reject
    t = int(d)  # truncates toward zero
    if not -(2**31) <= t <= 2**31 - 1:
        raise Reject
    return t


def _rating(v):
    if v is ABSENT or v is None:
        return None
    d = _number(v)
    with np.errstate(over="ignore"):
        f = np.float32(float(d))
    if not np.isfinite(f):
        raise Reject
    return float(f)


def _genre(v):
    if v is ABSENT or v is None:
        return None
    k = kind(v)
    if k == "object":
        raise Reject
    if k == "array":
        if any(kind(x) in ("object", "array") for x in v):
            raise Reject
        return [scalar_text(x) for x in v if x is not None]
    return [scalar_text(v)]


def map_element(e):
    """``(rejected, fields)``; fields are all None when rejected."""
    if not isinstance(e, dict):
        return True, dict.fromkeys(FIELDS)
    try:
        out = {
            "title": _text(e.get("title", ABSENT)),
            "director": _text(e.get("director", ABSENT)),
            "description": _text(e.get("description", ABSENT)),
            "year": _year(e.get("year", ABSENT)),
            "rating": _rating(e.get("rating", ABSENT)),
            "genre": _genre(e.get("genre", ABSENT)),
        }
    except (Reject, decimal.InvalidOperation, OverflowError, ValueError):
        return True, dict.fromkeys(FIELDS)
    return False, out


def tokens(s: str | None) -> list[str]:
    return [] if s is None else TOKEN.findall(s.lower())


def landings(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/movie_batches.parquet").to_pylist()


def parse_body(body: str):
    try:
        arr = json.loads(body)
    except ValueError:
        return None
    return arr if isinstance(arr, list) else None


def current(rows: list[dict]) -> list[dict]:
    best = {}
    for r in rows:
        k = r["object_key"]
        if k not in best or (r["landed_at"], r["batch_id"]) > (best[k]["landed_at"], best[k]["batch_id"]):
            best[k] = r
    return sorted(best.values(), key=lambda r: r["object_key"].encode("utf-8"))


def loaded(folder: str) -> tuple[list[dict], list[dict]]:
    """(documents, rejects) of the current landings, each with ``_id``."""
    return load(landings(folder))


def load(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    docs, rejects = [], []
    next_id = 1
    for r in current(rows):
        for position, e in enumerate(parse_body(r["body"]) or [], start=1):
            rejected, fields = map_element(e)
            if rejected:
                title = e.get("title") if isinstance(e, dict) else None
                rejects.append({"_id": next_id, "label": title if isinstance(title, str) else "Unknown", "_source": e})
            else:
                docs.append({"_id": next_id, **fields, "_source": e, "at": (r["object_key"], position)})
            next_id += 1
    return docs, rejects


def postings(docs: list[dict]) -> list[tuple]:
    out = []
    for d in docs:
        for f in TEXT_FIELDS:
            toks = tokens(d[f])
            for term, tf in Counter(toks).items():
                out.append((f, term, d["_id"], tf, len(toks)))
    return out


def field_stats(docs: list[dict]) -> dict[str, tuple[int, int]]:
    stats = {}
    for f in TEXT_FIELDS:
        lens = [len(tokens(d[f])) for d in docs]
        stats[f] = (sum(1 for n in lens if n > 0), sum(lens))
    return stats


def bm25(docs: list[dict], field: str, text: str) -> list[tuple[int, float]]:
    """``(_id, score)`` of every hit, best first."""
    n_docs, n_tokens = field_stats(docs)[field]
    avgdl = n_tokens / n_docs
    per_doc = {d["_id"]: Counter(tokens(d[field])) for d in docs}
    df = defaultdict(int)
    for c in per_doc.values():
        for t in c:
            df[t] += 1
    terms = set(tokens(text))
    hits = []
    for _id, c in per_doc.items():
        dl = sum(c.values())
        score, hit = 0.0, False
        for t in sorted(terms):
            if t in c:
                hit = True
                idf = math.log(1 + (n_docs - df[t] + 0.5) / (df[t] + 0.5))
                tf = c[t]
                score += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))
        if hit:
            hits.append((_id, round(score, 6)))
    return sorted(hits, key=lambda h: (-h[1], h[0]))


def versions(folder: str) -> list[tuple]:
    """``(published_at, documents, rejects)`` of the versions a monthly loader publishes."""
    rows, out = landings(folder), []
    months = sorted({(r["landed_at"].year, r["landed_at"].month) for r in rows})
    for year, month in months:
        run = dt.datetime(year + month // 12, month % 12 + 1, 1)
        landed = [r for r in rows if r["landed_at"] < run]
        if all(parse_body(r["body"]) is not None for r in current(landed)):
            out.append((run, *load(landed)))
    return out


def passes(doc: dict, request: dict) -> bool:
    """Whether a document passes a request's filters."""
    year, low, high = doc["year"], request["year_from"], request["year_to"]
    rating, least = doc["rating"], request["min_rating"]
    return (
        (request["genre"] is None or request["genre"] in (doc["genre"] or []))
        and (low is None or (year is not None and year >= low))
        and (high is None or (year is not None and year <= high))
        and (least is None or (rating is not None and rating >= float(np.float32(least))))
    )


def answer(docs: list[dict], request: dict, known: dict) -> list[tuple[int, float]]:
    """The first k passing hits of a request; ``known`` remembers the hits of texts."""
    if request["field"] not in TEXT_FIELDS or not tokens(request["query_text"]):
        return []
    text = request["field"], tuple(sorted(set(tokens(request["query_text"]))))
    if text not in known:
        known[text] = bm25(docs, text[0], " ".join(text[1]))
    by_id = {d["_id"]: d for d in docs}
    return [h for h in known[text] if passes(by_id[h[0]], request)][: max(request["k"], 0)]
