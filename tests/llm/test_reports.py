"""Corpus reports against brute-force versions, on the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from mdengine.llm import reports

SPACE = re.compile(r"[\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(odd_dir):
    return pq.read_table(f"{odd_dir}/documents.parquet", columns=["doc_id", "text"]).to_pylist()


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds


def result(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_text_scores(spark, odd_dir, docs):
    tokens = [[*words((d["text"] or "").translate(UPPER)), None] for d in docs]
    seen = Counter(t for d, row in zip(docs, tokens) if fold(d["doc_id"], 10) for t in row)
    total = sum(seen.values())
    log = lambda t: math.log10((seen[t] + 0.1) / (total + 0.1 * (len(seen) + 1)))
    want = Counter((d["doc_id"], fold(d["doc_id"], 10) == 0, len(row), sum(seen[t] > 0 for t in row), total,
                    round(sum(map(log, row)), 4)) for d, row in zip(docs, tokens))
    got = reports.text_scores(spark, odd_dir)
    assert Counter((*r[:5], round(r[5], 4)) for r in got.collect()) == want
    assert got.filter("score is null or score > 0").count() == 0


def plain_finds(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    found = [(m.start(), nth, kind, m.end()) for nth, (kind, pattern, valid) in enumerate(kinds)
             for m in re.finditer(pattern, text) if valid(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data(spark, odd_dir, docs):
    want = Counter()
    for d in docs:
        found = plain_finds(d["text"] or "")
        kinds = Counter(kind for kind, _, _ in found)
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        want[d["doc_id"], *(kinds[k] for k in ("email", "ip", "card", "phone")), hashlib.sha256(written.encode()).hexdigest()] += 1
    assert result(reports.personal_data(spark, odd_dir), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == want


def test_nearest_vectors(spark, odd_dir):
    rows = [r for r in pq.read_table(f"{odd_dir}/embeddings.parquet").to_pylist()
            if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    ids = [r["vec_id"] for r in rows]
    if len(set(ids)) < len(ids):
        pytest.skip("an own row cannot be told from others of its id")
    grid = np.floor(64 * np.array([r["embedding"] for r in rows], np.float64)).astype(np.int64)
    want = Counter()
    for i, query in enumerate(ids):
        if query % 20 == 0:
            best = sorted((-int(s), other) for other, s in zip(ids, grid @ grid[i]) if other != query)[:20]
            want.update((query, rank, other, -score) for rank, (score, other) in enumerate(best, 1))
    assert result(reports.nearest_vectors(spark, odd_dir), "query_id", "rank", "vec_id", "score") == want


def test_near_duplicate_groups(spark, odd_dir, docs):
    def fingerprint(text):
        row = words((text or "").translate(UPPER))
        shingles = [" ".join(row[i:i + 4]) for i in range(max(1, len(row) - 3))] if row else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [fingerprint(d["text"]) for d in docs]
    distinct = sorted(set(prints))
    group = {p: p for p in distinct}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p
    for i, p in enumerate(distinct):
        for other in distinct[:i]:
            if (p ^ other).bit_count() <= 4:
                group[root(p)] = root(other)
    smallest = {}
    for d, p in zip(docs, prints):
        smallest[root(p)] = min(smallest.get(root(p), d["doc_id"]), d["doc_id"])
    want = Counter((d["doc_id"], f"{p:016x}", smallest[root(p)]) for d, p in zip(docs, prints))
    assert result(reports.near_duplicate_groups(spark, odd_dir), "doc_id", "fingerprint", "component_id") == want


def test_quality_verdicts(spark, odd_dir, docs):
    want = Counter()
    for d in docs:
        text = d["text"] or ""
        row = words(text)
        lines = [line for line in text.split("\n") if words(line)]
        windows = [tuple(row[i:i + 8]) for i in range(len(row) - 7)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        failed = len(row) < 20 or 100 * len(repeated) > 30 * len(row)
        want[d["doc_id"], len(row), sum(map(len, row)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
             len(repeated), failed] += 1
    got = reports.quality_verdicts(spark, odd_dir)
    assert result(got.drop("kept"), "*") == want
    assert got.filter("base_failed and kept").count() == 0


def test_url_verdicts(spark, odd_dir):
    want = Counter()
    for page in pq.read_table(f"{odd_dir}/pages.parquet", columns=["page_id", "url"]).to_pylist():
        _, found, rest = (page["url"] or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest, re.S).groups() if found else ("", "")
        host = host.translate(UPPER)
        fits = [(len(h + p), h + p, v) for h, p, v in reports.URL_RULES
                if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        want[page["page_id"], host, path, rule, verdict] += 1
    assert result(reports.url_verdicts(spark, odd_dir), "page_id", "host", "path", "rule", "verdict") == want
