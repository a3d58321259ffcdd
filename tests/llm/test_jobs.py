"""Results of corpus jobs over stored tables with odd rows, against plain Python versions."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from clickloom.llm import jobs

WIDTH, WINDOW = 400, 10
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FORMS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]


def rows(frame, *columns):
    return Counter(tuple(r) for r in frame.select(*columns).collect())


def test_repeats(spark, odd_dir, documents):
    raw = [(key, text.encode()) for key, text in documents]
    seen = Counter(hash(t[i : i + WIDTH]) for _, t in raw for i in range(len(t) - WIDTH + 1))
    want = Counter()
    for key, t in raw:
        runs = []
        for i in range(len(t) - WIDTH + 1):
            if seen[hash(t[i : i + WIDTH])] > 1:
                if runs and i <= runs[-1][1]:
                    runs[-1][1] = i + WIDTH
                else:
                    runs.append([i, i + WIDTH])
        edges = [0, *(x for run in runs for x in run), len(t)]
        kept = b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2]))
        want[key, len(t), len(t) - len(kept), len(runs), digest(kept)] += 1
    assert rows(jobs.document_repeats(spark, odd_dir), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_benchmark_passages(spark, odd_dir, documents):
    words = lambda text: WORD.findall((text or "").translate(SMALL))
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect():
        own = words(item["text"])
        for i in range(max(1, len(own) - WINDOW + 1) if own else 0):
            windows[tuple(own[i : i + WINDOW])].add(item["item_id"])
    lengths = {len(w) for w in windows}
    want = Counter()
    for key, text in documents:
        own, hit, items = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if (found := windows.get(tuple(own[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    items |= found - {None}
        want[key, len(own), len(hit), len(items), digest(",".join(sorted(map(str, items)))), bool(hit)] += 1
    assert rows(jobs.benchmark_passages(spark, odd_dir), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def holds(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data(spark, odd_dir, documents):
    want = Counter()
    for key, text in documents:
        spans = [(m.start(), n, kind, m.end()) for n, (kind, form) in enumerate(FORMS.items()) for m in form.finditer(text) if holds(kind, m[0])]
        counts = Counter(kind for _, _, kind, _ in spans)
        want[key, *(counts[k] for k in FORMS), digest(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans)))] += 1
    assert rows(jobs.document_personal_data(spark, odd_dir), "doc_id", *(f"n_{k}" for k in FORMS), "base_sha256") == want


def test_probabilities(spark, odd_dir, documents):
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", text.translate(SMALL)), None]
    held = lambda key: zlib.crc32(str(key).encode()) % 7 == 2
    counts = Counter(t for key, text in documents if key is not None and not held(key) for t in tokens(text))
    total = sum(counts.values())
    want = sorted(
        (key, held(key), len(own), sum(counts[t] > 0 for t in own), total, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        for key, own in ((key, tokens(text)) for key, text in documents if key is not None)
    )
    found = jobs.document_probabilities(spark, odd_dir).where("doc_id is not null")
    got = sorted(tuple(r) for r in found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score").collect())
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])
