"""Find personal data and credentials in texts by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers are told by their form.
Anything else that looks like an identifier is a candidate on which simple labelers vote: a
regular expression, a gazetteer of words that announce credentials, and the punctuation
around it.  Expectation-maximisation estimates how far each labeler can be trusted from how
they agree over the whole corpus, and a logistic classifier trained on the outcome decides.
Whatever follows a word that announces a credential or personal number is a candidate too,
however short; such values vary too much to learn their looks, so the weighed votes decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.frames import with_text_columns
from clickloom.llm.words import text_slices

#: Kinds of spans in order of preference; the last is the classifier's.
KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind: string, start: long, end: long>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: What may be an identifier: a long run of letters and digits that holds both.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{12,}+=*")
#: Forms that credentials have: hexadecimal of at least 32 places, or a short prefix and a long key.
_KEY_FORM = re.compile(r"(?:[0-9a-fA-F]{32,}|[A-Za-z]{2,6}[_-][A-Za-z0-9_-]{16,})=*")
#: Words that announce a credential or a personal number.
ANNOUNCING = frozenset("token secret password passwd pwd apikey api_key key auth bearer credential login account iban passport ssn".split())
_WORD = re.compile(r"[A-Za-z_]+")
_GAP = r"""[\s"'`:=#(]{1,8}"""
#: An announcing word, what may stand between, and the value: groups of digits, an IBAN in groups, or anything up to a blank.
_ANNOUNCED = re.compile(
    rf"(?<![a-z0-9])({'|'.join(sorted(ANNOUNCING, key=len, reverse=True))})((?:{_GAP}(?:number|no\.?|nr\.?|id|is|was)(?![a-z0-9])){{0,2}}{_GAP})"
    r"""([0-9]{2,}+(?:[ -][0-9]{2,}+)+(?![a-z0-9])|(?-i:[A-Z]{2}[0-9]{2}(?:[ -][A-Z0-9]{4}){2,7}(?:[ -][A-Z0-9]{1,3})?(?![A-Za-z0-9]))|[^\s"'`<>(),;]++)""",
    re.ASCII | re.IGNORECASE,
)
#: Usual values of announced numbers, without blanks and hyphens, and of all other credentials.
_USUAL = {
    "ssn": re.compile(r"[0-9]{9}"), "account": re.compile(r"[0-9]{6,18}"), "passport": re.compile(r"(?=.*[0-9]{2})[A-Za-z0-9]{6,9}"),
    "iban": re.compile(r"[A-Za-z]{2}[0-9]{2}[A-Za-z0-9]{11,30}"), **dict.fromkeys(("password", "passwd", "pwd"), re.compile(r".{4,}")),
}
_USUAL_KEY = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z]).{8,}")


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans told by form alone, by start and then kind, in code points."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(free, at + 1))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    found.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _luhn(digits: str) -> bool:
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def candidates(text: str) -> Iterator[tuple[int, int, tuple[int, ...], tuple[int, ...]]]:
    """Start, end, votes and features of each possible identifier.

    A vote is 1 for a credential, 0 against, and -1 when the labeler has no opinion.
    """
    if not _DIGIT.search(text):
        return
    for m in _CANDIDATE.finditer(text):
        own = m[0]
        digits = sum("0" <= c <= "9" for c in own)
        if not digits or digits == len(own):
            continue
        start, end = m.span()
        before = text[max(0, start - 40) : start]
        near = {w.lower() for w in _WORD.findall(before)}
        form = 1 if _KEY_FORM.fullmatch(own) else 0 if digits <= 2 else -1
        announced = 1 if near & ANNOUNCING else 0
        lead = before.rstrip(" ")[-1:]
        quoted = before[-1:] in ("'", '"') and text[end : end + 1] == before[-1:]
        around = 1 if quoted or lead in ("=", ":") else 0
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(own, own[1:]))
        features = (min(4, len(own) // 10), min(4, 5 * digits // len(own)), min(4, 8 * changes // len(own)), int(quoted), announced)
        yield start, end, (form, announced, around), features


def announced_values(text: str) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """Start, end and votes (1 for, 0 against) of each value that follows an announcing word."""
    m = _ANNOUNCED.search(text)
    while m:
        value = m[3].rstrip(".:?")
        if value:
            plain = value.replace(" ", "").replace("-", "")
            digits = sum("0" <= c <= "9" for c in plain)
            form = int(digits >= 6 or 0 < digits < len(plain))
            usual = int(bool(_USUAL.get(m[1].lower(), _USUAL_KEY).fullmatch(plain)))
            around = int(any(c in m[2] for c in ":=\"'`"))
            yield m.start(3), m.start(3) + len(value), (form, usual, around)
        # A plain word may announce a value itself.
        m = _ANNOUNCED.search(text, m.start(3) if value.isalpha() else m.end())


@dataclass
class SpanClassifier:
    """Weights of the final decision; without weights no long run is accepted.

    ``announced`` holds the reliabilities of the votes on announced values.
    """

    weights: np.ndarray | None
    reliability: np.ndarray | None = None
    announced: np.ndarray = field(default_factory=lambda: np.full((3, 2), 0.8))

    def accepts_announced(self, votes: tuple[int, ...]) -> bool:
        """Whether the votes speak for a credential, taking both answers as equally likely before."""
        return sum(np.log(yes / (1 - no)) if v else np.log((1 - yes) / no) for v, (no, yes) in zip(votes, self.announced)) > 0

    def accepts(self, features: tuple[int, ...]) -> bool:
        return self.weights is not None and float(_design(np.array([features])) @ self.weights) > 0


def _design(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features / np.array([4, 4, 4, 1, 1])])


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 200, assumed: float = 5) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each vote pattern means a credential, and the labelers' reliabilities.

    reliability[labeler, truth] is the chance of a right vote.  Labelers start as better than
    chance, which settles which of the two classes is which; ``assumed`` votes, four of five of
    them right, are counted in with each.
    """
    right, prior = np.full((votes.shape[1], 2), 0.8), 0.5
    for _ in range(rounds):
        yes, no = np.log(prior), np.log(1 - prior)
        yes = yes + np.where(votes == 1, np.log(right[:, 1]), np.where(votes == 0, np.log(1 - right[:, 1]), 0)).sum(axis=1)
        no = no + np.where(votes == 0, np.log(right[:, 0]), np.where(votes == 1, np.log(1 - right[:, 0]), 0)).sum(axis=1)
        chance = 1 / (1 + np.exp(np.clip(no - yes, -500, 500)))
        prior = (chance @ counts + 1) / (counts.sum() + 2)
        for truth, weight in ((1, chance * counts), (0, (1 - chance) * counts)):
            # The assumed votes keep the estimates off 0 and 1.
            right[:, truth] = np.clip((weight @ (votes == truth) + 0.8 * assumed) / (weight @ (votes >= 0) + assumed), 0.05, 0.999)
    return chance, right


def train_classifier(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Learn which candidates are credentials from votes over all documents, without labels."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from collections import Counter

        seen: Counter = Counter()
        for batch in batches:
            for _, data, offsets in text_slices(batch, text):
                whole = data.tobytes()
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = whole[a:b].decode()
                    seen.update((*v, *f) for _, _, v, f in candidates(own))
                    seen.update(v for _, _, v in announced_values(own))
        yield pa.RecordBatch.from_arrays([pa.array([list(k) for k in seen], pa.list_(pa.int32())), pa.array(list(seen.values()), pa.int64())], ["pattern", "n"])

    # Votes and features have few values each, so there are few patterns however many texts.
    rows = docs.select(f"`{text}`").mapInArrow(count, "pattern array<int>, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    named, rows = [r for r in rows if len(r["pattern"]) == 3], [r for r in rows if len(r["pattern"]) > 3]
    classifier = SpanClassifier(None)
    if named:
        # Most announcing words precede plain words, so real values are too few to judge the votes by alone.
        counts = np.array([r["n"] for r in named], dtype=float)
        classifier.announced = estimate(np.array([r["pattern"] for r in named]), counts, assumed=max(5, counts.sum()))[1]
    if not rows:
        return classifier
    patterns, counts = np.array([r["pattern"] for r in rows]), np.array([r["n"] for r in rows], dtype=float)
    chance, right = estimate(patterns[:, :3], counts)
    x, share, weights = _design(patterns[:, 3:]), counts / counts.sum(), np.zeros(6)
    for _ in range(3000):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= 0.6 * (x.T @ (share * (p - chance)) + 1e-3 * weights)
    return SpanClassifier(weights, right, classifier.announced)


def all_spans(text: str, classifier: SpanClassifier) -> list[tuple[str, int, int]]:
    """Spans told by form, and accepted candidates that lie in none of them."""
    base = base_spans(text)
    found = {(a, b) for a, b, _, f in candidates(text) if classifier.accepts(f)} | {(a, b) for a, b, v in announced_values(text) if classifier.accepts_announced(v)}
    more, done = [], 0
    for a, b in sorted(found, key=lambda s: (s[0], -s[1])):
        if b > done and not any(s <= a and b <= e for _, s, e in base):
            more.append(("secret", a, b))
            done = b
    return sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0]))) if more else base


def _each_text(data: np.ndarray, offsets: np.ndarray) -> Iterator[str]:
    whole = data.tobytes()
    return (whole[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier, text: str = "text") -> DataFrame:
    """Add pii_spans: kind, start and end (code points, end exclusive) of each span, in order.

    Spans of different kinds may overlap.  A null or empty text has none.  An input column
    named pii_spans is replaced.
    """

    def step(_: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in all_spans(t, classifier)] for t in _each_text(data, offsets)]
        return [pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]

    return with_text_columns(docs, text, f"pii_spans {SPANS}", lambda: step)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by the first one's kind."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame, classifier: SpanClassifier, text: str = "text") -> DataFrame:
    """The same documents and columns with personal data masked in the text; null stays null."""

    def step(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        there = rows.column(rows.schema.get_field_index(text)).is_valid().to_pylist()
        return [pa.array([masked(t, all_spans(t, classifier)) if ok else None for ok, t in zip(there, _each_text(data, offsets))], pa.string())]

    return with_text_columns(docs, text, f"`{text}` string", lambda: step).select(*[f"`{c}`" for c in docs.columns])
