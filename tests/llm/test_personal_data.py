"""Personal data spans against the plain patterns.  All addresses, numbers and keys are made up."""

import random
import re

from pyspark.sql import functions as F

from clickloom.llm.personal_data import KINDS, _luhn, base_spans, find_personal_data, mask_personal_data, train_classifier

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 12 <= len(digits(m[0])) <= 19 and _luhn(digits(m[0]))]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def test_luhn():
    assert _luhn("4111111111111111") and not _luhn("4111111111111112")


def test_base_spans_equal_the_patterns():
    rng = random.Random(4)
    parts = ["a", "@", ".", "b-", "1", "25", "0", "300", " ", "-", "+", "(", ")", "é", "\n", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "x.y@mail.example.com", "٣"]
    for _ in range(6000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert base_spans(text) == plain(text), text


def test_long_runs_take_linear_time():
    assert base_spans("7" * 200_000 + " " + "a" * 200_000 + "@" + "1." * 100_000) is not None


def test_credentials_are_learned_without_labels(spark):
    rng = random.Random(5)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    docs = [(i, f'some words token = "{key()}" more words') for i in range(40)]
    docs += [(100 + i, f"the chapter-{i}-of-part-two and mp3player{i}edition words") for i in range(40)]
    docs += [(200, None), (201, ""), (202, "mail me: x@y.example " * 3000), (203, "no data here")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("pii_spans", F.lit(1))
    classifier = train_classifier(frame)
    got = {r["doc_id"]: r["pii_spans"] for r in find_personal_data(frame, classifier).collect()}
    assert all("secret" in [s["kind"] for s in got[i]] for i in range(40))
    assert all(got[i] == [] for i in [*range(100, 140), 200, 201, 203]) and len(got[202]) == 3000
    masked = {r["doc_id"]: r for r in mask_personal_data(frame, classifier).collect()}
    assert masked[0]["text"] == 'some words token = "[SECRET]" more words' and masked[0]["pii_spans"] == 1
    assert masked[200]["text"] is None and masked[203]["text"] == "no data here"


def test_short_values_after_announcing_words_are_masked(spark):
    # Made-up values; the first five are of the usual forms.
    cases = [
        ("my password: hunter2 ok", "my password: [SECRET] ok"),
        ("SSN 123-45-6789, born", "SSN [SECRET], born"),
        ("passport no. C01X00T47.", "passport no. [SECRET]."),
        ("from account 12345678 to", "from account [SECRET] to"),
        ("IBAN DE89 3704 0044 0532 0130 00 please", "IBAN [SECRET] please"),
        ('{"password": "swordfish"}', '{"password": "[SECRET]"}'),
        ("login password is hunter2", "login password is [SECRET]"),
    ]
    plain = ["the key role of the account", "a password is required", "Key: points", "in his account 3 people", "passport control", "token " * 9, "key=" * 50_000]
    docs = [(i, t) for i, (t, _) in enumerate(cases)] + [(100 + i, t) for i, t in enumerate(plain[:-1] * 200 + plain[-1:])]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for learned in (frame, frame.where("doc_id >= 100"), frame.limit(0)):
        got = {r["doc_id"]: r["text"] for r in mask_personal_data(frame, train_classifier(learned)).collect()}
        assert [got[i] for i in range(len(cases))] == [want for _, want in cases]
        assert all(got[i] == t for i, t in docs[len(cases) : -1])


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(none, train_classifier(none)).count() == 0
