"""Findings of the known forms against Python's regular expressions, and identifiers found by their surroundings."""

from __future__ import annotations

import hashlib
import random
import re

from inboxlens.llm import personal_data

SCHEMA = "doc_id bigint, text string, spans string"


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_findings(text):
    text = text or ""
    digits = lambda v: re.sub("[^0-9]", "", v)
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in forms.items() for m in re.finditer(p, text) if ok(m[0])]


def made_up():
    """Invented addresses, numbers and near misses of them."""
    rng = random.Random(8)
    bits = "a.b@c.d x@y z@ @q.r 4111111111111111 4111-1111 1111 1111 +1 (555) 010-9999 + 1.2.3.4 300.1.2.3 1.2.3.4.5 001.02.3.4 é 😀 a%b@x.y@z.w 12 - . ( ) 7".split()
    texts = [None, "", "a" * 50_000, "1" * 40_000, "1 " * 20_000, "a@b.c" * 500, "+1" * 3000, "1.2.3.4" * 900]
    return texts + ["".join(rng.choice(bits) + rng.choice(["", " ", " ", "\n"]) for _ in range(rng.randint(1, 40))) for _ in range(400)]


def test_known_forms_match_python(spark):
    texts = made_up()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in personal_data.findings_report(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = plain_findings(text)
        assert [s for s in rows[i].spans.split(",") if s and not s.startswith("other")] == want, text[:300]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert rows[i].n_email == sum(s.startswith("email") for s in want)


def test_identifiers_are_found_by_their_surroundings(spark):
    # Invented prose: addresses and secrets stand behind the same words, version numbers never do.
    rng = random.Random(9)
    rows = []
    for i in range(300):
        word = rng.choice(["write", "reach", "contact"])
        secret = f"key={rng.getrandbits(64):x}1"
        kind = i % 3
        token = [f"someone{i}@mail.example", secret, "10.20.30.40"][kind]
        rows.append((i, f"please {word} {token} today, see release v2024.10.{i % 7} of the tool", str(kind)))
    docs = spark.createDataFrame(rows, SCHEMA)
    for r in personal_data.redacted_documents(docs).collect():
        assert re.fullmatch(r"please \w+ <(email|ip|other)> today, see release v2024.10.\d of the tool", r.text), r.text
    assert personal_data.redacted_documents(docs).columns == docs.columns


def test_numbers_are_found_by_their_surroundings(spark):
    # Invented numbers: identifiers stand where addresses do; dates, order numbers and failed card numbers identify nobody.
    rng = random.Random(10)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = []
    for i in range(400):
        card = digits(16)
        while luhn(card):
            card = digits(16)
        token = [f"someone{i}@mail.example", f"{digits(3)}-{digits(2)}-{digits(4)}", digits(8), card][i % 4]
        date, order = f"2024-{rng.randint(10, 12)}-{rng.randint(10, 28)}", digits(10)
        rows.append((i, f"please {rng.choice(['write', 'reach', 'contact'])} {token} since {date} about order {order} again", card))
    redacted = {r.doc_id: r.text for r in personal_data.redacted_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, card in rows:
        found = ["<email>", "<other>", "<other>", card][i % 4]
        words = text.split()
        assert redacted[i] == " ".join([*words[:2], found, *words[3:]])


def test_empty_table(spark):
    assert personal_data.findings_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_many_findings_in_one_text(spark):
    # Addresses made up for this test.
    text = "; ".join(f"10.0.{i // 256 % 256}.{i % 256}" for i in range(60000))
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    report = {r.doc_id: r for r in personal_data.findings_report(docs).collect()}
    places = [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9.]+", text)]
    assert (report[1].n_ip, report[1].spans) == (60000, ",".join(places))
    redacted = {r.doc_id: r.text for r in personal_data.redacted_documents(docs).collect()}
    assert redacted == {1: "; ".join(["<ip>"] * 60000), 2: None}
