"""Checks the search for personal data; all names, numbers and addresses are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from lakecurate.llm import personal_data
from lakecurate.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def direct(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            out.append((kind, m.start(), m.end(), m[0]))
    return out


def spans(df):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(df).collect()}


def test_known_formats_equal_direct_search(spark):
    rng = random.Random(6)
    parts = ["a.b@c.de", "x@y", "@", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0255.1.1.001", "256.1.1.1", "+1 (212) 555-0100", "+1--", "é🙂"]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "4111  1111", " ", "-", ".", "7", "12", "+", "a@b.c@d.e", "\n", "word ", "6011000990139424"]
    texts = [None, "", "9" * 5000, "a" * 50_000 + "@", "a.b@" * 3000, "1." * 5000, "x@y" + ".z" * 20_000, "+1" + "-" * 9000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(600)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = spans(df)
    for i, t in enumerate(texts):
        assert [s for s in got[i] if s[0] != "identifier"] == direct(t), repr((t or "")[:200])


def test_contexts_reveal_new_identifiers(spark):
    rows = [(i, f"note {i}: please contact user{i}@mail.example or wait") for i in range(20)]
    rows += [(100, "so please contact HB-99-12345 today"), (101, "model number HB-11-22222 is sold"), (102, "see order 123456789")]
    rows += [(200 + i, f"their order 55500{i}77") for i in range(20)] + [(None, None)]
    got = spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got[100] == [("identifier", 18, 29, "HB-99-12345")]
    assert not got[101] and not got[102] and not got[205] and not got[None]


def test_planted_identifiers_are_found_in_many_forms(spark):
    rng = random.Random(9)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    # Made-up numbers: national phone numbers, bank accounts in groups, short document numbers.
    forms = {
        "my phone number is": (lambda: f"+{rng.randint(20, 99)} {digits(9)}", lambda: f"555 {digits(3)} {digits(4)}"),
        "write to": (lambda: f"p{digits(4)}@mail.example", lambda: f"user-{digits(3)}"),
        "payment goes to": (lambda: f"q{digits(5)}@bank.example", lambda: f"GB{digits(2)} NWBK {digits(4)} {digits(4)} {digits(2)}"),
    }
    rows, planted = [], {}
    for i in range(600):
        lead, (seed, other) = rng.choice(list(forms.items()))
        hidden = rng.random() < 0.3
        value = other() if hidden else seed()
        rows.append((i, f"{digits(2)} people came in {rng.randint(1900, 2030)}, {lead} {value} or room {digits(3)}."))
        if hidden:
            planted[i] = value
    # The second address has one word before it that is no address itself.
    rows += [(1000 + i, f"write to a{i}@mail.example or b{i}@mail.example") for i in range(30)] + [(2000, "write to c@mail.example or K-77")]
    got = {i: [s[3] for s in found if s[0] == "identifier"] for i, found in spans(spark.createDataFrame(rows, "doc_id long, text string")).items()}
    assert sum(got[i] == [v] for i, v in planted.items()) >= 0.9 * len(planted)
    assert not any(v for i, v in got.items() if i < 1000 and i not in planted)


def test_places_in_a_text_of_many_numbers(spark):
    text = "".join(f"{i} é " for i in range(20_000))
    df = spark.createDataFrame([(text,)], "text string").select(personal_data.placed_matches(F.col("text"), "[0-9]+").alias("m"))
    found = df.selectExpr("inline(m)").collect()
    assert [(r.start, r.end, r.value) for r in found] == [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", text)]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
