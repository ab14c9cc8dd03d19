"""Personal data against the plain rules written down one by one.  All data here is made up for the test."""

import hashlib
import random
import re
import time

from quantlake.llm import jobs
from quantlake.llm.jobs import span_list
from quantlake.llm.personal_data import find_spans, passes_luhn, passes_mod97, personal_data

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    return sorted((m.start(), list(RULES).index(kind), m.end()) for kind, rule in RULES.items()
                  for m in re.finditer(rule, text or "") if accepted(kind, m[0]))


def plain(text):
    return [(s.start, list(RULES).index(s.kind), s.stop) for s in find_spans(text) if s.plain]


def test_plain_rules_on_random_texts():
    r = random.Random(5)
    parts = ["a@b.c", "@", "@@", "x.%+", "é", " ", "-", ".", "+1", "+", "(", ")", "4111 1111 1111 1111", "4111111111111111",
             "10.0.0.1", "256.1.1.1", "1.2.3", "555-0100", "0", "7", "12345", "a-b.example.org", "\n", "𝄞"]
    for _ in range(20000):
        text = "".join(r.choices(parts, k=r.randint(1, 12)))
        assert plain(text) == expected(text), text


def found(text):
    return [(s.kind, text[s.start:s.stop]) for s in find_spans(text)]


def test_numbers_that_stand_together_are_told_apart():
    assert found("to +1 (826) 555-0181 190.137.223.204 and") == [("phone", "+1 (826) 555-0181"), ("ip", "190.137.223.204")]
    assert found("x 4111111111111111 5500005555555559 y") == [("card", "4111111111111111"), ("card", "5500005555555559")]
    assert found("555-0123 4111 1111 1111 1111") == [("card", "4111 1111 1111 1111")]


def test_checksums_and_context_decide():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod97("GB82 WEST 1234 5698 7654 32") and not passes_mod97("GB82 WEST 1234 5698 7654 33")
    assert found("Pay to GB82 WEST 1234 5698 7654 32.") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found("Call (555) 555-0123 today") == [("phone", "(555) 555-0123")]
    assert found("Order (555) 555-0123 today") == found("It was (555) 555-0123 today") == []
    assert found("Her social security number is 123-45-6789") == [("ssn", "123-45-6789")] and found("123-45-6789") == []


def test_further_spans_never_overlap():
    r = random.Random(6)
    parts = ["call ", "card ", "+49 30 1234567", " ", "4111111111111111", "5500-0055-5555-5559", "(030) 123-4567", "123-45-6789", "1.2.3.4", "9"]
    for _ in range(5000):
        spans = find_spans("".join(r.choices(parts, k=8)))
        for s in spans:
            assert s.plain or not any(t is not s and t.start < s.stop and s.start < t.stop for t in spans)


def test_time_grows_with_the_text():
    start = time.monotonic()
    for piece in ("a", "1", "1.", "1 ", "+1 ", "a@", "(", "1-", "A1", "GB82 ", "@a.", "4111 1111 1111 1111 "):
        find_spans(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 60


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "é a@b.example 10.0.0.1", "x"), (3, "é a@b.example 10.0.0.1", "x"), (None, "+12 345 678 901", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = personal_data(docs).select("doc_id", span_list("spans")).collect()
    assert sorted(map(tuple, out), key=str) == [
        (1, ""), (2, ""), (3, "email:2:13,ip:14:22"), (3, "email:2:13,ip:14:22"), (None, "phone:0:15")]
    assert personal_data(docs.limit(0)).count() == 0


def test_counts_and_digest_of_the_plain_spans(spark, tmp_path):
    texts = ["a@b.example, c@d.example at 10.0.0.1", "card 4111 1111 1111 1111, +1 (826) 555-0181 190.137.223.204", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.personal_data(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        want = [(list(RULES)[kind], start, stop) for start, kind, stop in expected(text)]
        assert [rows[i][f"n_{kind}"] for kind in RULES] == [sum(w[0] == kind for w in want) for kind in RULES]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
    assert rows[1].spans == "card:5:24,phone:26:43,ip:44:59"
