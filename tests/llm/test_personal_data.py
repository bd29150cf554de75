import re

import pytest

from roadlens.llm.personal_data import find_spans, luhn, mask_personal_data, mod97, personal_data
from tests.llm.conftest import TEXT_ROWS

# Every address, number and key below is made up for these tests.
TEXTS = [
    "mail a.b@mail.example.com, or x@y or @z.com b@c.d@e.f.g a@b_c.d",
    "a@b.c_x@d.com ..@a.b-c",
    "hosts 10.0.0.1, 300.1.1.1, 1.2.3.4.5.6.7.8 and 001.02.3.0255",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 and 4111111111111111 5",
    "call +1 (555) 010-9999, +49 30 123 or +123456789012345678",
    "x" * 3000 + "@" + "y" * 3000,
    "1" * 5000 + " " + "." * 50,
]


def brute_force(text):
    """The plain patterns, each searched from the left."""
    out = []
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    out += [("email", *m.span()) for m in re.finditer(email, text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


@pytest.mark.parametrize("text", TEXTS)
def test_confirmed_spans_equal_the_plain_patterns(text):
    base = [(s["kind"], s["start"], s["end"]) for s in find_spans(text) if s["kind"] not in ("iban", "secret")]
    assert base == brute_force(text)


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")


def test_context_decides_on_secrets():
    value = "0a1b2c3d4e5f60718293a4b5"  # made up
    assert [s["kind"] for s in find_spans(f"password={value}")] == ["secret"]
    assert find_spans(f"commit {value}") == []


def test_long_secrets_are_found_whole():
    for value in ("0a1b2c3d" * 65, "Ab0/" * 400):  # made up
        assert [(s["start"], s["end"]) for s in find_spans(f"secret key = {value}.")] == [(13, 13 + len(value))]


def test_masking(documents):
    rows = [*TEXT_ROWS, (9, "to x@y.org and GB82 WEST 1234 5698 7654 32 OK")]
    out = {r.doc_id: r.text for r in mask_personal_data(documents(rows)).collect()}
    assert out[1] is None and out[5] == TEXT_ROWS[4][1]
    assert out[9] == "to <EMAIL> and <IBAN> OK"
    assert personal_data(documents([])).count() == 0
    assert personal_data(documents(TEXT_ROWS)).selectExpr("sum(size(spans)) n").first().n == 0
