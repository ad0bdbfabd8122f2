"""Candidates of personal data in any case and of any length; all addresses and keys are made up for the test."""

import random

import pytest

from spark_defer.llm import personal_data

FINDER = personal_data.Finder()


@pytest.mark.parametrize("span", ["JOHN (AT) EXAMPLE.COM", "john at example.com", "john.doe [at] example [DOT] org"])
def test_written_out_addresses(span):
    text = f"please mail {span}, thanks"
    assert ("email", 12, 12 + len(span)) in personal_data.candidates(text)
    assert FINDER.spans([text])[0][1] == [("email", 12, 12 + len(span))]


def test_written_out_addresses_are_those_of_a_plain_search():
    draw = random.Random(1)
    parts = [" at ", "(at)", " [AT] ", " dot ", ".", " ", "at", "a", "bc", "x" * 41, "-", "com"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=12))
        assert personal_data.written_out(text) == [found.span() for found in personal_data.WRITTEN_OUT.finditer(text)]


@pytest.mark.parametrize("length", [40, 81, 128, 500])
def test_long_secrets(length):
    secret = "".join(random.Random(length).choices("0123456789abcdef", k=length))
    assert FINDER.spans([f"password: {secret} end"])[0][1] == [("secret", 10, 10 + length)]
