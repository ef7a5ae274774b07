"""Small helpers for rows that the tests build themselves."""

import random

import pytest


@pytest.fixture
def words():
    """A maker of reproducible made-up texts of distinct words."""
    def make(seed, count):
        source = random.Random(seed)
        return " ".join("".join(source.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(count))
    return make
