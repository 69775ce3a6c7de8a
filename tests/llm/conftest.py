"""Shared fixtures for the corpus operator tests."""

import random

import pytest


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan
