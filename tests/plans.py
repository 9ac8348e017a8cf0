"""Helpers for inspecting the query plans of the DataFrames a job materializes."""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def passed_to(owner: object, name: str) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames passed positionally to the named function within the context."""
    original, captured = getattr(owner, name), []

    def spy(*args, **kwargs):
        captured.extend(arg for arg in args if isinstance(arg, DataFrame))
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, spy)
        yield captured
