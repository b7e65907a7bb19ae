"""Small tables with odd rows, made up for the tests."""

import pytest

WORDS = "the river runs past old stone houses where people meet and talk about weather boats and bread".split()


@pytest.fixture()
def empty_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")


def prose(n, start=0):
    """``n`` words that do not repeat in windows of three."""
    return " ".join(f"{WORDS[(i * 7 + start) % len(WORDS)]}{(i + start) % 97}" for i in range(n))
