import pytest


@pytest.fixture()
def documents(spark):
    """Build a small documents table; ids and texts are made up for the tests."""

    def build(rows, extra=()):
        names = ["doc_id", "text", *(name for name, _ in extra)]
        kinds = ["long", "string", *(kind for _, kind in extra)]
        return spark.createDataFrame(rows, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))

    return build
