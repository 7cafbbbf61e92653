import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, or from rows ``(doc_id, text[, source])``."""
    def make(rows, **columns):
        full = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in full]
        df = spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
        from pyspark.sql import functions as F
        for name, value in columns.items():
            df = df.withColumn(name, F.lit(value))
        return df
    return make


@pytest.fixture(scope="session")
def prose():
    """``prose(seed, n)``: n made-up words, mostly different for each seed."""
    import random

    def make(seed, n):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(3)) for _ in range(n))
    return make
