"""Small made-up documents with odd rows, for the operators' tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_texts(seed: int = 0, words: int = 12, rows: int = 60) -> list[str | None]:
    """Texts over few distinct words, so that runs of words repeat; copies, blanks and nulls among them."""
    rng = random.Random(seed)
    pool = [f"w{i}" for i in range(words)] + ["Éa", "x,", "y."]
    texts: list[str | None] = [None, "", " ", "\n\t ", "one", "One", " lead and trail \n", "a\x0bb\x0cc", "nbsp joined word", " "]
    for _ in range(rows):
        texts.append(rng.choice([" ", "\n", "  "]).join(rng.choice(pool) for _ in range(rng.randint(1, 60))))
    texts += texts[10:14] + [texts[12] + " tail", "long " * 3000]
    return texts


def documents(spark, texts, first_id: int = 0):
    rows = [(first_id + 3 * i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
