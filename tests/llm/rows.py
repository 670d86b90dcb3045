"""Small document tables built inside tests; all texts are made up for the test."""

from __future__ import annotations

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra=()):
    """One row per text; ids count from 0, other columns take simple values."""
    rows = [(i, text, "en", f"s{i % 2}", None if text is None else len(text))
            for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *extra], DOCUMENT)


def prose(seed: int, words: int) -> str:
    """Random words of a few syllables, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(("ba", "ko", "mi", "ru", "te", "sol")) for _ in range(pick.randint(2, 5)))
                    for _ in range(words))


#: Null, empty and white texts, odd signs, a very long text and a very long word.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "İstanbul ſecret K", "🙂👩‍👩‍👧 漢字 é́", "x" * 50_000,
             "one two three four five " * 4_000, "\x1c \x85\t\x0b end"]
