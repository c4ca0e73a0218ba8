"""Small tables and plain reference code shared by the corpus tests."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string"
VOCABULARY = [a + b + c for a in ("ba", "lo", "ri", "te") for b in ("na", "mi", "sel", "tor", "u") for c in ("", "n", "s", "ka")]


def prose(seed: int, words: int) -> str:
    """Invented prose: sentences of random words, some of them on lines of their own."""
    pick = random.Random(seed)
    out = []
    while words > 0:
        n = min(words, pick.randint(4, 12))
        out.append(" ".join(pick.choice(VOCABULARY) for _ in range(n)).capitalize() + ".")
        words -= n
    return "".join(s + pick.choice("   \n") for s in out).rstrip()


ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a b c a b c", "tab\tand\x0bvertical", "é 😀 ﬁ\u00a0x ß", "x\nx\n x\nx",
    "same same same same", "long " * 30_000, "y" * 70_000,
]


def document_rows(texts: list[str | None], first: int = 0) -> list[tuple]:
    """Rows of documents; ``kept`` is an extra column whose name clashes with a result's."""
    return [
        (first + i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t), "x")
        for i, t in enumerate(texts)
    ]


def documents(spark, texts: list[str | None], first: int = 0):
    return spark.createDataFrame(document_rows(texts, first), DOCUMENTS)
