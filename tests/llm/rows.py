"""Invented documents with odd rows, shared by the tests of the corpus operators."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, measures string, key string, n int"


def text(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Made-up words with assorted white space."""
    parts = []
    for _ in range(words):
        parts.append(rng.choice(["", "", "", "É", "ß", "Q"]) + "w" + str(rng.randrange(vocabulary)))
        parts.append(rng.choice([" ", " ", " ", " ", "  ", "\n", "\t", " \n"]))
    return "".join(parts)


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Documents of several sources, with copies, near copies, shared lines, nulls, repeated rows,
    empty and very long texts, and columns named like those that operators add."""
    rng = random.Random(seed)
    texts = [text(rng, rng.choice([1, 2, 3, 40, 120, 300])) for _ in range(n)]
    texts += ["", None, " \n \t", "\n\n", text(rng, 30_000), "same line\n" * 40, "a b c " * 50, "\x1c\x85　 x"]
    texts += [texts[5]] * 12 + [t + " more" for t in texts[:10] if t]
    texts = [t if t is None or i % 3 else t + "\n  A Shared LINE\t\nend" for i, t in enumerate(texts)]
    rows = [(i, t, "en", rng.choice(["a", "a", "a", "b", "c", "é", None]), None, "x", None, 1) for i, t in enumerate(texts)]
    return rows + [rows[7], rows[7], (None, "no id " * 30, None, None, None, None, None, None)]
