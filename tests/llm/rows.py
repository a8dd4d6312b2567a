"""Small made-up documents with odd rows, for all corpus operators."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, size int, kept string"


def text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


def documents() -> list[tuple]:
    """Copies in other cases, near copies, nulls, empty and long texts, repeated rows;
    ``size`` and ``kept`` clash with columns that operators make."""
    base = text(1, 120)
    words = base.split(" ")
    rows = [(i, text(100 + i, 5 + 7 * i), "en", f"s{i % 3}") for i in range(30)]
    rows += [(40, base, "en", "s0"), (41, base.upper(), None, "s1"), (42, base, "en", None)]
    rows += [(50 + i, " ".join([*words[:10 * i], "changed", *words[10 * i + 1:]]), "en", "s2") for i in range(1, 8)]
    rows += [(60, None, None, None), (61, "", "en", "s0"), (62, " \n\t ", "en", "s0"), (63, "one", "en", "s1"),
             (64, "ONE", "en", "s1"), (65, text(9, 6000), "de", "s1"), (66, "é, ça: 日本 ###", "fr", "s1"),
             (None, "a null id", "en", "s1")]
    rows += [rows[3], rows[3]]
    return [(*r, 1, "x") for r in rows]
