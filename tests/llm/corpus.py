"""Small documents, made up for the tests, with the rows that trip text jobs up."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, words long, block int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("bdgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n))


def texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Copies, near copies, a shared passage, repeated rows, and NULL, empty, blank, odd and long texts."""
    rng = random.Random(seed)
    base, passage = sentence(rng, 200), sentence(rng, 60)
    rows: list[tuple[int | None, str | None]] = [(i, sentence(rng, rng.randint(3, 150))) for i in range(20)]
    rows += [(20, base), (21, base), (22, base.replace(base.split()[50], "changed")), (23, base.upper()), (24, base + " and more")]
    rows += [(25 + i, f"{sentence(rng, 20)}\n{passage}\t{sentence(rng, 15)}") for i in range(5)]
    rows += [(30, None), (31, ""), (32, " \n\t "), (33, "été 日本 \x1c\x85 <|endoftext|> Σ"), (34, "ab " * 300), (35, "x" * 70_000)]
    rows += [(36, "one two three"), (37, "One  two three"), (20, base), (40, sentence(rng, 80)), (40, passage), (None, base), (-3, passage)]
    return rows


def documents(spark, rows=None):
    """A DataFrame of the rows, with further columns named like those that jobs make."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, None, None if k % 7 == 0 else f"s{k % 3}", None, "x", k, 1) for k, (i, t) in enumerate(rows)], SCHEMA)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")
