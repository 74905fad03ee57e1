"""Made-up texts, and plain Python versions of what the operators compute."""

from __future__ import annotations

import random
import re

NOT_SPACE = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    """A-Z lower-cased and nothing else."""
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def text(rng: random.Random, n: int, vocabulary: int = 300) -> str:
    return " ".join(rng.choice(("w%d", "Wört%d", "İ%d")) % rng.randrange(vocabulary) for _ in range(n))


def windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def documents(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Texts with shared passages, exact and near copies, one very long text and odd rows."""
    rng = random.Random(seed)
    passage, base = text(rng, 40), text(rng, 120).split(" ")
    rows: list[tuple[int | None, str | None]] = [(i, text(rng, rng.randrange(1, 80))) for i in range(60)]
    rows += [(100 + i, f"{text(rng, 20)}\n{passage} \t{text(rng, i)}") for i in range(20)]
    for i in range(40):
        copy = list(base)
        for _ in range(i % 8):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(999)}"
        rows.append((200 + i, " ".join(copy)))
    rows += [(300, None), (301, ""), (302, " \n "), (303, "one"), (304, "ONE"), (305, "a b c d e"), (306, "A  b c d e")]
    return [*rows, (400, text(rng, 30_000)), (0, rows[0][1]), (None, passage)]
