"""A small test corpus covering edge cases. All texts and credentials are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = ["th", "er", "an", "in", "ou", "st", "é", "ble", "tion", "re", "ko", "mu"]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "fingerprint",
    "words",
    "n_words",
    "kept",
    "ids",
    "score",
    "start",
    "key",
    "tree",
    "secrets",
]

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("n_chars", pa.int64()),
    ]
    + [(name, pa.string()) for name in [*CONFLICTING_COLUMNS, "odd.name`"]]
)
LABELS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
)
BENCHMARK_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])


def prose(seed: int, n_words: int = 120) -> str:
    """Generate lines of synthetic sentences from random syllables."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def symbol_junk(seed: int) -> str:
    return " ".join(
        word + Random(seed + i).choice("#*$%&") * 3
        for i, word in enumerate(prose(seed).split())
    )


def menu_junk(seed: int) -> str:
    return "\n".join(
        " | ".join(line.rstrip(".").split()) for line in prose(seed).split("\n")
    )


BENCHMARK_ITEMS = [
    (2, prose(900, 30)),
    (10, prose(900, 12)),
    (10, prose(900, 12)),
    (3, "Zebra, QUAGGA!"),
    (4, "?!"),
    (5, None),
    (None, "okapi"),
]

CLEAN_IDS = range(100, 160)
JUNK_IDS = range(200, 220)

# A fake key that only the neural detector finds.
UNPATTERNED_KEY = "ghp_x9Qm2LrT7vZk0aPw3NcYb8HsJd5Ue1RfGi4O"

TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "One"),
    (5, "one  TWO"),
    (6, "École ÉCOLE  x  \u0085 y  \n😀😀 漢字かな it's I'LL 1234567 \x00\x1c\x1f z  "),
    (7, "a" * 3000),
    (8, "ab " * 400 + "\n\n" + "same line\n" * 5 + "same line\r\n \n \n"),
    (9, prose(9, 40_000)),
    (-10, prose(10, 600)),
    (11, prose(10, 600)),
    (12, prose(10, 600) + " More."),
    (2**62, prose(10, 600).upper()),
    (13, prose(13)),
    (13, prose(13)),
    (13, prose(14)),
    (None, prose(15)),
    (None, prose(16)),
    (None, None),
    (17, f"{prose(17)}\n{prose(50, 60)}\n{prose(18)}"),
    (18, f"{prose(19)} {prose(50, 60)} {prose(20)} {prose(50, 60)}"),
    (
        19,
        f"¡{prose(21)} {prose(900, 30).replace(' ', ' -- ').replace('th', 'TH')} {prose(22)}",
    ),
    (20, f"{prose(23, 250)} {prose(900, 12)}"),
    (21, f"{prose(24)} {prose(900, 9)} zebra quaggas"),
    (22, "...zebra\nquagga, okapi"),
    (
        23,
        f'{prose(25)} 😀 Token = "{"0123456789abcdef" * 2}" and AKIA{"MADEUP00" * 2}. {prose(26)}',
    ),
    (
        24,
        f"token=token=12345678 passwd: short API_KEY':'a.b/c+d=efg AKIASHORT {'f' * 31} ſecret=12345678",
    ),
    (25, f"{prose(27)} {UNPATTERNED_KEY} {prose(28)}"),
    (
        26,
        f"{prose(29)} Call 555-0199 or 192.168.10.254 or write to ann.12@mail3.example.com. {prose(30)}",
    ),
    (27, "before<|endoftext|>after  <|endoftext|> x"),
    *((doc_id, prose(doc_id)) for doc_id in CLEAN_IDS),
    *((doc_id, (symbol_junk, menu_junk)[doc_id % 2](doc_id)) for doc_id in JUNK_IDS),
]

LABEL_ROWS = [(1, 1, 0), (2, None, None), (13, 1, None), (17, 1, 1), (999, 0, 0)]
LABEL_ROWS += [
    (doc_id, int(doc_id in CLEAN_IDS), 0) for doc_id in [*CLEAN_IDS, *JUNK_IDS]
]


def documents(texts: list[tuple[int | None, str | None]]) -> pa.Table:
    """Build a table from (id, text) pairs, with extra columns that have nulls or edge-case names."""
    extra = dict.fromkeys(DOCUMENTS_SCHEMA.names[4:], "extra")
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None} | extra
        for doc_id, text in texts
    ]
    return pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)


def write(output_dir: Path, n_rows: int | None = None) -> str:
    """Write the tables as Parquet, optionally limited to ``n_rows`` each, and return the output directory."""

    def build_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    tables = {
        "documents": documents(TEXTS),
        "labels": build_table(LABEL_ROWS, LABELS_SCHEMA),
        "benchmark": build_table(BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(table[:n_rows], output_dir / f"{name}.parquet")
    return str(output_dir)
