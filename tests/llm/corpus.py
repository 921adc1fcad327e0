"""Small test corpora. All texts are synthetic, including the malformed and garbled ones."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import create_df

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es or nt ea ti st ing ly".split(),
    "south": "ción os as do ra ue ie ta co ña ll mi ga ja bo ez rr que ar ó".split(),
    "east": "ст но то на ен ов ни ра во ко ро по пр ер ос ал го ли ка ть".split(),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "two  Words",
    "It's 12345 o'clock, we'll see.\n\n\nNext  line \n  indented\r\n",
    "no\u00a0break \u00a0 \u2003 wide\u3000 space\u0085 \u2028 \x1c \x00 end ",
    "e\u0301 \u0301 ΟΔΟΣ. İstanbul ﬁ Ａ 😀👍🏽 漢字かな交じり文。",
    "before<|endoftext|> after  <|endoftext|><|startoftext|> <s> </s> <unk> <0x41>",
    "x" * 3000,
)

EDGE_CASE_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(
        [
            *"ab eE1'.,!\n\t\u00a0\u2003\u3000\u0301éΣ漢😀",
            "  ",
            "'ll",
            "'s",
            "the",
            "ing",
            "<|endoftext|>",
            "<|end",
        ]
    )
    | strategies.characters(codec="utf-8"),
    max_size=120,
).map("".join)


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate sentences of random words built from the language's syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, and duplicate, null and min/max ids."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text(1, 30_000)),
        (101, generate_text(2, 50)),
        (101, generate_text(2, 50)),
    ]
    return [
        *rows,
        (101, generate_text(3, 40)),
        (None, generate_text(4, 30)),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_names: str
) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns, each containing its own name."""
    extra_columns = (lit(name).alias(name) for name in (*conflicting_names, "odd.name"))
    return (
        create_df(spark, rows, "doc_id long, text string")
        .repartition(3)
        .select("*", *extra_columns)
    )


def split_words(text: str | None, lower: bool = True) -> list[str]:
    normalized = (text or "").translate(
        str.maketrans(ascii_uppercase, ascii_lowercase if lower else ascii_uppercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)
