"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = (
    "ba",
    "ke",
    "lo",
    "mi",
    "nu",
    "ra",
    "se",
    "ti",
    "vo",
    "zé",
    "an",
    "or",
    "ul",
    "schü",
    "st",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "a" * 301,
    "It's 12,345 o'clock;  we'LL   see\r\n\n  then ",
    "no break    wide　 \x1c\x85 \u0085x",
    "<|endoftext|> in<|endoftext|>side  <|ENDOFTEXT|> <|startoftext|>",
    "ΟΔΟΣ İstanbul STRAßE é J̌ ǅ",
    "😀😀 日本語のテキスト ½ ٣ \U00020000\U000323b0",
    "nul\0inside\0\0 �",
]

# Names that the operators use for their own intermediate columns.
_CONFLICTING_COLUMNS = (
    "key",
    "node",
    "row",
    "fields",
    "found",
    "digest",
    "group",
    "rank",
    "signatures",
    "_place",
    "_rank",
    "a.b",
)


def words(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    separators = Random(seed).choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=count)
    return "".join(
        word + separator
        for word, separator in zip(words(count, seed), separators, strict=True)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a null id, a duplicate id and a duplicate row."""
    duplicate_row = (102, prose(90, 3))
    id_edge_cases = [
        (None, prose(70, 1)),
        (101, prose(60, 2)),
        (101, "another text"),
        duplicate_row,
        duplicate_row,
    ]
    return [*enumerate(EDGE_CASE_TEXTS), (100, prose(30_000, 0)), *id_edge_cases]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in _CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(result: DataFrame) -> bool:
    return {
        tuple(row)
        for row in result.select(
            *(f"`{name}`" for name in _CONFLICTING_COLUMNS)
        ).collect()
    } == {("mine",) * len(_CONFLICTING_COLUMNS)}
