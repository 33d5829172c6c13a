"""Small corpora for testing the training-data operators. All text is synthetic."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = ["ka", "Lo", "mi", "ne", "sü", "t", "ré", "文", "an", "ER"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   \t\n ",
    "one",
    " leading and trailing  ",
    "a ▁b▁ ▁ c▁",
    "<s>special</s> <unk> <|endoftext|> <0x41>",
    "no\u00a0break \u00a0 wide\u3000 space\u2003 \u0085 end",
    "zero\x00byte and emoji 👩‍👩‍👧 𝔘𝔫𝔦 é",
    "line\r\nbreaks;\r \n  indented\n\n",
    "x" * 3000,
    " " * 70 + "far",
    "12345 67.89 !!! ???",
]


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def piece_model(tokenizers) -> str:
    return os.path.join(tokenizers, "piece_bpe_32k.model")


@pytest.fixture
def documents(frame):
    """Return a factory that builds a three-partition DataFrame of texts, using indices as ids."""
    return lambda texts: frame(DOCUMENT_SCHEMA, list(enumerate(texts))).repartition(3)
