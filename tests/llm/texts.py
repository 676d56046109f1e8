"""Small corpora for the tests. Every text, name, address and number in them is made up."""

import random
import re
from functools import cache

from tokenizers import Tokenizer

from tillcast.llm.corpus import WORD
from tillcast.session import create_small_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that operators give their own columns, which an input may have too.
CONFLICTING_COLUMNS = """ids decoded score predicted spans counts fences key _key _counts _both fingerprint role n_tokens tie
    table part term count id size""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS ",
    "it's we'll  I'M 12,5% don't?! (x)\n\n  indented\r\n",
    "ÄÖÜ İstanbul ΟΔΟΣ e\u0301 漢字かな 😀😀 a\u00a0 b\u2003\nc\u3000 d\u0085 \x1c \x00 \u0558",
    "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|><|startoftext|>. <|endoftext",
    "a" * 5000 + " " * 300 + "!" * 999,
    "same line\nsame line\nsame line \n \n \nsame line",
]


def split_words(text):
    return re.findall(WORD, text or "")


def ascii_lower(text):
    """The text with A to Z, and nothing else, in lower case."""
    return (text or "").encode().lower().decode()


def prose(
    seed,
    words=60,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "vé", "do", "pa"),
):
    """Lines of words made of the syllables."""
    draw = random.Random(seed)
    gaps = " " * 11 + "\n"
    return "".join(
        "".join(draw.choices(syllables, k=draw.randint(1, 4))) + draw.choice(gaps)
        for _ in range(words)
    )


def make_edge_case_rows():
    """Plain and odd texts, a very long one, a repeated row, and nulls in every column."""
    texts = [
        *EDGE_CASE_TEXTS,
        prose("long", 40_000),
        *[prose(seed) for seed in range(30)],
        prose(0),
    ]
    rows = [(7 * number - 20, text, "en", "web") for number, text in enumerate(texts)]
    return [*rows, rows[-3], (None, prose("no id"), None, None)]


def documents(session, rows):
    """Rows of ``SCHEMA`` in several partitions, with extra columns of clashing names."""
    extras = [f"'mine' AS {name}" for name in CONFLICTING_COLUMNS]
    return (
        create_small_dataframe(session, rows, SCHEMA)
        .repartition(3)
        .selectExpr("*", *extras)
    )


def make_numbered_docs(session, texts):
    return documents(
        session, [(number, text, "en", "web") for number, text in enumerate(texts)]
    )


def rows_equal(found, expected):
    """Whether both hold the same rows, in any order."""
    return sorted(map(tuple, found), key=repr) == sorted(map(tuple, expected), key=repr)


@cache
def library(path):
    return Tokenizer.from_file(path)


def reference_token_ids(path, text):
    """The ids that the tokenizers library gives the whole text."""
    return library(path).encode(text or "", add_special_tokens=False).ids
