"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators.actions import create_local_df

# Three synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": "ka lo mi ta ne su ri po an el".split(),
    "bb": "sch ung keit ber ach ein zu ge an el".split(),
    "cc": "eau tré què oi lé ment ça ou an el".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t",
    "123 456 !!!",
    "a",
    " leading and trailing  ",
    "It's 3.14, isn't it?\r\nYes...  \u00a0 no\u3000maybe ,.",
    "<|endoftext|> between <|startoftext|>specials<s>",
    "ΟΔΟΣ İstanbul Straße e\u0301 東京です 😀👍🏽 \x00\x1c \u2581x",
]


def prose(random: Random, words: int, language: str = "aa") -> str:
    def generate_word() -> str:
        word = "".join(random.choices(SYLLABLES[language], k=random.randint(1, 4)))
        return word + random.choices(["", ",", ".", ".\n"], [16, 1, 2, 1])[0]

    return " ".join(generate_word() for _ in range(words)).replace("\n ", "\n")


def apply_random_edits(random: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in random.sample(range(len(words)), num_edits):
        words[index] = f"x{random.getrandbits(32)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").casefold())


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, records, "doc_id long, text string")


def column(df: DataFrame, col_name: str, order_by: str = "doc_id") -> list:
    return [
        value
        for _, value in sorted(
            df.select(order_by, col_name).collect(), key=lambda r: r[0]
        )
    ]
