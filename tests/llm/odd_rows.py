"""Small document tables made up for the tests, with every odd row that data can hold."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns beyond those of documents, named like columns that operators add.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string, position long, bits string, `key` string, length int, _id string, _hash int, _part int, row string, hash int"
WORDS = {
    "en": "the of and house water light over green seventeen running there which",
    "de": "der die und haus wasser licht über grün siebzehn laufen dort welche",
}


def sentence(chance: random.Random, lang: str, n: int) -> str:
    return " ".join(chance.choice(WORDS[lang].split()) + chance.choice(["", "", "s", "en"]) for _ in range(n))


def texts(seed: int = 3, n: int = 60) -> list[tuple]:
    """(doc_id, text, lang, source) with copies, near copies, and odd rows."""
    chance = random.Random(seed)
    rows: list[tuple] = []
    for i in range(n):
        lang = "en" if i % 3 else "de"
        rows.append((10 * i, sentence(chance, lang, chance.randint(1, 90)), lang, f"s{i % 4}"))
    rows += [(1000 + i, rows[5][1], "en", "s0") for i in range(40)]
    rows += [(2000 + i, rows[7][1] + f" {i}", "en", "s0") for i in range(5)]
    rows += [(3001, None, None, None), (3002, "", "en", "s1"), (3003, " \n\t ", "en", None), (3004, "a", "en", "s1"), (3005, "123 456 !!", "en", "s1")]
    rows += [(None, "a row without an id", "en", "s2"), (None, None, None, None)]
    rows += [(3006, "a repeated row of a few words", "en", "s2")] * 3
    rows += [(3007, "x" * 300_000, "en", "s2"), (3008, sentence(chance, "en", 40_000), "en", "s3"), (3009, "日本語 😀 é é ß İ", "en", "s3")]
    return rows


def documents(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", "y", 1, "z", "k", 2, "i", 3, 4, "r", 5) for r in rows], SCHEMA).repartition(4)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
