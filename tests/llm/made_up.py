"""Synthetic text for tests. None of it is real, and the insults target no one."""

import random
from itertools import product

import pyarrow as pa
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

VOCABULARY = list(
    map("".join, product("bdfgklmnprstvz", "aeiou", "lnrs", ["", "a", "é"]))
)
INSULTS = ["dolt", "nincompoop", "buffoon", "halfwit"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n  ",
    "It's   DON'T we'll 'em ' s\n\nNew.  Two spaces.\r\n 12345 3.14,a,b ;x",
    "naïve café ÅNGSTRÖM İstanbul ΟΔΟΣ ǅ ß e\u0301 \u0301 a.\u0301",
    "日本語のテキスト、한국어 👩\u200d👩\u200d👧\u200d👦🎵 \U0010ffff",
    "a\u00a0b \u00a0c\u2003 d \u3000e\u0085f \u200b \x1c\x1f \x00 \x7f\ufeff\ufffd",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endoftext| <|endoftext|><|endoftext|> .",
    "a" * 3001 + " " + "ab" * 500 + "!" * 700 + " " * 90,
    "trailing space ",
]


def random_words(seed, count: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=count)


def prose(seed, count: int = 60) -> str:
    return " ".join(random_words(seed, count)).capitalize() + "."


def make_toxic_text(seed, count: int = 60) -> str:
    rng = random.Random(seed)
    words = random_words(seed, count)
    for _ in range(3):
        words.insert(rng.randrange(count), rng.choice(INSULTS))
    return " ".join(words)


def apply_random_edits(words: list[str], seed, num_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def make_fuzz_texts(seed, count: int) -> list[str]:
    """Generate short random strings that exercise token boundary edge cases."""
    rng = random.Random(seed)
    parts = [
        *"ab Z9'.,!\n\t  ",
        "'s",
        "'ll",
        "é",
        "\u0301",
        "\u00a0",
        "\u2028",
        "語",
        "🎵",
        "the",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(count)]


def make_df(spark, rows, schema: str):
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark, texts, partitions: int = 2):
    """Build a DataFrame of texts with sequential document IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id bigint, text string").coalesce(
        partitions
    )


def collect_sorted_by(df, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()
