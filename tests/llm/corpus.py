"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka ki ku mo mi na no ta to ri".split(),
    "bb": "ber ung sch ein keit lich ach pf tz ü".split(),
    "cc": "да не ко ро ми ст ов ия ть жа".split(),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    row key rank node bucket shard score label text_hash text_sha256 ids block slot answers a.b
""".split()


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_texts() -> list[str | None]:
    return [
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "a",
        "A",
        "12 345 ... !!!",
        "É é İ ß ſ K   é ́",
        "漢字かな交じり文 😀👍🏽 \x00\x01\x1f\x7f",
        "  two  spaces ▁ marked▁ <s> </s> <0x41> <|endoftext|> ",
        "it's 'll x'd",
        "a" * 5_000,
        " " * 300 + "-" * 300,
        generate_text(random.Random(0), 30_000),
    ]


def create_documents_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that test for name collisions."""
    df = spark.createDataFrame(list(rows), schema).repartition(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
