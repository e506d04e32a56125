"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = "size count score plan copy lines dropped document row words label kept bucket offset node".split()

_SYLLABLES = "ba ne ri to mu sel dar kin lo ve pa shi gon tu me".split()
COMMON_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und in den von zu das mit sich".split(),
}


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(2)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame that also includes ``CLASHING_COLUMNS``."""
    return with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences that mix synthetic words with the language's most common words."""
    common_words, words = COMMON_WORDS[lang], []
    for i in range(n_words):
        word = (
            rng.choices(common_words, range(len(common_words), 0, -1))[0]
            if rng.random() < 0.35
            else generate_word(rng)
        )
        words.append(
            word.capitalize() if i % 12 == 0 else word + "." if i % 12 == 11 else word
        )
    return " ".join(words)


def perturb_text(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)
