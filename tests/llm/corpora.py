"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th ing er the st wh ed ly and ou".split(),
    "fi": "kka llä ää tta ssa ny uo kin ja mm".split(),
    "ru": "ст но ова ый пр ени ка то ль ще".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "a",
    "1234 5.6 !?",
    "\x00\x00 nul \x1c\x1f separators",
    "it's I'll 'tis we'Ve don't ''s 'r 'l",
    "two  spaces   three\n\nlines \n mixed    ends  ",
    "<|endoftext|>a <|endoftext|>  <|endoftext|><|endoftext <s></s><unk> <0x41>",
    "naïve café é İstanbul ǅ ß ½ ٣ Ⅷ",
    "日本語のテキスト、한국어 😀👩‍👩‍👧 \U000e0100 \U0010ffff � ▁marked▁",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row id_key text_hash key key_hash count kept copy content spans removed prediction score"
    " node label task rank is_query payload shard segment turn_no kind start"
    " size queue target taken epoch weight phrase frequency term digest share"
).split()


def generate_text(rng: Random, num_words: int, lang: str = "en") -> str:
    """Generate ``num_words`` random words of one to four syllables each."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, texts, ids=None, langs=None, partitions=3, sources=None
) -> DataFrame:
    """Create a documents DataFrame with extra conflicting columns. IDs count from 0 by default."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or [None] * len(texts), pa.string()),
        "source": pa.array(sources or [None] * len(texts), pa.string()),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).repartition(partitions)
    )
