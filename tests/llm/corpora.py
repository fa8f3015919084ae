"""Small test corpora. All text is synthetic, including the low-quality text and malformed bytes."""

import random
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic languages, each defined by its function words and the syllables of its content words.
LANGUAGES = {
    "north": ("the of and to in a is", "th er an ing ed ly wh ou sh ble"),
    "south": ("la de que el en y los", "ción ña ar os ue ll ado ez mi bo"),
    "east": ("der und die zu mit von den", "sch ung ei keit ß ü pf ge ber tz"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 ... !!",
    "It's  DON'T we'll \n\n ÉCOLE İstanbul ΟΔΟΣ\r\nnaïve café end\x00\x1c",
    "車 🚕🚕 한국어 текст <|endoftext|> a࢏'s \U0010ffff",
    "same line\nsame line\n\n \n \nsame line\n",
]

# Every output or temporary column name used by the operators, plus some that need care in SQL.
CONFLICTING_COLUMNS = (
    "key _key _fields __fields _firsts _copy _slot _shard Score predicted rejected lang_pred ids decoded slot "
    "shard_id n_tokens n_words n_lines_removed bits common draw count features length start document a.b"
).split()


def generate_prose(
    rng: random.Random, lang: str, num_words: int, words_per_line: int = 25
) -> str:
    """Generate random sentences in a synthetic language."""
    function_words, syllables = (part.split() for part in LANGUAGES[lang])
    text, at_sentence_start = "", True
    for position in range(1, num_words + 1):
        is_function_word = rng.random() < 0.35
        word = (
            rng.choice(function_words)
            if is_function_word
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        text += word.capitalize() if at_sentence_start else word
        at_sentence_start = rng.random() < 0.1 or position % words_per_line == 0
        text += "." * at_sentence_start + (" " if position % words_per_line else "\n")
    return text.rstrip()


def generate_low_quality_text(
    rng: random.Random, lang: str, num_words: int, kind: int
) -> str:
    """Generate prose with one of four quality defects, selected by ``kind``."""
    words = generate_prose(rng, lang, num_words).split()
    return (
        " ".join(word + rng.choice("#$%&*") * 3 for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(words[i // 12] for i in range(num_words)),
    )[kind % 4]


def generate_mixed_corpus(num_docs: int, seed: int = 0) -> list[dict]:
    """Generate documents in all languages. Every fifth one is low quality and has ``quality`` 0."""
    rng, rows = random.Random(seed), []
    for doc_id in range(num_docs):
        lang = rng.choice(list(LANGUAGES))
        num_words = rng.randint(90, 300)
        is_high_quality = doc_id % 5 != 0
        text = (
            generate_prose(rng, lang, num_words)
            if is_high_quality
            else generate_low_quality_text(rng, lang, num_words, doc_id // 5)
        )
        rows.append(
            {
                "doc_id": doc_id,
                "text": text,
                "lang": lang,
                "n_chars": len(text),
                "quality": int(is_high_quality),
            }
        )
    return rows


def make_documents_df(
    spark: SparkSession, rows: Iterable[Mapping | str | None]
) -> DataFrame:
    """Build a documents DataFrame. A plain string or ``None`` gets its index as ``doc_id``."""
    records = [
        row if isinstance(row, Mapping) else {"doc_id": n, "text": row}
        for n, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, each set to the sentinel value ``mine``."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def preserves_input_columns(row: Mapping, *output_columns: str) -> bool:
    """Return whether all conflicting columns other than ``output_columns`` are unchanged."""
    return all(
        row[name] == "mine"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in output_columns
    )


def unpacked(ids: bytes) -> list[int]:
    """Unpack little-endian uint32 token ids into a list."""
    return np.frombuffer(ids, "<u4").tolist()


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan as a string."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
