"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams over all
training documents. A document takes the language whose profile is nearest by
out-of-place distance: for each of the document's own most frequent n-grams,
how far its rank is from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgauge._shipping import ship_by_value
from roadgauge.llm.common import fold, table

UNKNOWN = "und"
_NOT_LETTERS = regex.compile(r"\P{L}+")
_SPACE = 32
#: Letters a step looks at when counting a language's n-grams.
_STEP = 1 << 22


def ngram_codes(text: str) -> np.ndarray:
    """One number for each n-gram of one to three letters, word edges included; a code point takes 21 bits."""
    words = _NOT_LETTERS.sub(" ", text.lower()).strip()
    if not words:
        return np.empty(0, np.int64)
    c = np.frombuffer(f" {words} ".encode("utf-32-le"), "<u4").astype(np.int64)
    two, three = c[:-1] | c[1:] << 21, c[:-2] | c[1:-1] << 21 | c[2:] << 42
    return np.concatenate([c[c != _SPACE], two, three[c[1:-1] != _SPACE]])


def ranked(codes: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes, ties to the smaller one."""
    found, counts = np.unique(codes, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, size: int = 300) -> dict[str, list[int]]:
    """Each language's `size` most frequent n-grams over all of `docs` (text, lang), most frequent first.

    Rows without text or language teach nothing. What reaches the driver is
    `size` numbers for each language.
    """
    ship_by_value()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.column(0), batch.column(1).to_pylist()
            by: dict[str, list[np.ndarray]] = {}
            held = 0
            for i, lang in enumerate(langs):
                by.setdefault(lang, []).append(ngram_codes(texts[i].as_py()))
                held += len(by[lang][-1])
                if held > _STEP or i == len(langs) - 1:
                    for key, parts in by.items():
                        found, counts = np.unique(np.concatenate(parts), return_counts=True)
                        yield pa.record_batch([pa.array([key] * len(found), pa.string()), pa.array(found), pa.array(counts)],
                                              names=["lang", "code", "n"])
                    by, held = {}, 0

    counts = (
        docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
        .mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    top = counts.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["code"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = 300) -> DataFrame:
    """`docs` with lang_pred and score: 1 for a document ranked like the profile, 0 for one that shares nothing.

    The language is `und` and the score 0 where the text is null or has no
    letter, or no profile is given. Ties go to the language first in the alphabet.
    """
    ship_by_value()
    langs = sorted(profiles)
    codes = np.unique(np.array([c for p in profiles.values() for c in p], np.int64))
    ranks = np.full((len(codes) + 1, len(langs)), -1, np.int64)  # the last row: in no profile
    for k, lang in enumerate(langs):
        ranks[np.searchsorted(codes, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def guess(text: str | None) -> tuple[str, float]:
        own = ranked(ngram_codes(text or ""), size)
        if not len(own) or not langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        there = ranks[np.where(codes[at] == own, at, len(codes))]
        far = np.where(there < 0, size, np.abs(there - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(far.argmin())
        return langs[best], 1 - float(far[best]) / (size * len(own))

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([guess(t) for t in texts], columns=["lang_pred", "score"])

    predict.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    # Called non-deterministic, so that a filter on the language doesn't make Spark run it twice.
    guessed = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()("text")
    return docs.withColumn("_guess", guessed).withColumns(
        {"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")}).drop("_guess")


def held_out_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the profiles on four fifths of the documents and name every document's language."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), profiles).select(
        "doc_id", "held_out", "lang_pred", "score")
