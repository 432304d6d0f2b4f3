"""Line labelling with a linear-chain conditional random field.

Each line of a document is content or boilerplate. Viterbi decoding finds the
likeliest sequence of labels; a document stays when enough of its words stand
in content lines. The field's weights are fitted on documents of known quality,
whose lines take the document's label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge._shipping import ship_by_value
from roadgauge.llm.common import WORD, table

SYMBOLS = "#*$%&|<>"
#: What is measured of a line: a constant, upper-case words, symbols, exclamation marks, repeated words,
#: whether an earlier line is equal, shortness, word length, closing punctuation.
N_FEATURES = 9
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_words long, content_share double"
)


@dataclass(frozen=True)
class LineModel:
    """`weights` score a line as content against boilerplate; `stay` rewards a line labelled like the one before."""

    weights: tuple[float, ...]
    stay: float


#: Without labelled documents every line is content.
KEEP_ALL = LineModel((1.0, *[0.0] * (N_FEATURES - 1)), 0.0)


def line_features(text: str) -> tuple[list[list[float]], list[int]]:
    """The measures and the number of words of each line that has a word."""
    rows, sizes, seen = [], [], set()
    for line in text.split("\n"):
        words = WORD.findall(line)
        if words:
            n = len(words)
            rows.append([
                1.0, sum(map(str.isupper, words)) / n, min(2.0, sum(map(line.count, SYMBOLS)) / n), min(1.0, line.count("!") / n),
                1 - len(set(words)) / n, float(line in seen), 1 / n, min(4.0, len(line) / n / 8), float(line.rstrip()[-1] in ".?:;\"'”»"),
            ])
            sizes.append(n)
            seen.add(line)
    return rows, sizes


def label_lines(scores: list[float], stay: float) -> list[bool]:
    """The likeliest labels (content: True) of lines with the given content scores; ties are content."""
    back, off, on = [], 0.0, 0.0
    for i, s in enumerate(scores):
        to_off, to_on = (off >= on + (-stay), on + stay >= off) if i else (True, True)
        back.append((to_off, to_on))
        off, on = max(off + stay, on) if i else 0.0, s + (max(on + stay, off) if i else 0.0)
    labels, now = [], on >= off
    for to_off, to_on in reversed(back):
        labels.append(now)
        now = to_on if now else not to_off
    return labels[::-1]


def repeated_words(words: list[str]) -> int:
    """Words that stand in a window of three words found twice or more."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    three = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(three, kind="stable")
    same = three[order][1:] == three[order][:-1]
    often = np.zeros(len(words) + 2, bool)
    often[2 + order[1:][same]] = often[2 + order[:-1][same]] = True
    return int((often[2:] | often[1:-1] | often[:-2]).sum())


def fit_line_model(labelled: DataFrame, most_documents: int = 4000, most_lines: int = 500, rounds: int = 300, ridge: float = 1e-3) -> LineModel:
    """Fit the field on up to `most_documents` rows of (doc_id, text, good), by gradient ascent on the likelihood.

    Which rows are taken depends on a hash of the doc_id alone. Rows without
    text or label, and texts of over `most_lines` lines, teach nothing, so the
    fit's memory is bounded; with only one kind of label all lines count as
    content.
    """
    ship_by_value()

    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.array(line_features(t)[0], np.float64).ravel())

    measure.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    known = labelled.where("text IS NOT NULL AND good IS NOT NULL").where(F.size(F.split("text", "\n")) <= most_lines)
    ids = known.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(most_documents)
    rows = (
        known.join(F.broadcast(ids.distinct()), "doc_id")
        .select("doc_id", F.pandas_udf(measure, "array<double>")("text").alias("lines"), F.col("good").cast("boolean"))
        .orderBy("doc_id").collect()
    )
    docs = [(np.array(r["lines"]).reshape(-1, N_FEATURES), r["good"]) for r in rows if r["lines"]]
    if len({good for _, good in docs}) < 2:
        return KEEP_ALL
    return _ascend(docs, rounds, ridge)


def _ascend(docs: list[tuple[np.ndarray, bool]], rounds: int, ridge: float) -> LineModel:
    """Forward and backward sums run over all documents at once, line by line; both labels weigh the same in total."""
    docs = sorted(docs, key=lambda d: -len(d[0]))
    sizes = np.array([len(x) for x, _ in docs])
    good = np.array([g for _, g in docs], float)
    share = np.where(good > 0, 0.5 / good.sum(), 0.5 / (1 - good).sum())
    steps = [int((sizes > t).sum()) for t in range(sizes[0])]
    lines = np.zeros((len(docs), sizes[0], N_FEATURES))
    for i, (x, _) in enumerate(docs):
        lines[i, : len(x)] = x
    w, stay = np.zeros(N_FEATURES), 0.0
    speed, pull = np.zeros(N_FEATURES + 1), np.zeros(N_FEATURES + 1)
    weight = (share / sizes)[:, None]
    inside = np.arange(sizes[0]) < sizes[:, None]
    for k in range(1, rounds + 1):
        s = lines @ w
        ahead = np.zeros((sizes[0], len(docs), 2))
        behind = np.zeros_like(ahead)
        ahead[0, :, 1] = s[:, 0]
        for t in range(1, sizes[0]):
            n, a = steps[t], ahead[t - 1]
            ahead[t, :n, 0] = np.logaddexp(a[:n, 0] + stay, a[:n, 1])
            ahead[t, :n, 1] = np.logaddexp(a[:n, 1] + stay, a[:n, 0]) + s[:n, t]
        for t in range(sizes[0] - 2, -1, -1):
            n, b = steps[t + 1], behind[t + 1]
            on = b[:n, 1] + s[:n, t + 1]
            behind[t, :n, 0] = np.logaddexp(b[:n, 0] + stay, on)
            behind[t, :n, 1] = np.logaddexp(b[:n, 0], on + stay)
        total = np.logaddexp(ahead[0, :, 0] + behind[0, :, 0], ahead[0, :, 1] + behind[0, :, 1])
        content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total).T * inside
        same = np.exp(np.logaddexp(ahead[:-1, :, 0] + behind[1:, :, 0], ahead[:-1, :, 1] + s.T[1:] + behind[1:, :, 1]) + stay - total).T
        up = np.einsum("ij,ijk->k", weight * (good[:, None] * inside - content), lines) - ridge * w
        turn = (weight * (inside[:, 1:] - same * inside[:, 1:])).sum() - ridge * stay * 10
        slope = np.append(up, turn)
        pull = 0.9 * pull + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        move = 0.1 * (pull / (1 - 0.9**k)) / (np.sqrt(speed / (1 - 0.99**k)) + 1e-9)
        w, stay = w + move[:-1], stay + move[-1]
    return LineModel(tuple(w.tolist()), float(stay))


def measure_lines(docs: DataFrame, model: LineModel) -> DataFrame:
    """`docs` with word, symbol and repetition counts and the share of words in content lines.

    A null or blank text has zero counts and a content share of 0. Other
    columns stay as they are; those named like a measure are replaced.
    """
    ship_by_value()
    weights = np.array(model.weights)

    def one(text: str | None) -> tuple:
        words = WORD.findall(text or "")
        if not words:
            return 0, 0, sum(map((text or "").count, SYMBOLS)), 0, 0, 0, 0.0
        rows, sizes = line_features(text)
        kept = label_lines((np.array(rows) @ weights).tolist(), model.stay)
        content = sum(n for n, k in zip(sizes, kept, strict=True) if k)
        repeated = int(sum(r[5] for r in rows))
        return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated, repeated_words(words),
                content, content / len(words))

    names = [m.split(" ")[0] for m in MEASURES.split(", ")]

    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=names)

    measure.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    found = docs.withColumn("_lines", F.pandas_udf(measure, MEASURES)("text"))
    return found.withColumns({n: F.col(f"_lines.{n}") for n in names}).drop("_lines")


def line_quality_report(spark: SparkSession, folder: str, least_share: float = 0.5, most_labels: int = 4000) -> DataFrame:
    """Counts and verdict for every document of the folder.

    `labels` says which documents are good; up to `most_labels` of its rows,
    taken by a hash of the doc_id, fit the field. They are chosen before the
    texts are looked up, so no text is shuffled.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good")).where("good IS NOT NULL")
    known = docs.join(F.broadcast(labels.orderBy(F.xxhash64("doc_id")).limit(most_labels)), "doc_id")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measure_lines(docs, fit_line_model(known)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("content_share") >= least_share)).alias("kept"), "content_share")
