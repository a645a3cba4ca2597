"""A quality classifier trained by co-training on two views of a document.

One view is the text: which telling character runs occur in it, and its shape.
The other is what is known about the page: language, source and length.  Each
view has its own classifier.  Over several rounds each scores all unlabelled
documents and labels those it is surest about for the other to learn from.  A
last model, fitted on labelled documents that were held out, weighs the two
calibrated views, so a view that knows nothing gets no say.  All documents are
scored.

A document is good if it is labelled of quality and not toxic.  Labelled
documents are learnt from up to a bound, picked by hash; the search for telling
runs reads the same sample.

Defined cases: a null text counts as empty; null metadata is a value of its own;
without labels of both classes every document is kept; repeated rows are scored
alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenpost.llm.texts import read_documents
from lumenpost.session import shared_dir

LABELLED, JOINING = 6000, 500
ROUNDS, CONFIDENT = 3, 0.95
RUN_BYTES, RUN_SLOTS, RUNS_KEPT = 5, 1 << 22, 1000
SHAPES, SOURCES = 12, 64


def _runs(text: str) -> np.ndarray:
    """A slot for each run of five bytes, ASCII letters in lower case."""
    codes = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8).astype(np.uint32)
    size = max(0, len(codes) - RUN_BYTES + 1)
    mixed = np.zeros(size, np.uint32)
    for i in range(RUN_BYTES):
        mixed = (mixed + codes[i:i + size] + np.uint32(1)) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    return mixed & np.uint32(RUN_SLOTS - 1)


def _shape(text: str) -> list[int]:
    """Features for few words and for little variety among them."""
    words = text.split()
    variety = len(set(words)) / max(1, min(len(words), 400))
    return [int(np.searchsorted([0.05, 0.15, 0.3, 0.45, 0.6], variety)),
            6 + int(np.searchsorted([5, 10, 20, 40, 80], len(words)))]


def text_features(text: str | None, slots: np.ndarray) -> np.ndarray:
    """Positions of the features that a text has; ``slots`` gives each run's feature, or zero."""
    found = slots[_runs(text or "")]
    return np.concatenate([_shape(text or ""), np.unique(found[found > 0]).astype(np.int64) + SHAPES - 1])


def page_features(lang: str | None, source: str | None, length: int | None) -> np.ndarray:
    """Positions of the features of a page's metadata."""
    place = [xxhash.xxh32_intdigest(f"{name}:{value}") % SOURCES for name, value in (("l", lang), ("s", source))]
    return np.array([place[0], SOURCES + place[1], 2 * SOURCES + min(31, int(length or 0).bit_length())])


PAGE_SIZE = 2 * SOURCES + 32


def _dense(rows: list[np.ndarray], size: int) -> np.ndarray:
    out = np.zeros((len(rows), size + 1), np.float32)
    for i, row in enumerate(rows):
        out[i, row] = 1
    out[:, size] = 1
    return out


def _fit(x: np.ndarray, y: np.ndarray, alike: bool = True, steps: int = 150, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression by Adam; ``alike`` gives both classes the same weight, else they weigh as they occur."""
    y, weights = y.astype(np.float32), np.zeros(x.shape[1], np.float32)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    each = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())).astype(np.float32)
    if not alike:
        each = np.full(len(y), 1 / max(1, len(y)), np.float32)
    for step in range(1, steps + 1):
        slope = x.T @ (each * (1 / (1 + np.exp(-(x @ weights))) - y)) + penalty * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights = weights - np.float32(0.1) * (mean / np.float32(1 - 0.9 ** step)) / (
            np.sqrt(spread / np.float32(1 - 0.99 ** step)) + np.float32(1e-6))
    return weights


@dataclass
class TwoViews:
    """Weights of both views and of the model that joins them; ``slots`` maps runs to text features."""

    runs: np.ndarray
    text: np.ndarray
    page: np.ndarray
    joint: np.ndarray

    def slots(self) -> np.ndarray:
        return run_slots(self.runs)

    def scores(self, text, page) -> np.ndarray:
        """Log-odds of the text view, of the page view and of both together."""
        a = self.text[text].sum() + self.text[-1]
        b = self.page[page].sum() + self.page[-1]
        return np.array([a, b, self.joint @ np.array([np.clip(a, -20, 20), np.clip(b, -20, 20), 1])])


def run_slots(runs: np.ndarray) -> np.ndarray:
    slots = np.zeros(RUN_SLOTS, np.uint16)
    slots[runs] = np.arange(1, len(runs) + 1)
    return slots


def telling_runs(sample: DataFrame) -> np.ndarray:
    """The runs whose documents differ most in quality or toxicity, counted once for each document."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            kinds = 2 * (part["quality"].to_numpy() > 0) + (part["toxic"].to_numpy() > 0)
            slots = [np.unique(_runs(t or "")) for t in part["text"]]
            keys = np.concatenate([s.astype(np.int64) * 4 + k for s, k in zip(slots, kinds, strict=True)])
            found, n = np.unique(keys, return_counts=True)
            yield pd.DataFrame({"slot": found // 4, "kind": found % 4, "n": n})

    counts = (
        sample.select("text", "quality", "toxic").mapInPandas(count, "slot long, kind long, n long")
        .groupBy("slot").agg(*[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{k}")
                               for k in range(4)])
        .where("n0 + n1 + n2 + n3 >= 5").checkpoint()
    )
    all_of = {2 * (r.quality > 0) + (r.toxic > 0): r["count"]
              for r in sample.groupBy("quality", "toxic").count().collect()}
    best = []
    for bad in ((0, 1), (1, 3)):  # without quality; toxic
        total_bad = sum(all_of.get(k, 0) for k in bad) + 1
        total_good = sum(all_of.get(k, 0) for k in range(4) if k not in bad) + 1
        in_bad = sum(F.col(f"n{k}") for k in bad) / total_bad
        in_good = sum(F.col(f"n{k}") for k in range(4) if k not in bad) / total_good
        gap = F.pow(in_bad - in_good, 2) / (in_bad / total_bad + in_good / total_good + 1 / total_good ** 2)
        best += [r.slot for r in counts.orderBy(gap.desc(), "slot").limit(RUNS_KEPT // 2).collect()]
    return np.array(sorted(set(best)), np.int64)


def with_features(docs: DataFrame, runs: np.ndarray) -> DataFrame:
    """Each document's features in both views, as ``text`` and ``page``, in place of what they come from."""
    @F.pandas_udf("struct<text array<int>, page array<int>>")
    def features(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        slots = run_slots(runs)
        for text, lang, source, length in parts:
            yield pd.DataFrame({
                "text": [text_features(t, slots) for t in text],
                "page": [page_features(*p) for p in zip(lang, source, length.fillna(0), strict=True)]})

    used = ("text", "lang", "source", "n_chars")
    return docs.withColumn("_features", features(*used)).drop(*used).select("*", "_features.*").drop("_features")


def surest(others: DataFrame, weights: list[np.ndarray], calibrated: list[np.ndarray], joining: int) -> pd.DataFrame:
    """Of all documents in ``others``, those that a view is surest about: up to ``joining`` for each view and class."""
    @F.pandas_udf("array<double>")
    def chances(text: pd.Series, page: pd.Series) -> pd.Series:
        odds = []
        for rows, weight, (slope, offset) in zip((text, page), weights, calibrated, strict=True):
            starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])[:-1]]).astype(np.int64)
            odds.append(slope * (np.add.reduceat(weight[np.concatenate(rows.to_list())], starts) + weight[-1]) + offset)
        return pd.Series(list(1 / (1 + np.exp(-np.clip(np.stack(odds, 1), -50, 50)))), dtype=object)

    chance = F.col("chance")
    order = Window.partitionBy("view", "good").orderBy(F.abs(chance - 0.5).desc(), F.xxhash64("text", "page"))
    return (
        others.select("text", "page", F.posexplode(chances("text", "page")).alias("view", "chance"))
        .where(F.abs(chance - 0.5) > CONFIDENT - 0.5).withColumn("good", (chance > 0.5).cast("int"))
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= joining)
        .select("text", "page", "view", "good", "place").toPandas()
        .sort_values(["view", "good", "place"], ignore_index=True)
    )


def co_train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, joining: int = JOINING) -> TwoViews | None:
    """Fit both views; ``None`` if the labels don't show both classes.

    At most ``labelled`` labelled documents are learnt from.  In each round every
    unlabelled document is scored, and each view hands the other the up to
    ``joining`` documents of each class that it is surest about.
    """
    shared_dir(docs.sparkSession)
    known = labels.where("quality IS NOT NULL").select("doc_id", "quality", F.coalesce("toxic", F.lit(0)).alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    read = docs.select("doc_id", "text", "lang", "source", "n_chars")
    sample = read.join(F.broadcast(picked), "doc_id").checkpoint()
    runs = telling_runs(sample)
    rows = with_features(sample, runs).toPandas().sort_values("doc_id", kind="stable", ignore_index=True)
    good = ((rows["quality"] > 0) & ~(rows["toxic"] > 0)).to_numpy().astype(int)
    if not (good == 0).any() or not (good == 1).any():
        return None
    # Documents with the same features teach the same, so one of them is enough.
    others = with_features(read, runs).join(known, "doc_id", "left_anti").select("text", "page").distinct().checkpoint()

    sizes = {"text": SHAPES + len(runs), "page": PAGE_SIZE}
    views = [_dense(rows[name].tolist(), size) for name, size in sizes.items()]
    held = np.arange(len(good)) % 4 == 0
    joined = rows.iloc[:0].assign(view=0, good=0)
    for turn in range(ROUNDS):
        weights, calibrated = [], []
        for own, (name, size) in enumerate(sizes.items()):
            taught = joined[joined["view"] != own]
            x = np.concatenate([views[own][~held], _dense(taught[name].tolist(), size)])
            weights.append(_fit(x, np.concatenate([good[~held], taught["good"].to_numpy().astype(int)])))
            odds = np.stack([views[own][held] @ weights[own], np.ones(held.sum())], 1).astype(np.float32)
            calibrated.append(_fit(odds, good[held], alike=False))
        if turn < ROUNDS - 1:
            joined = surest(others, weights, calibrated, joining)
    both = np.stack([np.clip(x @ w, -20, 20) for x, w in zip(views, weights, strict=True)] + [np.ones(len(good))], 1)
    return TwoViews(runs, *weights, _fit(both[held].astype(np.float32), good[held], alike=False))


def score(docs: DataFrame, model: TwoViews | None) -> DataFrame:
    """The documents' columns with ``text_score``, ``page_score`` and ``quality_score``, each from 0 to 1."""
    if model is None:
        return docs.withColumns({c: F.lit(1.0) for c in ("text_score", "page_score", "quality_score")})

    @F.pandas_udf("array<double>")
    def rate(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        slots = model.slots()
        for text, lang, source, length in parts:
            odds = [model.scores(text_features(t, slots), page_features(*p))
                    for t, *p in zip(text, lang, source, length.fillna(0), strict=True)]
            yield pd.Series([1 / (1 + np.exp(-np.clip(o, -50, 50))) for o in odds], dtype=object)

    return docs.withColumn("_scores", rate("text", "lang", "source", "n_chars")).withColumns(
        {c: F.get("_scores", i) for i, c in enumerate(("text_score", "page_score", "quality_score"))}).drop("_scores")


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that the classifier takes for good, with all their columns as they were, whatever their names."""
    whole = docs.select(F.struct("*").alias("document"), "text", "lang", "source", "n_chars")
    return score(whole, co_train(docs, labels)).where(F.col("quality_score") >= least).select("document.*")


def rated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's scores by view and together, and whether it is kept."""
    docs = read_documents(spark, root)
    model = co_train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score(docs, model).select("doc_id", "text_score", "page_score", "quality_score",
                                     (F.col("quality_score") >= 0.5).alias("kept"))
