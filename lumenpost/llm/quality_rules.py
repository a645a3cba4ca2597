"""Quality rules as weak supervision: rules vote, a model weighs the votes.

Every rule looks at one trait of a document and votes good, bad or nothing.  No
rule decides alone.  Expectation-maximisation estimates, from the votes of all
documents and without labels, how often each rule is right about good and about
bad documents; a document's posterior probability of being good follows from
that.  Documents with the same votes are counted once, so an iteration reads at
most ``3 ** len(RULES)`` rows, whatever the size of the corpus.

Everything runs as built-in column expressions.  Repeated eight-word windows are
found by their 64-bit hashes within one document.

Defined cases: a null text has no words and fails the base rule like any text of
fewer than 20 words; every row gets a result row, repeated ones too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.llm.texts import WHITE_SPACE, or_empty, read_documents
from lumenpost.session import shared_dir

WINDOW_WORDS = 8
#: Rules are written to fire on one good document in 200 at most; the estimates keep to that.
LEAST_RIGHT_ON_GOOD = 0.995
#: There are several kinds of bad document and each rule sees one or two, so none sees over half of all.
MOST_RIGHT_ON_BAD = 0.5

#: Name, condition for a bad vote, condition for a good vote; neither is no vote.
RULES = (
    ("symbols", "5 * n_symbols > n_words", "20 * n_symbols <= n_words"),
    ("shouting", "10 * n_capitals > 4 * word_chars OR 5 * n_shouts > n_words",
     "10 * n_capitals <= 2 * word_chars AND 50 * n_shouts <= n_words"),
    ("repeated_lines", "10 * n_dup_lines > 5 * n_lines", "10 * n_dup_lines <= n_lines"),
    ("repeated_words", "10 * n_repeat_words > 3 * n_words", "20 * n_repeat_words <= n_words"),
    ("vocabulary", "n_words >= 50 AND 20 * n_distinct < 3 * least(n_words, 400)",
     "n_words >= 50 AND 10 * n_distinct >= 3 * least(n_words, 400)"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words",
     "word_chars BETWEEN 3 * n_words AND 12 * n_words"),
    ("length", "n_words < 20", "n_words >= 40"),
)


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _joined(hashes: str, width: int) -> Column:
    """Each window's hash joined with that of the window ``width`` words later."""
    return F.transform(hashes, lambda half, i: F.xxhash64(half, F.get(hashes, i + width)))


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(
            F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, i: (
            F.coalesce(F.get(ordered, i - 1)["h"] == w["h"], F.lit(False))
            | F.coalesce(F.get(ordered, i + 1)["h"] == w["h"], F.lit(False))))
        return _with(F.sort_array(F.transform(same, lambda w: w["at"])), covered)

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _with(ordered, repeated)).otherwise(0)


def traits(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules look at, over each whole text."""
    words = F.array_remove(F.split(or_empty(), WHITE_SPACE), "")
    lines = F.filter(F.split(or_empty(), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select("doc_id", "text", words.alias("words"), lines.alias("lines")).select(
        "*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")).withColumn("windows", F.col("hashes"))
    width = 1
    while width < WINDOW_WORDS:  # a window's hash is that of its two halves' hashes
        counted = counted.withColumn("windows", _joined("windows", width))
        width *= 2
    whole = F.slice("windows", F.lit(1), F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(0)))
    counted = counted.withColumn("windows", whole)
    counts = {
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(or_empty(), F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("windows")), "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(or_empty(), F.lit(r"\p{Lu}")),
        "n_shouts": F.regexp_count(or_empty(), F.lit("!!")), "n_distinct": F.size(F.array_distinct("hashes")),
    }
    return counted.select("doc_id", *[c.cast("long").alias(name) for name, c in counts.items()])


@dataclass
class VoteModel:
    """How often rules are right: shares of good documents voted good, and of bad ones voted bad."""

    prior: float
    right_on_good: list[float]
    right_on_bad: list[float]

    def posterior(self) -> Column:
        """Probability that a document with these ``votes`` is good."""
        odds = F.log(F.lit(self.prior / (1 - self.prior)))
        for i, (good, bad) in enumerate(zip(self.right_on_good, self.right_on_bad, strict=True)):
            vote = F.get("votes", i)
            odds += (F.when(vote > 0, F.log(F.lit(good / (1 - bad))))
                     .when(vote < 0, F.log(F.lit((1 - good) / bad))).otherwise(0.0))
        return 1 / (1 + F.exp(-odds))


def fit_votes(votes: DataFrame, rules: int = len(RULES), iterations: int = 20) -> VoteModel:
    """Estimate the model from the ``votes`` of all documents by expectation-maximisation.

    Good documents are those on which hardly any rule fires, which tells the two
    classes apart.
    """
    patterns = votes.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    model = VoteModel(0.8, [LEAST_RIGHT_ON_GOOD] * rules, [0.4] * rules)
    for _ in range(iterations):
        good, bad = F.col("n") * F.col("p"), F.col("n") * (1 - F.col("p"))
        sums = [F.sum(good), F.sum(bad)]
        for i in range(rules):
            vote = F.get("votes", i)
            sums += [F.sum(F.when(vote > 0, good)), F.sum(F.when(vote != 0, good)),
                     F.sum(F.when(vote < 0, bad)), F.sum(F.when(vote != 0, bad))]
        all_good, all_bad, *parts = [x or 0.0 for x in patterns.withColumn("p", model.posterior()).agg(*sums).first()]

        def share(hits: float, of: float, least: float, most: float) -> float:
            return min(most, max(least, (hits + 1) / (of + 2)))

        model = VoteModel(
            min(0.99, max(0.5, (all_good + 1) / (all_good + all_bad + 2))),
            [share(parts[i], parts[i + 1], LEAST_RIGHT_ON_GOOD, 0.9999) for i in range(0, len(parts), 4)],
            [share(parts[i + 2], parts[i + 3], 0.01, MOST_RIGHT_ON_BAD) for i in range(0, len(parts), 4)])
    return model


def judge(docs: DataFrame, least_quality: float = 0.5) -> DataFrame:
    """Each document's counts, the base rule's verdict, its posterior quality and whether it is kept.

    The base rule fails documents of fewer than 20 words and those with over 30
    percent of their words in repeated windows; the votes decide on the others.
    """
    shared_dir(docs.sparkSession)
    counts = traits(docs).checkpoint()
    votes = F.array(*[F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END") for _, bad, good in RULES])
    voted = counts.withColumn("votes", votes)
    model = fit_votes(voted)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return voted.withColumn("quality", model.posterior()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= least_quality)).alias("kept"), "quality", "votes")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's rule counts and verdict."""
    return judge(read_documents(spark, root))
