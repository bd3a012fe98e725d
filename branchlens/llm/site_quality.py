"""Quality classifier that combines a document's own evidence with that of its site.

Traits of a document (its words, how they begin and a few properties of its form)
give evidence for or against each label; a sparse logistic regression learns their
weights from labelled documents. Sites say more: the
evidence of all documents is summed per host and per path, and each site's rate
is shrunk towards the level above it, the more so the fewer documents it has. How
far is estimated from how much the sites differ (empirical Bayes). A document's
probability combines its evidence with the rate of its path.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.llm.storage import stored

SAMPLE = 20_000  # labelled documents to learn from, at most
MAX_TRAITS = 2**15  # traits to learn weights for, the most frequent ones
PENALTY = 1e-4  # on the sum of weights; leaves most of them at zero
START = 5  # letters of a word's beginning
LABELS = ("quality", "toxic")
SIGNS = "#*$%&|<>!"


def traits(text: str | None) -> set[str]:
    """The words of a text and, marked by a leading space, their beginnings and properties of its form."""
    words = (text or "").split()
    if not words:
        return {" empty"}
    lower = {w.lower().strip(".,;:?" + SIGNS) for w in words}
    share = lambda count: min(10, 10 * count // len(words))
    return lower | {" " + word[:START] for word in lower if len(word) > START} | {
        f" signs {share(sum(map(text.count, SIGNS)))}",
        f" capitals {share(sum(map(str.isupper, words)))}",
        f" distinct {share(len(lower))}",
        f" length {len(words).bit_length()}",
    }


def learn_weights(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[dict, tuple]:
    """Weights of telling traits, and the log-odds of a document without any.

    Learns from up to ``sample`` labelled documents, picked by a hash of the id.
    Returns {trait: one weight per label} and one value per label.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("toxic").isNotNull()).dropDuplicates(["doc_id"])
    known = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", *LABELS))

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(traits(t.as_py())) for t in texts], pa.list_(pa.string()))

    rows = docs.select("doc_id", "text").join(known, "doc_id")
    rows = stored(rows.select(*LABELS, F.arrow_udf(of_batch, "array<string>")("text").alias("traits")), "labelled-traits")
    count = rows.agg(F.count("*").alias("n"), *[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in LABELS]).first()
    weights: dict[str, list[float]] = {}
    base = [math.log((count[x] + 0.5) / (count["n"] - count[x] + 0.5)) for x in LABELS]
    if count["n"]:
        rare = 3 if count["n"] >= 100 else 1
        vectors = CountVectorizer(inputCol="traits", outputCol="present", binary=True, minDF=rare, vocabSize=MAX_TRAITS).fit(rows)
        names = vectors.vocabulary  # each access fetches the whole list from the JVM
        learned = vectors.transform(rows).coalesce(4).cache()  # bounded sample; Spark adds up four parts in one stage, more in two
        for i, label in enumerate(LABELS):
            if not 0 < count[label] < count["n"]:
                continue  # all alike; nothing to tell apart
            model = LogisticRegression(
                featuresCol="present", labelCol=label, regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60
            ).fit(learned)
            base[i] = float(model.intercept)
            for at, weight in enumerate(model.coefficients.toArray()):
                if weight:
                    weights.setdefault(names[at], [0.0] * len(LABELS))[i] = float(weight)
        learned.unpersist()
    return weights, tuple(base)


def evidence(text: Column, weights: dict, base: tuple) -> Column:
    """Struct of a text's log-odds for each label, from its traits alone."""

    def of_batch(texts: pa.Array) -> pa.Array:
        found = [[weights[t] for t in sorted(weights.keys() & traits(text.as_py()))] for text in texts]
        sums = [pa.array([base[i] + sum(w[i] for w in known) for known in found], pa.float64()) for i in range(len(LABELS))]
        return pa.StructArray.from_arrays(sums, names=list(LABELS))

    return F.arrow_udf(of_batch, "quality double, toxic double").asNondeterministic()(text)


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def shrunk_rates(sites: DataFrame, label: str, prior: Column) -> Column:
    """Rate of each site, drawn towards ``prior`` as far as the sites' differences suggest.

    ``sites`` has ``n`` documents and the expected number with the label in
    ``label``. A site counts like its own documents plus so many typical ones.
    """
    rate = F.col(label) / F.col("n")
    spread = (F.col("n") * (rate - prior) ** 2, prior * (1 - prior))
    row = sites.agg(F.sum(spread[0]).alias("seen"), F.sum(spread[1]).alias("chance"), F.sum("n").alias("n"), F.count("*").alias("sites")).first()
    between = max(0.0, (row["seen"] or 0.0) - (row["chance"] or 0.0)) / max(row["n"] or 1, 1)
    typical = (row["chance"] or 0.0) / max(row["sites"] or 1, 1)
    strength = min(max(typical / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return (F.col(label) + strength * prior) / (F.col("n") + strength)


def site_rates(scored: DataFrame) -> DataFrame:
    """``host``, ``path``, the shrunk rate of each label for every path, and the overall rate."""
    sums = [F.sum(label).alias(label) for label in LABELS]
    paths = stored(scored.groupBy("host", "path").agg(F.count("*").alias("n"), *sums), "path-evidence")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), *sums)
    whole = hosts.agg(F.sum("n").alias("n"), *sums).first()
    overall = {label: ((whole[label] or 0.0) + 0.5) / ((whole["n"] or 0) + 1.0) for label in LABELS}
    for label in LABELS:
        hosts = hosts.withColumn(f"{label}_rate", shrunk_rates(hosts, label, F.lit(overall[label])))
    hosts = hosts.select(F.col("host").alias("of_host"), *[F.col(f"{label}_rate").alias(f"host_{label}") for label in LABELS])
    both = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
    rates = [shrunk_rates(both, label, F.col(f"host_{label}")).alias(f"{label}_rate") for label in LABELS]
    rates += [F.lit(overall[label]).alias(f"{label}_overall") for label in LABELS]
    return stored(both.select("host", "path", *rates), "site-rates")


def classify(docs: DataFrame, labels: DataFrame, host: Column, path: Column, sample: int = SAMPLE) -> DataFrame:
    """Quality and toxicity of every document (``doc_id``, ``text``).

    Returns ``doc_id``, the probabilities ``quality`` and ``toxic``, and ``kept``:
    likely good and likely not toxic. ``labels`` has ``doc_id`` and 0 or 1 for
    ``quality`` and ``toxic``; rows with a null label aren't learned from. Null
    hosts and paths are sites of their own. Without labels both are 0.5.
    """
    weights, base = learn_weights(docs, labels, sample)
    own = docs.select("doc_id", host.alias("host"), path.alias("path"), evidence(F.col("text"), weights, base).alias("own"))
    own = stored(own, "document-evidence")
    expected = [_probability(F.col(f"own.{label}")).alias(label) for label in LABELS]
    rates = site_rates(own.select("host", "path", *expected)).withColumnsRenamed({"host": "site", "path": "section"})
    placed = own.join(rates, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("section")))
    site = lambda label: _log_odds(F.col(f"{label}_rate")) - _log_odds(F.col(f"{label}_overall"))
    final = [_probability(F.col(f"own.{label}") + site(label)).alias(label) for label in LABELS]
    return placed.select("doc_id", *final).withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5))
