"""Secrets in texts: a pattern search whose false positives a random forest removes.

Candidates are long runs of letters and digits that look generated, and whatever is
assigned to a name such as "password". The forest sees their length, how often neighbouring characters change class, how much of
them dictionary words cover, whether they are part of a path, and the words before them.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = r"A-Za-z0-9+/_.\-"
# A run of 16 characters or more, not part of a mail address, that has a digit or
# changes three times from small to capital letters.
LONG_RUN = rf"(?<![{RUN}])(?=[A-Za-z+/_.\-]*+[0-9]|(?:[A-Z]*+[a-z]++){{3}}[A-Z])[{RUN}]{{16,}}+(?!@)"
# Six characters or more behind a name for secrets and "=" or ":". The first
# look back is short, as it is tried everywhere.
ASSIGNED = (r"(?<=[=:][ \"']{0,2})(?<=(?i:password|passwd|pwd|secret|token|api.?key|access.?key|credential)"
            r"[\"']?\s{0,2}[=:][ \"']{0,2})[^\s\"'<>,;]{6,}+")
CANDIDATE = f"{LONG_RUN}|{ASSIGNED}"
# Characters before a candidate that are looked at.
CONTEXT = 40
# Candidates whose places are added up one by one.
CHUNK = 256

# Words that occur inside names, paths and placeholders but not in generated values.
DICTIONARY = ("example sample test demo dummy placeholder change your here key token secret password user admin "
              "image images static assets build version release index main module file path data http www com "
              "org html json config default local server client service").split()
NEIGHBOURS = {
    "names_secret": r"(?i)(password|passwd|pwd|secret|token|api.?key|access.?key|credential|auth)\W*$",
    "names_digest": r"(?i)(commit|sha1|sha256|md5|checksum|digest|hash|revision|etag|uuid|build|order|invoice)\W*$",
    "assigned": r"[=:]\s*[\"']?$",
}
FEATURES = ["length", "transitions", "dictionary", "in_path", "digits", "capitals", *NEIGHBOURS]


def _share_removed(value: Column, pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)


def _given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once, also where ``then`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), then), 0)


def _running_sums(steps: Column) -> Column:
    """Sums of the array ``steps`` up to each element, from the sums of whole chunks and the rest of one."""
    total = lambda first, count: F.aggregate(F.slice(steps, first + 1, count), F.lit(0), lambda a, b: a + b)
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / CHUNK).cast("int")),
                         lambda chunk: total(chunk * CHUNK, F.lit(CHUNK)))
    before = F.aggregate(chunks, F.array(F.lit(0)), lambda done, one: F.concat(done, F.array(F.element_at(done, -1) + one)))
    return _given(before, lambda before: F.transform(steps, lambda _, i: F.get(
        before, F.floor(i / CHUNK).cast("int")) + total(i - i % CHUNK, i % CHUNK + 1)))


def candidates(texts: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and one row per candidate: its place in the text, value and context."""

    def located(parts: Column) -> Column:
        found, between = parts["found"], parts["between"]
        # Each candidate begins after the one before it and the text between them.
        steps = F.transform(found, lambda _, i: F.length(F.get(between, i)) + F.coalesce(
            F.length(F.get(found, i - 1)), F.lit(1)))
        # Six candidates and what parts them are longer than a context.
        context = lambda i: F.right(F.concat(
            *[F.coalesce(F.get(part, i - back), F.lit("")) for back in range(6, 0, -1) for part in (between, found)],
            F.get(between, i)), F.lit(CONTEXT))
        return _given(steps, lambda steps: F.arrays_zip(
            _running_sums(steps).alias("place"), found.alias("value"),
            F.transform(found, lambda _, i: context(i)).alias("context")))

    parts = F.struct(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"),
                     F.split("text", CANDIDATE).alias("between"))
    return (texts.where(F.col("text").rlike(CANDIDATE)).select(*keep, F.inline(_given(parts, located)))
            .toDF(*keep, "place", "value", "context"))


def with_features(found: DataFrame) -> DataFrame:
    """Adds the columns ``FEATURES`` to candidates (value, context)."""
    value = F.col("value")
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        value, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    return found.select(
        "*", F.length(value).cast("double").alias("length"),
        ((F.length(classes) - 1) / F.length(value)).alias("transitions"),
        _share_removed(value, f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}").alias("dictionary"),
        (value.contains("/") | F.col("context").rlike(r"[/\\]$")).cast("double").alias("in_path"),
        _share_removed(value, "[0-9]").alias("digits"), _share_removed(value, "[A-Z]").alias("capitals"),
        *[F.col("context").rlike(pattern).cast("double").alias(name) for name, pattern in NEIGHBOURS.items()])


def train_secret_filter(findings: DataFrame, trees: int = 30, depth: int = 8, seed: int = 7) -> PipelineModel:
    """Fit the forest on labelled ``findings``: text and label, 1 for a text whose candidate is a secret."""
    rows = with_features(candidates(findings.where("label is not null"), ["label"]))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth,
                                    seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(
        rows.withColumn("label", F.col("label").cast("double")))


def find_secrets(docs: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """Candidates of ``docs`` (doc_id, text) with the forest's verdict.

    Returns doc_id, place (of the first character, from 1), length, value_sha256
    (the value itself is not repeated), score and is_secret. A value that
    stands in a text several times has a row for each place. Null and empty texts have no candidates.
    """
    scored = model.transform(with_features(candidates(docs.select("doc_id", "text"), ["doc_id"])))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "place", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
                         score.alias("score"), (score >= threshold).alias("is_secret"))
