"""Secret detection in text: a broad regex finds candidates, and a random forest filters out false positives.

Features cover a candidate's length, character class transitions, dictionary coverage, document path
and surrounding words. The forest is trained on labelled findings with Spark ML, and its trees are
converted to ``CASE`` expressions, so scanning uses only built-in functions.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    when,
    xxhash64,
)

from dimhist.llm.frames import (
    attach,
    bounded_sample,
    pack_input_columns,
    quoted_col,
    text_or_empty,
    unpack_input_columns,
)
from dimhist.sources.scratch import materialize, tidying_up

# Characters of context on either side of a candidate.
CONTEXT_CHARS = 48

# Matches a quoted value after = or :, an unquoted value right after =, or any long key-like string.
_CANDIDATE_PATTERN = "|".join(
    [
        r"""(?<=["'])(?<=[=:] {0,2}.)[^\s"']{8,}+(?=["'])""",
        r"""(?<==)[^\s"'&;,=][^\s"'&;,]{7,}+""",
        r"(?<![\w+/-])[\w+/-]{16,}+={0,2}",
    ]
)
_DICTIONARY_WORD_PATTERN = "(?<![a-z0-9])[a-z]{3,12}+(?![a-z0-9])"

# Keywords in a candidate's context or document path that suggest a secret or a benign value.
_SECRET_WORD_PATTERN = "secret|token|passw|pwd|key|auth|bearer|credential|private"
_BENIGN_WORD_PATTERN = r"sha\d|md5|hash|digest|checksum|commit|revision|etag|uuid|(?<![a-z])id\b|version|example"
_SECRET_PATH_PATTERN = "env|conf|secret|credential|settings|deploy|prod"
_BENIGN_PATH_PATTERN = "test|example|sample|fixture|doc|readme|lock"


@dataclass(frozen=True)
class SecretForest:
    """A trained forest and its dictionary. Each tree is a SQL expression over the features that returns 1 or 0."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]


def find_common_words(
    docs: DataFrame, size: int = 2000, *, text_column: str = "text"
) -> list[str]:
    """Return the ``size`` most frequent ASCII words of 3 to 12 letters, breaking ties alphabetically."""
    words = regexp_extract_all(
        lower(text_or_empty(text_column)), lit(_DICTIONARY_WORD_PATTERN), 0
    )
    counts = docs.select(explode(words).alias("word")).groupBy("word").count()
    return [
        row.word for row in counts.orderBy(desc("count"), "word").limit(size).collect()
    ]


def find_candidates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "path",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``path``, ``start``, ``value``, ``before`` and ``after`` per candidate.

    ``start`` is a zero-based code point offset. Context stops at a line break or an adjacent candidate.
    Each text is split once, so the cost is linear regardless of the number of candidates. Null and empty
    texts yield no rows. Rows are deduplicated by id, path and text, and other columns are ignored.
    """
    text = text_or_empty(text_column)
    df = docs.select(
        quoted_col(id_column).cast("long"),
        xxhash64(text),
        text_or_empty(path_column),
        text,
    )
    doc_keys = ["doc_id", "text_hash", "path"]
    df = df.toDF(*doc_keys, "text").withColumn(
        "value", regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    )
    df = df.select(
        *doc_keys,
        "value",
        when(F.size("value") > 0, split("text", _CANDIDATE_PATTERN)).alias("gaps"),
    )
    candidates_sql = f"""transform(value, (found, at) -> struct(
        at AS number, found AS value, length(gaps[at]) AS skipped,
        substring_index(right(gaps[at], {CONTEXT_CHARS}), '\\n', -1) AS before,
        substring_index(left(gaps[at + 1], {CONTEXT_CHARS}), '\\n', 1) AS after))"""
    candidates = df.selectExpr(*doc_keys, f"inline({candidates_sql})").distinct()
    running_window = Window.partitionBy(*doc_keys).orderBy("number")
    start = F.sum(col("skipped") + F.length("value")).over(running_window) - F.length(
        "value"
    )
    return candidates.select(
        *doc_keys, start.alias("start"), "value", "before", "after"
    )


@tidying_up()
def train_forest(
    findings: DataFrame,
    dictionary: Iterable[str],
    *,
    max_findings: int = 20_000,
    trees: int = 25,
    depth: int = 8,
    seed: int = 0,
) -> SecretForest:
    """Train on a seeded sample of at most ``max_findings`` rows of ``path, before, value, after, is_secret``.

    Duplicates and rows without a label or a value are dropped. If no rows remain, the forest
    classifies every candidate as a secret.
    """
    dictionary = tuple(dictionary)
    column_names = ["path", "before", "value", "after"]
    text_columns = (text_or_empty(name).alias(name) for name in column_names)
    labelled = findings.select(
        *text_columns, col("is_secret").cast("double").alias("label")
    )
    valid_df = labelled.where("label IS NOT NULL AND value != ''").distinct()
    features = _build_feature_columns(dictionary)
    sample = materialize(
        bounded_sample(valid_df, valid_df.columns, max_findings, seed).withColumns(
            features
        )
    )
    if sample.isEmpty():
        return SecretForest(("1",), dictionary)
    training_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(sample)
    model = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=2, seed=seed
    ).fit(training_df)
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return SecretForest(
        tuple(_tree_to_sql(lines, list(features)) for lines in tree_dumps), dictionary
    )


def classify_candidates(
    candidates: DataFrame, forest: SecretForest, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the fraction of trees that predict a secret) and ``is_secret`` (``score >= threshold``)."""
    df = pack_input_columns(
        candidates,
        **{name: text_or_empty(name) for name in ("path", "before", "value", "after")},
    )
    # A higher-order function forces interpreted evaluation. Codegen would exceed the JVM method size limit.
    votes = expr(
        f"aggregate(array({', '.join(forest.trees)}), 0, (votes, vote) -> votes + vote)"
    )
    scored = df.withColumns(_build_feature_columns(forest.dictionary)).withColumn(
        "score", votes / len(forest.trees)
    )
    return unpack_input_columns(
        scored, {"score": col("score"), "is_secret": col("score") >= threshold}
    )


def redact(
    docs: DataFrame,
    classified: DataFrame,
    mask: str = "[SECRET]",
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row of ``docs``, replacing each candidate classified as a secret with ``mask``."""
    spans = expr(
        "flatten(sort_array(collect_set(array(int(start), int(start) + length(value))))) AS cuts"
    )
    spans_by_doc = materialize(
        classified.where("is_secret").groupBy("doc_id", "text_hash").agg(spans)
    )
    join_keys = {
        "doc_id": quoted_col(id_column).cast("long"),
        "text_hash": xxhash64(text_or_empty(text_column)),
    }
    df = attach(
        pack_input_columns(docs, **join_keys), spans_by_doc, list(join_keys), "left"
    ).withColumn("text", col("carried")[text_column])
    df = df.withColumn("cuts", expr("concat(array(0), cuts, array(length(text)))"))
    unmasked_segments = expr(
        "transform(sequence(0, size(cuts) - 2, 2), i -> substring(text, cuts[i] + 1, cuts[i + 1] - cuts[i]))"
    )
    masked_text = when(col("cuts").isNull(), col("text")).otherwise(
        array_join(unmasked_segments, mask)
    )
    return unpack_input_columns(df, {text_column: masked_text})


def _build_feature_columns(dictionary: Iterable[str]) -> dict[str, Column]:
    length = greatest(F.length("value"), lit(1))
    dictionary_pattern = _build_trie_regex(
        sorted({word.lower() for word in dictionary if word})
    )
    preceding_words = lower(
        substring_index(regexp_replace("before", r"""[\s=:"']+$""", ""), " ", -2)
    )

    def match_rate(pattern: str) -> Column:
        return regexp_count("value", lit(pattern)) / length

    features = {
        "length": length,
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "hex_digits": match_rate("[0-9a-fA-F]"),
        "digit_transitions": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "sign_transitions": match_rate(
            r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"
        ),
        "repeats": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(lower("value"), dictionary_pattern, "")) / length,
        "secret_path": lower("path").rlike(_SECRET_PATH_PATTERN),
        "harmless_path": lower("path").rlike(_BENIGN_PATH_PATTERN),
        "assigned": col("before").rlike(r"""[=:] *["']?$"""),
        "secret_word_before": preceding_words.rlike(_SECRET_WORD_PATTERN),
        "harmless_word_before": preceding_words.rlike(_BENIGN_WORD_PATTERN),
        "secret_word_after": lower("after").rlike(_SECRET_WORD_PATTERN),
        "harmless_word_after": lower("after").rlike(_BENIGN_WORD_PATTERN),
    }
    return {name: value.cast("double") for name, value in features.items()}


def _build_trie_regex(words: list[str]) -> str:
    """Build a longest-match regex from sorted words, structured as a trie so that mismatches fail fast."""
    by_letter = groupby(filter(None, words), key=lambda word: word[0])
    branches = [
        re.escape(letter) + _build_trie_regex([word[1:] for word in group])
        for letter, group in by_letter
    ]
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}" if branches else ""


def _tree_to_sql(lines: Iterator[str], feature_names: list[str]) -> str:
    """Convert the subtree starting at the next line of ``toDebugString`` output to a SQL expression."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return str(int(float(line.split()[-1])))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right_sql = _tree_to_sql(lines, feature_names)
    return f"CASE WHEN {feature_names[int(feature_index)]} <= {threshold}D THEN {left_sql} ELSE {right_sql} END"
