"""Test secret scanning. All credentials are synthetic, generated from seeded random characters."""

import random
import string

import pytest

from dimhist.llm.secret_scan import (
    find_common_words,
    find_candidates,
    classify_candidates,
    redact,
    train_forest,
)
from tests.llm.support import TEXT_SCHEMA, documents, words
from tests.support import assert_rows_equal, plans_run, table

FINDING_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
FILE_SCHEMA = f"{TEXT_SCHEMA}, path string"
DICTIONARY = words("dictionary", 60)


def random_string(seed, alphabet=string.ascii_letters + string.digits, length=32):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def make_findings(seeds):
    """Yield secrets and negatives that differ in one feature: context, path, dictionary words or character transitions."""
    for seed in seeds:
        hexadecimal = random_string(seed, "0123456789abcdef", 40)
        letters = random_string(seed, string.ascii_lowercase)
        joined_words = "".join(random.Random(seed).choices(DICTIONARY, k=9))[:32]
        yield "app.py", 'token = "', hexadecimal, '"', True
        yield "app.py", 'commit = "', hexadecimal, '"', False
        yield "app.py", "key=", random_string(seed), "", True
        yield "tests/app.py", "key=", random_string(seed), "", False
        yield "app.py", "password=", letters, "", True
        yield "app.py", "password=", joined_words, "", False
        yield "app.py", "key=", "".join(sorted(random_string(seed))), "", False


@pytest.fixture(scope="module")
def forest(spark):
    edge_cases = [
        (None, None, "x" * 20, None, False),
        ("a", "b", None, "c", True),
        ("a", "b", "unlabelled", "c", None),
    ]
    return train_forest(
        table(
            spark,
            FINDING_SCHEMA,
            [*make_findings(range(150)), *edge_cases, *edge_cases],
        ),
        DICTIONARY,
        max_findings=900,
    )


def test_classifies_held_out_findings(spark, forest):
    held_out = table(
        spark,
        FINDING_SCHEMA.replace("is_secret", "truth"),
        list(make_findings(range(1000, 1100))),
    )
    predictions = classify_candidates(held_out, forest).collect()
    assert sum(row.is_secret == row.truth for row in predictions) >= 0.98 * len(
        predictions
    )


def test_candidates_include_offsets_and_context(spark):
    first = random_string(1)
    second = random_string(2, length=9) + "!"
    text = f'😀é above\nkey={first}; pw: "{second}" then {first}\nbelow short=abc'
    assert_rows_equal(
        find_candidates(table(spark, FILE_SCHEMA, [(1, text, None)])).select(
            "start", "value", "before", "after"
        ),
        [
            (text.index(first), first, "key=", '; pw: "'),
            (text.index(second), second, '; pw: "', '" then '),
            (text.rindex(first), first, '" then ', ""),
        ],
    )


def test_redacts_secrets_and_handles_edge_cases_without_python_udfs(spark, forest):
    secret, commit_hash = (random_string(seed, "0123456789abcdef", 40) for seed in "ab")
    text, redacted_text = (
        f'é token = "{value}"\ncommit = "{commit_hash}"\n'
        for value in (secret, "[SECRET]")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, text * 3000),
        (5, " " + "x" * 200_000),
    ]
    files = table(
        spark,
        f"{FILE_SCHEMA}, value int, cuts int",
        [(*row, "app.py", 1, None) for row in rows],
    )
    with plans_run(spark) as plans:
        redacted = redact(
            files, classify_candidates(find_candidates(files), forest)
        ).collect()
    assert_rows_equal(
        redacted,
        [
            (id_, original and original.replace(text, redacted_text), "app.py", 1, None)
            for id_, original in rows
        ],
    )
    assert not any(
        node in plan for plan in plans for node in ("EvalPython", "InPandas", "InArrow")
    )


def test_untrained_forest_flags_every_candidate_as_secret(spark):
    untrained = train_forest(
        table(spark, FINDING_SCHEMA, []), find_common_words(documents(spark, []))
    )
    candidates_df, empty_df = (
        find_candidates(table(spark, FILE_SCHEMA, rows))
        for rows in ([(1, random_string(1), "a")], [])
    )
    assert classify_candidates(candidates_df, untrained).first().is_secret
    assert classify_candidates(empty_df, untrained).count() == 0


def test_dictionary_contains_most_frequent_words(spark):
    docs = documents(spark, ["The cat, the dog.", None, "a b52x b52x b52x THE dog ant"])
    assert find_common_words(docs, 3) == ["the", "dog", "ant"]
