"""Tests for parsing and validating load specs."""

import json

import pytest

from dimhist.errors import SpecError
from dimhist.plans.tables import SPECS_DIR
from dimhist.spec import Field, LoadSpec, ValidationPolicy, Tracking

SPEC_DOCUMENT = {
    "sourceDatabase": "landing",
    "sourceTable": "staged",
    "targetDatabase": "warehouse",
    "targetTable": "people",
    "outputTable": "people_next",
    "keys": [{"no": "id"}, {"land": "country"}],
    "fields": [
        {"sourceField": "town", "targetField": "city", "type": "2"},
        {"sourceField": "score", "targetField": "score", "type": "1"},
        {"sourceField": "note", "targetField": "note"},
    ],
    "comment": "members without a meaning are ignored",
}


def parse_with_overrides(**overrides):
    return LoadSpec.from_json(json.dumps(SPEC_DOCUMENT | overrides))


def single_field_override(target="city", **options):
    return {"fields": [{"sourceField": "town", "targetField": target, **options}]}


def test_keys_and_fields_preserve_order_and_tracking():
    spec = parse_with_overrides().dimension
    assert spec.keys == ["id", "country"]
    assert spec.fields == (
        Field("town", "city", Tracking.TYPE2),
        Field("score", "score", Tracking.TYPE1),
        Field("note", "note", Tracking.UNTRACKED),
    )


def test_parses_options():
    spec = parse_with_overrides(
        rankBy=["at"],
        snapshotColumn="run",
        closeAbsent=True,
        onProblems="refuse",
        deduplicated=True,
    )
    assert (spec.dimension.rank_by, spec.dimension.deduplicated) == (("at",), True)
    assert (spec.snapshot_column, spec.close_absent, spec.on_problems) == (
        "run",
        True,
        ValidationPolicy.REFUSE,
    )


@pytest.mark.parametrize(
    "members",
    [
        {"keys": []},
        {"keys": [{}]},
        {"keys": ["id"]},
        {"keys": [{"no": 1}]},
        {"fields": None},
        {"fields": [{"targetField": "city"}]},
        single_field_override(type="3"),
        single_field_override(type=2),
        single_field_override(type=None),
        single_field_override(unordered="yes"),
        single_field_override("version"),
        single_field_override("Begin_Date"),
        single_field_override("ID"),
        {"sourceTable": ""},
        {"outputTable": "People"},
        {"onProblems": "ignore"},
        {"rankBy": "at"},
    ],
    ids=json.dumps,
)
def test_rejects_invalid_properties(members):
    with pytest.raises(SpecError):
        parse_with_overrides(**members)


@pytest.mark.parametrize("text", ["", "[]", "null", json.dumps(SPEC_DOCUMENT)[:40]])
def test_rejects_malformed_or_non_object_json(text):
    with pytest.raises(SpecError):
        LoadSpec.from_json(text)


def test_rejects_missing_file(tmp_path):
    with pytest.raises(SpecError, match="cannot be read"):
        LoadSpec.from_file(tmp_path / "none.json")


def test_bundled_specs_are_valid():
    assert [LoadSpec.from_file(path) for path in SPECS_DIR.glob("*.json")]
