"""Test week argument parsing and JSON configuration loading."""

from __future__ import annotations

import json
from fractions import Fraction

import pytest

from basketlift.config import MatchSettings, load_settings
from basketlift.weeks import ALL_WEEKS, Weeks
from tests.support import day


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ("2025-01-14", "2025-01-20"),
        ("2025-01-13", "2025-01-18"),
        ("2025-01-13", "2025-01-26"),
        ("2025-01-13", "2025-01-12"),
        ("20250113", "20250119"),
        ("2025-1-13", "2025-1-19"),
        ("2025-02-31", "2025-03-09"),
    ],
)
def test_parse_requires_valid_dates_spanning_one_monday_to_sunday_week(start, end):
    with pytest.raises(ValueError):
        Weeks.parse(start, end)


def test_weeks_membership():
    one_week = Weeks.parse("2025-01-13", "2025-01-19")
    two_weeks = Weeks.of([day(14), day(0)])

    assert day(0) in one_week and day(14) in two_weeks and day(7) in ALL_WEEKS
    assert day(14) not in one_week and day(7) not in two_weeks


@pytest.mark.parametrize("choice", ["environment", "banner", "matching"])
def test_unknown_choices_are_rejected(choice):
    with pytest.raises(ValueError, match=f"unknown {choice}"):
        load_settings(**{choice: "staging"})


def test_custom_config_file_overrides_individual_keys(tmp_path):
    overrides = {
        "tables": {"publish": "lift"},
        "sources": {"ad_click": "clicks"},
        "attribution_hours": 24,
    }
    (tmp_path / "prod.json").write_text(json.dumps(overrides))

    settings = load_settings("prod", config_dir=str(tmp_path))

    assert (settings.tables["publish"], settings.tables["match"]) == ("lift", "pairs")
    assert (settings.sources["ad_click"], settings.attribution_hours) == ("clicks", 24)


def test_group_weights_are_split_into_exact_feature_weights():
    fifth = Fraction(1, 5)

    assert load_settings(matching="weighted").matching.feature_weights == [
        2 * fifth,
        *[fifth] * 3,
    ]
    assert load_settings().matching.feature_weights == [1] * 4


@pytest.mark.parametrize(
    "fault", [{"weights": {"b": 1}}, {"weights": {"a": 0}}, {"neighbours": 0}]
)
def test_invalid_match_settings_are_rejected(fault):
    with pytest.raises(ValueError):
        MatchSettings({"a": ["spend_8wk"]}, **fault)
