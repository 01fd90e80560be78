"""Run settings, loaded from `common.json` with overrides from the environment's JSON file."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from importlib.resources import files
from pathlib import Path

ENVIRONMENTS = ("dev", "prod")
GROUP_MATCHING_MODES = ("literal", "pattern")


@dataclass(frozen=True)
class MatchSettings:
    """Settings for nearest-neighbour matching of target and control customers.

    A group's weight is split equally among its features; without weights, every feature has weight 1.
    The `block_by` columns are blocking keys: customers are compared only within the same block.
    A positive `slack` enables approximate search, which accepts a control up to that fraction further away
    than the nearest. A `recall` below 1 enables hash-based search, which suits high-dimensional features:
    that fraction of targets gets its nearest control, and no match is more than `tolerance` further away.
    If `export_columns` is unset, columns whose names refer to a customer, distance or offer are exported.
    """

    feature_groups: Mapping[str, Sequence[str]]
    weights: Mapping[str, float] | None = None
    block_by: Sequence[str] = ()
    neighbours: int = 1
    slack: float = 0.0
    export_columns: Sequence[str] | None = None
    export_header: bool = True
    recall: float = 1.0
    tolerance: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.features or len(set(self.features)) < len(self.features):
            raise ValueError("matching needs at least one feature, each in one group")
        if self.weights and set(self.weights) != set(self.feature_groups):
            raise ValueError("weights must be given for all feature groups or for none")
        if self.weights and min(self.weights.values()) <= 0:
            raise ValueError("weights must be positive; leave a group out to ignore it")
        if self.neighbours < 1 or self.slack < 0:
            raise ValueError(
                "neighbours must be at least 1 and slack must not be negative"
            )
        if not 0 < self.recall <= 1 or self.tolerance < 0:
            raise ValueError(
                "recall must be a share above 0, and tolerance must not be negative"
            )
        if (self.slack > 0) + (self.recall < 1) + (self.neighbours > 1) > 1:
            raise ValueError(
                "an approximate search goes by slack or by recall, and finds one neighbour"
            )

    @property
    def features(self) -> list[str]:
        return [feature for group in self.feature_groups.values() for feature in group]

    @property
    def feature_weights(self) -> list[Fraction]:
        """Per-feature weights, as exact fractions so that rounding cannot break distance ties."""
        return [
            (
                Fraction(str(self.weights[name])) / len(group)
                if self.weights
                else Fraction(1)
            )
            for name, group in self.feature_groups.items()
            for _ in group
        ]


@dataclass(frozen=True)
class Settings:
    """Settings that vary by environment, banner and matching profile."""

    sources: Mapping[str, str]
    tables: Mapping[str, str]
    divisions: Sequence[int]
    advertiser: str
    table_prefix: str
    attribution_hours: int
    uniform_features: bool
    matching: MatchSettings
    matching_profiles: Mapping[str, MatchSettings]
    banners: Mapping[str, Mapping[str, object]]
    group_matching: str
    stored_spend: bool
    buckets: int
    tracked_sources: Sequence[str]

    def __post_init__(self) -> None:
        _get_option(
            dict.fromkeys(GROUP_MATCHING_MODES), self.group_matching, "group matching"
        )
        for name in self.tracked_sources:
            _get_option(self.sources, name, "tracked source")

    def for_banner(self, banner: str) -> Settings:
        """Return a copy with the given banner's divisions, advertiser and table names."""
        return replace(self, **_get_option(self.banners, banner, "banner"))


def load_settings(
    environment: str = "dev",
    *,
    banner: str = "supermarket",
    matching: str = "standard",
    config_dir: str | None = None,
) -> Settings:
    """Load the settings for a banner; `config_dir` is a directory with a custom `<environment>.json`."""
    if environment not in ENVIRONMENTS:
        raise ValueError(
            f"unknown environment {environment!r}; choose from {ENVIRONMENTS}"
        )
    package_dir = files(__name__)
    env_file = (Path(config_dir) if config_dir else package_dir) / f"{environment}.json"
    config = _merge_config(
        json.loads((package_dir / "common.json").read_text(encoding="utf-8")),
        json.loads(env_file.read_text(encoding="utf-8")),
    )
    profiles = {
        name: MatchSettings(**profile) for name, profile in config["matching"].items()
    }
    return Settings(
        sources=config["sources"],
        tables=config["tables"],
        attribution_hours=config["attribution_hours"],
        uniform_features=config["uniform_features"],
        matching=_get_option(profiles, matching, "matching profile"),
        matching_profiles=profiles,
        banners=config["banners"],
        group_matching=config["group_matching"],
        stored_spend=config["stored_spend"],
        buckets=config["buckets"],
        tracked_sources=config["tracked_sources"],
        **_get_option(config["banners"], banner, "banner"),
    )


def _merge_config(base: dict, overrides: dict) -> dict:
    merged = dict(base)
    for key, value in overrides.items():
        is_nested = isinstance(value, dict) and isinstance(base.get(key), dict)
        merged[key] = {**base[key], **value} if is_nested else value
    return merged


def _get_option(options: dict, name: str, kind: str):
    if name not in options:
        raise ValueError(f"unknown {kind} {name!r}; choose from {tuple(options)}")
    return options[name]
