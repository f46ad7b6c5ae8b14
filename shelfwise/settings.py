"""Job configuration and default values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any


@dataclass(frozen=True)
class CleaningSettings:
    """Review filtering, sampling and output settings. By default every valid review is kept."""

    min_text_length: int = 5
    sample_fraction: float = 1.0
    seed: int = 42
    max_rows: int = 0
    output_files: int = 0


@dataclass(frozen=True)
class SplitSettings:
    """Test and validation fractions for the split stratified by sentiment label."""

    test_share: float = 0.15
    validation_share: float = 0.15
    seed: int = 42

    def __post_init__(self) -> None:
        fractions = (self.test_share, self.validation_share)
        if min(fractions) < 0 or sum(fractions) >= 1:
            raise ValueError(
                f"Held-out shares must leave room for a train set: {fractions}"
            )


@dataclass(frozen=True)
class FeatureProfile:
    """TF-IDF vocabulary settings: size limit, document frequency bounds and use of bigrams."""

    name: str
    max_terms: int
    min_docs: int
    max_doc_share: float
    word_pairs: bool


PRIMARY_FEATURES = FeatureProfile("primary", 12_000, 2, 0.95, word_pairs=True)
SENTIMENT_PROFILES = (
    PRIMARY_FEATURES,
    FeatureProfile("fallback_1", 8_000, 3, 0.95, word_pairs=False),
    FeatureProfile("fallback_2", 5_000, 5, 0.95, word_pairs=False),
)
CONTENT_FEATURES = FeatureProfile("item_content", 15_000, 2, 1.0, word_pairs=True)


@dataclass(frozen=True)
class RecommenderSettings:
    """Filtering, factorisation, blending and evaluation settings for the hybrid recommender."""

    min_user_reviews: int = 3
    min_item_reviews: int = 3
    min_interactions: int = 2_000
    test_share: float = 0.2
    seed: int = 42
    latent_factors: int = 20
    pool_size: int = 1_000
    list_size: int = 10
    collaborative_weight: float = 0.5
    sentiment_weight: float = 0.3
    popularity_weight: float = 0.2
    liked_rating: float = 4.0
    cutoffs: tuple[int, ...] = (5, 10)
    content_features: FeatureProfile = CONTENT_FEATURES


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a pipeline run."""

    cleaning: CleaningSettings = CleaningSettings()
    split: SplitSettings = SplitSettings()
    features: FeatureProfile = PRIMARY_FEATURES
    recommender: RecommenderSettings = RecommenderSettings()
    experiment_id: int = 0


def with_overrides(settings: Any, overrides: Mapping[str, Any]) -> Any:
    """Return a copy of `settings` with nested overrides applied, e.g. from a parsed JSON file."""
    unknown_keys = set(overrides) - {field.name for field in fields(settings)}
    if unknown_keys:
        raise ValueError(
            f"Unknown {type(settings).__name__} keys: {sorted(unknown_keys)}"
        )
    changes = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        if is_dataclass(current):
            value = with_overrides(current, value)
        changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(settings, **changes)
