"""Whole jobs: author profiles and their variants, and the job runner."""

from bylines.plans.profiles import (
    PROFILE_METRICS,
    PROFILE_SCHEMA,
    author_profiles,
    choose_metrics,
    merge_profile_cells,
    profile_cells,
    profiles_from_parts,
    summarize_cells,
)

__all__ = [
    "PROFILE_METRICS",
    "PROFILE_SCHEMA",
    "author_profiles",
    "choose_metrics",
    "merge_profile_cells",
    "profile_cells",
    "profiles_from_parts",
    "summarize_cells",
]
