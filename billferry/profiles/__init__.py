"""Source profiles. A profile is a function that flattens the tables of one source schema into records.

Profiles in :mod:`.snapshot` read the staged snapshot and are registered by function name. Profiles in :mod:`.native`
read a billing system's native tables and are registered as ``native.<name>``. Both use the same operators.
"""

from __future__ import annotations

from collections.abc import Callable

from billferry.options import Options
from billferry.profiles import native, snapshot
from billferry.records import Records
from billferry.sources import Source

Profile = Callable[[Source, Options], Records]

PROFILES: dict[str, Profile] = {
    **{profile.__name__: profile for profile in snapshot.PROFILES},
    **{f"native.{profile.__name__}": profile for profile in native.PROFILES},
}


def resolve_profile(profile: str | Profile) -> Profile:
    """Look up a built-in profile by name, or return a custom callable unchanged."""
    if callable(profile):
        return profile
    if profile not in PROFILES:
        raise ValueError(
            f"Unknown profile {profile!r}. Choose from: {', '.join(sorted(PROFILES))}."
        )
    return PROFILES[profile]
