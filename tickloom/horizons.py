"""Sliding window definitions for statistics and scores, plus lateness and staleness thresholds."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from tickloom.functions.times import MINUTE, SECOND, parse_duration


@dataclass(frozen=True)
class Horizon:
    """A window duration and the label used to name its columns, message entries and collection."""

    label: str
    duration: int
    slots: int


@dataclass(frozen=True)
class Horizons:
    """Window durations that share a slide interval, sorted shortest first.

    Time is divided into slots of one slide interval. Every window ends on a slot boundary and
    covers ``[end - duration, end)``, so windows with the same end time are nested.
    """

    slide: int
    members: tuple[Horizon, ...]

    @classmethod
    def parse(cls, specs: Iterable[str], slide: str) -> "Horizons":
        """Parse horizon specs such as ``5m``, or ``fast=5m`` for a custom label."""
        slide_micros = parse_duration(slide)
        if slide_micros == 0:
            raise ValueError("the slide must be longer than zero")
        members = []
        for spec in specs:
            label, _, duration_str = spec.rpartition("=")
            duration = parse_duration(duration_str)
            if duration == 0 or duration % slide_micros:
                raise ValueError(
                    f"horizon {spec} is not a positive multiple of the slide {slide}"
                )
            if not re.fullmatch(r"\w*", label, re.ASCII):
                raise ValueError(
                    f"label {label!r} may hold only letters, digits and underscores"
                )
            members.append(
                Horizon(label or duration_str, duration, duration // slide_micros)
            )
        if not members or len({member.label.lower() for member in members}) < len(
            members
        ):
            raise ValueError("give at least one horizon, and no label twice")
        return cls(
            slide_micros, tuple(sorted(members, key=lambda member: member.duration))
        )

    def __iter__(self) -> Iterator[Horizon]:
        return iter(self.members)

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(member.label for member in self.members)

    @property
    def shortest(self) -> Horizon:
        return self.members[0]

    @property
    def longest(self) -> Horizon:
        return self.members[-1]


# Horizons and slide interval of the published statistics and scores.
STANDARD_LABELS = ("30s", "1m", "5m", "15m", "30m", "1h")
STANDARD_SLIDE = "10s"
STANDARD = Horizons.parse(STANDARD_LABELS, STANDARD_SLIDE)

# Allowed lateness for windowed tick aggregations and for the join of ticks with statistics.
TICK_LATENESS = 10 * SECOND
JOIN_LATENESS = 2 * MINUTE
# A longer gap in a symbol's ticks counts as an outage and makes its last price stale.
MAX_SILENCE = 30 * SECOND
