"""Recommender configuration: labels, weights and options."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Relevance levels: the article mentions the client, only its sector, or neither.
CLIENT = "Cliente"
SECTOR = "Sector"
UNRELATED = "No_aplica"

# Labels for an article with no topic, a relevant link to such an article, and an unrelated link.
NO_TOPIC = "Ninguna"
OTHER = "Otra"
DISCARDED = "Descartable"


@dataclass(frozen=True)
class Topic:
    """A news category and its column names in the stage tables.

    `key` is the topic's name in the lexicon and `label` its name in the deliverables. Ties in
    intensity go to the topic with the lower `tie_order`. The flag and intensity column names end
    in `key` unless a suffix is given.
    """

    key: str
    label: str
    weight: float
    tie_order: int
    flag_suffix: str | None = None
    intensity_suffix: str | None = None

    @property
    def title_count(self) -> str:
        return f"count_{self.key}_tittle"

    @property
    def body_count(self) -> str:
        return f"count_{self.key}_text"

    @property
    def flag(self) -> str:
        return f"term_{self.flag_suffix or self.key}"

    @property
    def intensity(self) -> str:
        return f"ind_{self.intensity_suffix or self.key}"

    @property
    def percentile(self) -> str:
        return f"rank_{self.intensity}"


# The standard categories in column order: lexicon key, label, score weight, tie order.
TOPICS = (
    Topic(
        "macroeconomicas", "Macroeconomia", 2.0, 2, "macroeconomicos", "macroeconomico"
    ),
    Topic("sostenibilidad", "Sostenibilidad", 1.8, 1),
    Topic("innovacion", "Innovacion", 1.7, 3),
    Topic("regulaciones", "Regulaciones", 1.6, 4),
    Topic("alianzas", "Alianzas", 1.4, 5),
    Topic("reputacion", "Reputacion", 1.2, 6),
)


@dataclass(frozen=True)
class Settings:
    """The parameters that, together with the input tables, determine a run's output.

    as_of: reference date for computing article age.
    team: tag written into both deliverables.
    title_weight: weight of a title match relative to a body match.
    client_weight, sector_weight: score weights of the two relevance levels.
    other_weight: score weight of a relevant article without a topic.
    plurals: allow lexicon terms to match with a plural suffix.
    names_as_patterns: treat names and sector descriptions as regular expressions.
    null_text: fill value for a missing title or body.
    """

    as_of: date = field(default_factory=date.today)
    team: str = "equipo_demo"
    topics: tuple[Topic, ...] = TOPICS
    title_weight: int = 3
    client_weight: float = 2.0
    sector_weight: float = 1.0
    other_weight: float = 0.5
    plurals: bool = True
    names_as_patterns: bool = False
    null_text: str = ""

    @property
    def categories(self) -> list[str]:
        """The categories that a relevant link can have."""
        return [*(topic.label for topic in self.topics), OTHER]
