"""Words used by the anomaly reports: feature nouns and deviation intensities."""

from __future__ import annotations

# Noun for a feature, by the first keyword found in its lower-cased name.
# Order matters: "weight" is tested before "time", and so on.
FEATURE_NOUNS = (
    (("weight",), "weight"),
    (("time", "duration"), "time"),
    (("count", "quantity"), "count"),
    (("temperature", "temp"), "temperature"),
    (("pressure",), "pressure"),
    (("rate",), "rate"),
)
DEFAULT_NOUN = "value"

# Deviation (percent beyond the bound) above which a label is "very ...",
# and above which it is plain rather than "slightly ...".
VERY_ABOVE = 80.0
PLAIN_ABOVE = 10.0


def feature_noun(feature: str) -> str:
    """``weight``, ``time``, ``count``, ``temperature``, ``pressure``, ``rate`` or ``value``."""
    name = feature.lower()
    for words, noun in FEATURE_NOUNS:
        if any(w in name for w in words):
            return noun
    return DEFAULT_NOUN
