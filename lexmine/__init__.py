"""Dictionary-free word discovery in unsegmented text, on Spark."""

from lexmine.operators.discovery import (
    discover_words,
    discover_words_by_group,
    discover_words_folded,
    discover_words_global,
    discover_words_recounted,
    discover_words_within_phrases,
)
from lexmine.operators.lexicon import top_words
from lexmine.operators.matching import Matcher
from lexmine.session import build_session
from lexmine.settings import DEFAULT, PREVIEW, PROSE, Settings
from lexmine.sources.lexicon_files import write_lexicon

__all__ = [
    "DEFAULT",
    "PREVIEW",
    "PROSE",
    "Matcher",
    "Settings",
    "build_session",
    "discover_words",
    "discover_words_by_group",
    "discover_words_folded",
    "discover_words_global",
    "discover_words_recounted",
    "discover_words_within_phrases",
    "top_words",
    "write_lexicon",
]
