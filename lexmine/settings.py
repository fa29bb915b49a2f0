"""Thresholds and presets for word discovery."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Word discovery thresholds.

    Attributes:
        max_len: Maximum word length, in characters.
        min_count: Minimum frequency of a word within a shard.
        min_cohesion: Minimum ratio of a word's observed frequency to the frequency expected if
            its parts were independent. Must hold for every two-way split of the word.
        min_freedom: Exclusive lower bound on both left and right branching entropy (in nats),
            i.e. the entropy of the characters preceding and following a word.
        shard_bytes: Raw size of the shards that sharded discovery evaluates independently. This is a
            statistical parameter, not a performance setting: changing it changes the lexicon.
    """

    max_len: int = 8
    min_count: int = 12
    min_cohesion: float = 60
    min_freedom: float = 1.5
    shard_bytes: int = 4_444_444

    def __post_init__(self) -> None:
        for name, minimum in (("max_len", 2), ("min_count", 1), ("shard_bytes", 1)):
            if getattr(self, name) < minimum:
                raise ValueError(
                    f"{name} must be at least {minimum}, got {getattr(self, name)}"
                )


# Presets for short-record feeds, corpus previews and long-form prose, respectively.
DEFAULT = Settings()
PREVIEW = Settings(max_len=6, min_count=4, min_cohesion=40, min_freedom=1.9)
PROSE = Settings(min_count=10, min_cohesion=40, min_freedom=2.0)
