"""Column expressions shared by the operators."""

from nextbasket.functions.hashing import seeded_hash_int, seeded_unit_hash
from nextbasket.functions.ranking_keys import rank_key, ratio

__all__ = [
    "seeded_hash_int", "seeded_unit_hash", "rank_key", "ratio",
    
]
