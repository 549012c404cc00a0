"""Column names and fixed rules of the call table.

The call table has 16 features and the target ``y``; the order below is the
contract order used by raw exports, model inputs and reports.
"""

from __future__ import annotations

# The 17 contract columns in file order: 16 features followed by the target.
FEATURES = [
    "age", "job", "marital", "education", "default", "balance", "housing",
    "loan", "contact", "day", "month", "duration", "campaign", "pdays",
    "previous", "poutcome",
]
TARGET = "y"
CONTRACT_COLUMNS = FEATURES + [TARGET]

# Integer features, in contract order.
INTEGER_FEATURES = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
# String features (target excluded), in contract order.
STRING_FEATURES = [
    "job", "marital", "education", "default", "housing", "loan", "contact",
    "month", "poutcome",
]

# Keys of the loaded call table.
CONTACT_ID = "contact_id"
LOADED_TS = "loaded_ts"
CONTACT_TS = "contact_ts"

# Class values of the target; "yes" is the positive class.
POSITIVE = "yes"
NEGATIVE = "no"

# Per-record rules the scoring service applies before predicting:
# field -> (inclusive lower bound, inclusive upper bound or None).
SCORING_BOUNDS = {
    "age": (18, 100),
    "day": (1, 31),
    "duration": (0, None),
    "campaign": (1, None),
    "pdays": (-1, None),
    "previous": (0, None),
}

# Confidence tiers on P(yes): at or above 0.7 High, at or above 0.5 Medium.
HIGH_TIER = 0.7
MEDIUM_TIER = 0.5

# Quality floors a model must clear to be published.
MIN_F1 = 0.30
MIN_ROC_AUC = 0.70

# Expected size of the call table, inclusive.
MIN_ROWS = 1_000
MAX_ROWS = 50_000

# Calls before this instant form the drift baseline.
BASELINE_END = "2024-01-01 00:00:00"

SEED = 42
