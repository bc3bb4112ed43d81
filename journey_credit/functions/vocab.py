"""Fixed vocabularies of the attribution domain."""

# The eight known marketing channels, in reporting order.
CHANNELS = (
    "Paid Search",
    "Organic Search",
    "Paid Social",
    "Organic Social",
    "Email",
    "Display",
    "Referral",
    "Direct",
)

# Device classes.
DEVICES = ("Mobile", "Desktop", "Tablet")

# The built-in attribution models, in model order (used for every model sort).
MODEL_ORDER = ("First Touch", "Last Touch", "Linear", "Time Decay", "Position Based")

# Snake-case column names of the models in the channel-by-model comparison table.
MODEL_COLUMNS = {
    "First Touch": "first_touch",
    "Last Touch": "last_touch",
    "Linear": "linear",
    "Time Decay": "time_decay",
    "Position Based": "position_based",
}

# Channel effectiveness used by the fixed conversion-propensity score.
CHANNEL_EFFECTIVENESS = {
    "Paid Search": 0.35,
    "Organic Search": 0.28,
    "Paid Social": 0.20,
    "Organic Social": 0.12,
    "Email": 0.38,
    "Display": 0.10,
    "Referral": 0.32,
    "Direct": 0.40,
}

# Texts that mean "missing" once trimmed.
NULL_TOKENS = ("NA", "N/A", "NULL", "NaN", "None", "null")

# Default half-life, in days, of the time-decay model.
DEFAULT_HALF_LIFE_DAYS = 7.0
