"""Default business parameters. Every function that uses one accepts an argument to override it."""

TARGET_MONTH = "2011-12"
LAST_SCORED_MONTH = "2011-11"
FIRST_BACKFILL_MONTH = "2010-01"

SPEND_THRESHOLD = 300
PROFIT_MARGIN = 0.05
QUINTILES = 5
TRAILING_MONTHS = 12

FOLDS = 10
SEED = 42
ENSEMBLE_SEEDS = (42, 777, 111, 31, 17)
TREE_PATIENCE = 100
NETWORK_PATIENCE = 50
SAVE_EVERY = 10
DECISION_THRESHOLD = 0.5

MONTH_AHEAD = "month_ahead"
YEAR_OVER_YEAR = "year_over_year"
NETWORK = "network"

# The final score is the weighted sum of the square roots of the models' probabilities.
BLEND_WEIGHTS = {MONTH_AHEAD: 1.0, YEAR_OVER_YEAR: 0.5, NETWORK: 0.5}
BLEND_POWER = 0.5
MODELS = tuple(BLEND_WEIGHTS)
