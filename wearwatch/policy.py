"""Fleet maintenance and modelling parameters, used as defaults by the operators."""

from fractions import Fraction

# A reading is labelled as near failure when its unit has at most this many cycles left.
FAILURE_HORIZON = 30

# Remaining useful life forecasts are capped at this many cycles; wear is not detectable earlier.
FORECAST_HORIZON = 100

# Number of readings in the trailing window of a rolling feature.
ROLLING_WINDOW = 20

# A sensor whose sample variance is below this carries no signal.
MIN_VARIANCE = 1e-5

# Sensors that engineers monitor over a unit's life, most informative first.
MONITORED_SENSORS = ("s11", "s4", "s14")

# Failure is predicted strictly above the decision threshold; the other two are inclusive lower bounds of risk bands.
DECISION_THRESHOLD = 0.5
CAUTION_THRESHOLD = 0.3
CRITICAL_THRESHOLD = 0.7

# Sampling parameters for model testing, validation and explanation.
SEED = 42
TEST_FRACTION = Fraction(3, 10)
VALIDATION_FRACTION = Fraction(1, 5)
NUM_FOLDS = 3
EXPLANATION_SAMPLE_SIZE = 500

# Allowed cycle range for a what-if request, and the default when none is given.
SCENARIO_CYCLE_RANGE = (1, 400)
DEFAULT_SCENARIO_CYCLE = 150

# Values equal to this many decimal places rank as ties, so floating-point error never determines the order.
RANK_DECIMALS = 9
