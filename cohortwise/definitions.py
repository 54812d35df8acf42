"""Clinical definitions shared by all jobs: metrics, diseases, the risk score and age bands."""

from collections.abc import Iterable, Mapping, Sequence

Codes = Mapping[str, str]
Keywords = Mapping[str, Sequence[str]]

# Maps the LOINC code of each tracked metric to its cohort column name.
METRIC_CODES: Codes = {
    "39156-5": "bmi",
    "8480-6": "systolic_bp",
    "8462-4": "diastolic_bp",
    "4548-4": "hba1c",
    "2339-0": "glucose",
}
METRICS = tuple(METRIC_CODES.values())

# Maps each disease flag to the lowercase keywords that set it when found in a diagnosis label.
DISEASE_KEYWORDS: Keywords = {
    "diabetes": ("diabetes",),
    "hypertension": ("hypertension",),
}
DISEASES = tuple(DISEASE_KEYWORDS)

# Maps each disease to its marker metric and the inclusive threshold that suggests the disease.
DISEASE_MARKERS = {
    "diabetes": ("hba1c", 6.5),
    "hypertension": ("systolic_bp", 140.0),
}

# Risk score: (inclusive lower bound, points) for each measured input, and points for each diagnosis.
SCORE_THRESHOLDS = {
    "age": ((40, 1), (55, 2), (70, 3)),
    "bmi": ((25, 1), (30, 2), (35, 3)),
    "systolic_bp": ((130, 1), (140, 2), (160, 3)),
    "hba1c": ((5.7, 1), (6.5, 3)),
}
DIAGNOSIS_POINTS = {"diabetes": 2, "hypertension": 2}
MAX_RISK_SCORE = sum(
    thresholds[-1][1] for thresholds in SCORE_THRESHOLDS.values()
) + sum(DIAGNOSIS_POINTS.values())
SCORED_METRICS = tuple(name for name in SCORE_THRESHOLDS if name in METRICS)

# Maps the report label of each risk category (low, moderate, high) to its maximum score.
CATEGORY_UPPER_BOUNDS = {"faible": 3, "modéré": 7, "élevé": 100}
RISK_CATEGORIES = tuple(CATEGORY_UPPER_BOUNDS)
HIGH_RISK = "élevé"

# Age band labels and their bin edges.
AGE_BANDS = ("18-29", "30-44", "45-59", "60-74", "75+")
AGE_BAND_EDGES = (18, 30, 45, 60, 75, 120)

# Values outside these inclusive ranges are treated as recording errors. Only the models and the
# cleaning steps apply the ranges; the cohort and its reports keep every value.
PLAUSIBLE_RANGES = {
    "age": (0, 120),
    "bmi": (10, 80),
    "systolic_bp": (60, 260),
    "diastolic_bp": (30, 160),
    "hba1c": (3, 20),
    "glucose": (40, 400),
}
ADULT_AGE = 18


def get_metric_codes(metrics: Iterable[str]) -> Codes:
    """Return the subset of ``METRIC_CODES`` for the given metrics."""
    requested_metrics = set(metrics)
    return {
        code: metric
        for code, metric in METRIC_CODES.items()
        if metric in requested_metrics
    }
