"""Statistics on binned counts, and severity bands for dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds at which a dashboard panel turns yellow and red.
PSI_THRESHOLDS = (0.1, 0.25)
ERROR_PERCENT_THRESHOLDS = (1, 5)

# Lower bound on bin shares, so an empty bin contributes a large term instead of an undefined logarithm.
SHARE_FLOOR = 1e-4


def population_stability_index(
    counts: Column, total: Column, expected_shares: Column
) -> Column:
    """Compute the Population Stability Index of an array of bin counts against the expected shares; null if empty."""

    def psi_term(count: Column, share: Column) -> Column:
        observed = F.greatest(F.try_divide(count, total), F.lit(SHARE_FLOOR))
        expected = F.greatest(share, F.lit(SHARE_FLOOR))
        return (observed - expected) * F.log(observed / expected)

    terms = F.zip_with(counts, expected_shares, psi_term)
    return F.when(total > 0, F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x))


def severity_band(value: Column, thresholds: tuple[float, float]) -> Column:
    """Classify a value as ``green``, ``yellow`` or ``red``. Thresholds are inclusive lower bounds; null stays null."""
    yellow, red = thresholds
    return (
        F.when(value >= red, "red")
        .when(value >= yellow, "yellow")
        .when(value < yellow, "green")
    )
