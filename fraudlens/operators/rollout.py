"""Derive each site's serving state from a log of approvals, rejections, canary deployments, promotions and rollbacks.

Each site has a stable and a canary slot per model group. Replaying the log sequentially would put a
high-volume site on a single task. Instead, each state column comes from the latest action of a given
type, computed as a running aggregate that builds on the previous state columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numbers import deterministic_uniform
from fraudlens.operators.canary import PROMOTE, ROLL_BACK
from fraudlens.operators.lookups import join_dimension
from fraudlens.operators.ordered import Running, latest, compute_running_aggregates
from fraudlens.operators.scoring import CANARY, CANARY_PERCENT, STABLE, VARIANTS
from fraudlens.operators.selection import APPROVED, REJECTED

APPROVE = "approve"
REJECT = "reject"
DEPLOY_CANARY = "deploy_canary"
ACTIONS = (APPROVE, REJECT, DEPLOY_CANARY, PROMOTE, ROLL_BACK)

SITE_KEY = ["site_id", "model_group"]
VERSION_KEY = ["model_group", "model_version"]
_ACTION_ORDER = ["acted_at", "action_id"]


def _with_site_state(actions: DataFrame, **aggregates: Running) -> DataFrame:
    return compute_running_aggregates(actions, SITE_KEY, _ACTION_ORDER, **aggregates)


def _wrap_slot(version: Column) -> Column:
    """Wrap a slot's version in a struct so that an empty slot is still non-null."""
    return F.struct(version.cast("bigint").alias("version"))


def audit_actions(actions: DataFrame, registry: DataFrame) -> DataFrame:
    """Deduplicate actions and add a ``refusal`` reason (null if applied) and the slot state ``before`` and ``after``.

    Only an approved version can become the canary. It remains the canary until it is replaced, promoted,
    rolled back or rejected. Rejecting the current stable version also clears the stable slot.
    """
    action_type = F.col("kind")
    version = F.col("model_version")
    error = (
        F.when(~F.col("action_type").isin(*ACTIONS), "unknown_action")
        .when(F.col("created_at").isNull(), "unknown_version")
        .when(F.col("created_at") > F.col("acted_at"), "version_not_made_yet")
    )
    validated = join_dimension(
        actions.distinct(), registry.select(*VERSION_KEY, "created_at"), VERSION_KEY
    )
    validated = validated.withColumns(
        {"invalid": error, "kind": F.when(error.isNull(), F.col("action_type"))}
    )

    approval = latest(F.when(action_type.isin(APPROVE, REJECT), action_type == APPROVE))
    df = compute_running_aggregates(
        validated, [*SITE_KEY, "model_version"], _ACTION_ORDER, is_approved=approval
    )
    is_deployment = F.coalesce(
        (action_type == DEPLOY_CANARY) & F.col("is_approved"), F.lit(False)
    )
    df = _with_site_state(
        df, trial=latest(F.when(is_deployment, F.struct("action_id", version)))
    )

    is_canary_version = version == F.col("trial.model_version")
    is_end_action = F.coalesce(
        action_type.isin(PROMOTE, ROLL_BACK, REJECT) & is_canary_version, F.lit(False)
    )
    df = _with_site_state(
        df,
        ended_trial=latest(
            F.when(is_end_action, F.col("trial.action_id"))
        ).before_row(),
    )
    is_active = ~F.col("ended_trial").eqNullSafe(F.col("trial.action_id"))
    ends_canary = is_active & is_end_action
    canary = F.when(is_active & ~is_end_action, F.col("trial.model_version"))
    is_promotion = ends_canary & (action_type == PROMOTE)

    df = _with_site_state(
        df,
        promoted=latest(F.when(is_promotion, version)),
        old_canary=latest(_wrap_slot(canary)).before_row(),
    )
    rejects_stable = (action_type == REJECT) & (version == F.col("promoted"))
    stable = latest(
        F.when(is_promotion, _wrap_slot(version)).when(
            rejects_stable, _wrap_slot(F.lit(None))
        )
    )
    df = _with_site_state(df, stable=stable, old_stable=stable.before_row())

    def build_slots(stable_version: Column, canary_version: Column) -> Column:
        return F.struct(
            stable_version.alias("stable_version"),
            canary_version.alias("canary_version"),
        )

    transition_error = F.when(
        (action_type == DEPLOY_CANARY) & ~is_deployment, "not_approved"
    )
    transition_error = transition_error.when(
        action_type.isin(PROMOTE, ROLL_BACK) & ~ends_canary, "not_the_canary"
    )
    return df.select(
        *actions.columns,
        F.coalesce("invalid", transition_error).alias("refusal"),
        build_slots(F.col("old_stable.version"), F.col("old_canary.version")).alias(
            "before"
        ),
        build_slots(F.col("stable.version"), canary).alias("after"),
    )


def serving_periods(
    audit: DataFrame, canary_percent: int = CANARY_PERCENT
) -> DataFrame:
    """Return the maximal intervals in which a site served the same versions, with their traffic weights.

    Actions with the same timestamp collapse to their final state. ``valid_to`` is exclusive, and null
    for the current period.
    """
    states = audit.groupBy(*SITE_KEY, F.col("acted_at").alias("valid_from")).agg(
        F.min_by("before", "action_id").alias("before"),
        F.max_by("after", "action_id").alias("after"),
    )
    changes = states.filter(F.col("before") != F.col("after")).withColumn(
        "age", -F.unix_micros("valid_from")
    )
    periods = compute_running_aggregates(
        changes, SITE_KEY, ["age"], valid_to=latest(F.col("valid_from")).before_row()
    )
    has_stable = F.col("stable_version").isNotNull()
    has_canary = F.col("canary_version").isNotNull()
    canary_weight = (
        F.when(~has_canary, 0)
        .when(has_stable, canary_percent)
        .otherwise(100)
        .cast("bigint")
    )
    return (
        periods.select(*SITE_KEY, "valid_from", "valid_to", "after.*")
        .filter(has_stable | has_canary)
        .withColumns(
            {"stable_weight": 100 - canary_weight, "canary_weight": canary_weight}
        )
    )


def approval_statuses(audit: DataFrame) -> DataFrame:
    """Return the latest approval status for each site and reviewed version."""
    reviews = audit.filter(
        F.col("refusal").isNull() & F.col("action_type").isin(APPROVE, REJECT)
    )
    status = F.when(
        F.max_by("action_type", F.struct(*_ACTION_ORDER)) == APPROVE, APPROVED
    ).otherwise(REJECTED)
    return reviews.groupBy(*SITE_KEY, "model_version").agg(
        status.alias("approval_status")
    )


def deployed_versions(periods: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each site's current deployments: one row per occupied slot, with its weight and artifact path."""

    def build_slot(variant: str) -> Column:
        version = F.col(f"{variant}_version")
        weight = F.col(f"{variant}_weight")
        return F.struct(
            F.lit(variant).alias("model_variant"),
            version.alias("model_version"),
            weight.alias("weight"),
        )

    slots = periods.filter(F.col("valid_to").isNull()).select(
        *SITE_KEY, F.inline(F.array(*map(build_slot, VARIANTS)))
    )
    return join_dimension(
        slots, registry.select(*VERSION_KEY, "artifact_path"), VERSION_KEY, how="inner"
    )


def route_requests(requests: DataFrame, periods: DataFrame) -> DataFrame:
    """As-of join distinct requests to a single site's serving periods and assign each a variant and version.

    Periods and requests are unioned and scanned in time order, because a range join would compare all
    pairs. When both slots are occupied, routing is deterministic by request ID. All four added columns
    are null if no period covers the request.
    """
    period_starts = periods.select(
        F.col("valid_from").alias("received_at"), F.struct("*").alias("period")
    )
    timeline = requests.distinct().unionByName(period_starts, allowMissingColumns=True)
    with_period = compute_running_aggregates(
        timeline, [], ["received_at", "request_id"], last_begun=latest(F.col("period"))
    )

    has_ended = F.col("last_begun.valid_to") <= F.col("received_at")
    period = F.when(has_ended, None).otherwise(F.col("last_begun"))
    draw = deterministic_uniform("variant", F.col("request_id")) * (
        period["stable_weight"] + period["canary_weight"]
    )
    is_stable = draw < period["stable_weight"]
    return with_period.filter(F.col("request_id").isNotNull()).select(
        *requests.columns,
        period["stable_version"].alias("stable_version"),
        period["canary_version"].alias("canary_version"),
        F.when(is_stable, STABLE).when(~is_stable, CANARY).alias("served_variant"),
        F.when(is_stable, period["stable_version"])
        .otherwise(period["canary_version"])
        .alias("served_version"),
    )
