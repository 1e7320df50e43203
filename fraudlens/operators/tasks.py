"""Build task lists from an ordered log of requests that insert, patch and delete tasks.

The log is not replayed sequentially. Whether a POST succeeds depends only on its body, so task numbers
can be assigned up front. Every request then belongs to one task, and each task field is the last
value written to it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.json_values import json_boolean, json_string, with_parsed_json
from fraudlens.functions.times import utc_date
from fraudlens.operators.ordered import latest, compute_running_aggregates, running_sum

# Characters trimmed from titles: Unicode separators, tab through carriage return, and the byte order mark.
WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x{FEFF}]"

TASK_KEY = ["list_id", "task_no"]
REQUEST_ORDER = ["received_at", "request_id"]
_FIELDS = ("title", "done", "live")

TASK_SCHEMA = "list_id bigint, task_no bigint, title string, done boolean"
LIST_SCHEMA = "list_id bigint, next_task_no bigint, last_received_at timestamp"
CHANGELOG_SCHEMA = """
    received_at timestamp, request_id bigint, list_id bigint, task_no bigint, http_method string, is_void boolean,
    has_bad_field boolean, new_title string, new_done boolean, new_live boolean, old_title string, old_done boolean,
    old_live boolean"""


def request_sort_key() -> Column:
    """Return the key that orders requests within a list."""
    return F.struct(*REQUEST_ORDER)


def parse_requests(requests: DataFrame, atomic: bool = False) -> DataFrame:
    """Parse each distinct request into a change record: the values to set if its task is live, null if unchanged.

    A patch validates and applies the title first, so an invalid ``done`` fails the request but does
    not roll back the title. With ``atomic``, a failed patch changes nothing.
    """
    body, fields = F.col("body"), F.col("json_fields")
    treat_as_empty = (
        body.isNull() | (body == "") | (F.col("json_valid") & body.rlike(r"\A\s*+\["))
    )
    # The lookbehind avoids rescanning a long run of whitespace inside a title once per character.
    trimmed = F.regexp_replace(
        json_string(fields["title"]),
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )
    payload = F.struct(
        (fields.isNull() & ~treat_as_empty).alias("is_void"),
        trimmed.alias("title"),
        fields["title"].isNotNull().alias("has_title"),
        json_boolean(fields["done"]).alias("done"),
        fields["done"].isNotNull().alias("has_done"),
    )
    method = F.col("http_method")
    title_is_valid = F.coalesce(F.col("title") != "", F.lit(False))
    has_bad_title = F.col("has_title") & ~title_is_valid
    has_bad_field = has_bad_title | (F.col("has_done") & F.col("done").isNull())
    is_insert = (method == "POST") & title_is_valid
    is_patch = (method == "PUT") & ~(has_bad_field if atomic else has_bad_title)
    is_delete = (method == "DELETE") & ~F.col("is_void")
    return (
        with_parsed_json(requests.distinct(), "body")
        .select(*REQUEST_ORDER, *TASK_KEY, method, F.inline(F.array(payload)))
        .select(
            *REQUEST_ORDER,
            "list_id",
            F.when(method != "POST", F.col("task_no")).alias("task_no"),
            method,
            "is_void",
            has_bad_field.alias("has_bad_field"),
            F.when(is_insert | is_patch, F.col("title")).alias("new_title"),
            F.when(is_insert, False).when(is_patch, F.col("done")).alias("new_done"),
            F.when(is_insert, True).when(is_delete, False).alias("new_live"),
        )
    )


def assign_task_numbers(
    changes: DataFrame, lists: DataFrame | None = None
) -> DataFrame:
    """Assign each insert its list's next ``task_no``, continuing from the counters in ``lists`` if provided.

    Each counter seeds the running sum as a row that sorts first, which avoids a join on ``list_id``.
    """
    increments = changes.withColumn("numbers_used", F.col("new_live").cast("bigint"))
    if lists is not None:
        counters = lists.select(
            "list_id", (F.col("next_task_no") - 1).alias("numbers_used")
        )
        increments = increments.unionByName(counters, allowMissingColumns=True)
    return (
        compute_running_aggregates(
            increments,
            ["list_id"],
            REQUEST_ORDER,
            last_number=running_sum(F.col("numbers_used")),
        )
        .filter(F.col("request_id").isNotNull())
        .withColumn(
            "task_no",
            F.when(F.col("new_live"), F.col("last_number")).otherwise(F.col("task_no")),
        )
        .select(*changes.columns)
    )


def _prepend_stored_tasks(
    numbered_changes: DataFrame, tasks: DataFrame | None
) -> DataFrame:
    """Union the changes with the stored tasks, represented as inserts with null request fields so they sort first."""
    if tasks is None:
        return numbered_changes
    stored = tasks.withColumnsRenamed(
        {"title": "new_title", "done": "new_done"}
    ).withColumn("new_live", F.lit(True))
    return numbered_changes.unionByName(stored, allowMissingColumns=True)


def build_changelog(
    numbered_changes: DataFrame, tasks: DataFrame | None = None
) -> DataFrame:
    """Build the changelog by adding the task's previous state to each change, with ``tasks`` as the initial state."""
    old_value_aggs = {
        f"old_{field}": latest(F.col(f"new_{field}")).before_row() for field in _FIELDS
    }
    changelog = compute_running_aggregates(
        _prepend_stored_tasks(numbered_changes, tasks),
        TASK_KEY,
        REQUEST_ORDER,
        **old_value_aggs,
    )
    return changelog.filter(F.col("request_id").isNotNull())


def _value_after_change(field: str) -> Column:
    """Return a field's value after a change. An insert overwrites any patch received before the task existed."""
    return F.coalesce(f"new_{field}", f"old_{field}").alias(field)


def states_before(changelog: DataFrame) -> DataFrame:
    """Return the initial state of each task in the changelog, including its ``live`` flag."""
    before = F.min_by(
        F.struct(*[F.col(f"old_{field}").alias(field) for field in _FIELDS]),
        request_sort_key(),
    )
    return (
        changelog.dropna(subset="task_no")
        .groupBy(*TASK_KEY)
        .agg(before.alias("before"))
        .select(*TASK_KEY, "before.*")
    )


def states_after(changelog: DataFrame, restored: DataFrame | None = None) -> DataFrame:
    """Return the final state, ``live`` or not, of each task modified by the changelog or ``restored`` before it."""
    applied_changes = changelog.filter(F.col("old_live") | F.col("new_live")).dropna(
        "all", subset=[f"new_{f}" for f in _FIELDS]
    )
    states = applied_changes.select(
        *TASK_KEY, *REQUEST_ORDER, *map(_value_after_change, _FIELDS)
    )
    if restored is not None:
        states = states.unionByName(restored, allowMissingColumns=True)
    final_state = F.max_by(F.struct(*_FIELDS), request_sort_key()).alias("last")
    return states.groupBy(*TASK_KEY).agg(final_state).select(*TASK_KEY, "last.*")


def _adjust_list_counters(
    lists: DataFrame, changelog: DataFrame, sign: int
) -> DataFrame:
    requests = changelog.select(
        "list_id", "new_live", F.col("received_at").alias("last_received_at")
    )
    counter = F.coalesce(F.max("next_task_no"), F.lit(1)) + sign * F.count_if(
        "new_live"
    )
    by_list = lists.unionByName(requests, allowMissingColumns=True).groupBy("list_id")
    return by_list.agg(
        counter.alias("next_task_no"),
        F.max("last_received_at").alias("last_received_at"),
    )


def advance_list_counters(lists: DataFrame, changelog: DataFrame) -> DataFrame:
    """Return the list counters after applying the changelog."""
    return _adjust_list_counters(lists, changelog, 1)


def roll_back_list_counters(lists: DataFrame, reverted_changes: DataFrame) -> DataFrame:
    """Return the list counters after rolling back the given tail of the changelog."""
    return _adjust_list_counters(lists, reverted_changes, -1)


def find_replay_points(changes: DataFrame, lists: DataFrame) -> DataFrame:
    """Find the lists with late-arriving changes and the timestamp (``since``) to replay each one from."""
    earliest = changes.groupBy("list_id").agg(F.min("received_at").alias("since"))
    return (
        earliest.join(lists, "list_id")
        .filter(F.col("since") <= F.col("last_received_at"))
        .select("list_id", "since")
    )


def to_unnumbered_changes(changelog: DataFrame) -> DataFrame:
    """Convert the changelog back to change records by removing assigned task numbers and previous state."""
    unnumbered = changelog.withColumn(
        "task_no", F.when(F.col("new_live"), None).otherwise(F.col("task_no"))
    )
    return unnumbered.drop(*[f"old_{field}" for field in _FIELDS])


def request_outcomes(changelog: DataFrame) -> DataFrame:
    """Return each request's HTTP status and the state of its task immediately afterwards."""
    method = F.col("http_method")
    was_live = F.coalesce("old_live", F.lit(False))
    status = (
        F.when(F.col("is_void"), 400)
        .when(method == "POST", F.when(F.col("new_live"), 201).otherwise(400))
        .when(~was_live | ~method.isin("GET", "PUT", "DELETE"), 404)
        .when(method == "DELETE", 204)
        .when((method == "PUT") & F.col("has_bad_field"), 400)
        .otherwise(200)
    )
    task_cols = [
        F.when(_value_after_change("live"), _value_after_change(field)).alias(field)
        for field in ("title", "done")
    ]
    return changelog.select(
        "request_id", "list_id", status.alias("status_code"), "task_no", *task_cols
    )


def daily_totals(changelog: DataFrame) -> DataFrame:
    """Compute insert counts, delete counts and end-of-day totals for each list and UTC date with requests."""
    was_live = F.col("old_live")
    net_completed = F.count_if(
        _value_after_change("live") & _value_after_change("done")
    ) - F.count_if(was_live & F.col("old_done"))
    cumulative_window = Window.partitionBy("list_id").orderBy("merge_date")
    return (
        changelog.groupBy("list_id", utc_date(F.col("received_at")).alias("merge_date"))
        .agg(
            F.count_if("new_live").alias("inserted"),
            F.count_if(was_live & ~F.col("new_live")).alias("deleted"),
            net_completed.alias("finished"),
        )
        .withColumn(
            "live_tasks",
            F.sum(F.col("inserted") - F.col("deleted")).over(cumulative_window),
        )
        .withColumn("done_tasks", F.sum("finished").over(cumulative_window))
        .withColumn("next_task_no", F.sum("inserted").over(cumulative_window) + 1)
        .drop("finished")
    )
