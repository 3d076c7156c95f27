"""Deduplication and ``on_failure`` retry policies for queued requests.

'retry' allows a fixed number of attempts and 'requeue' is unlimited. Any other value allows one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

# The initial attempt plus three retries.
MAX_ATTEMPTS = 4


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Requests redelivered by the queue are always identical."""
    return requests_df.dropDuplicates(["request_id"])


def attempts_allowed() -> Column:
    """Return the maximum number of attempts under the request's policy; null if unlimited."""
    policy = col("on_failure")
    return when(policy == "retry", MAX_ATTEMPTS).when(~policy.eqNullSafe("requeue"), 1)


def state_after_failures(attempts: Column) -> Column:
    """Return 'retry' while attempts remain, then 'dead' under the retry policy, else 'dropped'."""
    terminal_state = when(col("on_failure") == "retry", "dead").otherwise("dropped")
    return when(attempts >= attempts_allowed(), terminal_state).otherwise("retry")
