"""Column expressions that classify gateway states and HTTP status codes."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from jobtrail.functions.text import first_non_empty

# States and HTTP status codes of the gateway protocol.
SESSION_IDLE = "idle"
SESSION_HEALTHY = ("idle", "busy", "shutting_down")
SESSION_FAILED = ("dead", "error", "killed")
SESSION_TERMINAL = ("dead", "error", "killed", "shutting_down")
STATEMENT_AVAILABLE = "available"
STATEMENT_ABORTED = ("error", "dead", "cancelling", "cancelled")
STATEMENT_TERMINAL = (STATEMENT_AVAILABLE, *STATEMENT_ABORTED)
HTTP_OK = 200
HTTP_DELETE_SUCCESS = (200, 201, 202, 204)
HTTP_MIN_ERROR_STATUS = 400
HTTP_NOT_FOUND = 404


def is_idle(state: Column) -> Column:
    """Check whether a session is idle before reuse. Case-sensitive, so 'IDLE' does not match. Never null."""
    return state.eqNullSafe(SESSION_IDLE)


def is_ready(state: Column) -> Column:
    """Check whether a new session is ready, meaning its state is idle (case-insensitive)."""
    return lower(state) == SESSION_IDLE


def is_terminal(state: Column) -> Column:
    """Check whether a session has terminated or is shutting down (case-insensitive)."""
    return lower(state).isin(*SESSION_TERMINAL)


def is_healthy(state: Column) -> Column:
    """Check whether a session has started and has not failed (case-insensitive). Never null."""
    return lower(state).isin(*SESSION_HEALTHY).eqNullSafe(True)


def has_failed(state: Column) -> Column:
    """Check whether a session terminated without a graceful shutdown (case-insensitive)."""
    return lower(state).isin(*SESSION_FAILED)


def health(state: Column) -> Column:
    """Classify a session state as ready, terminal or pending."""
    return (
        when(is_ready(state), "ready")
        .when(is_terminal(state), "terminal")
        .otherwise("pending")
    )


def get_statement_outcome(state: Column, ename: Column, evalue: Column) -> Column:
    """Classify a statement as succeeded, failed or aborted. Null until it reaches a terminal state."""
    has_error = first_non_empty(ename, evalue).isNotNull()
    completed_outcome = when(has_error, "failed").otherwise("succeeded")
    return when(state == STATEMENT_AVAILABLE, completed_outcome).when(
        state.isin(*STATEMENT_ABORTED), "aborted"
    )


def was_deleted(http_status: Column) -> Column:
    """Check whether this delete request terminated the session."""
    return http_status.isin(*HTTP_DELETE_SUCCESS)


def is_gone(http_status: Column) -> Column:
    """Check whether the session no longer exists after a delete request (deleted or not found)."""
    return http_status.isin(*HTTP_DELETE_SUCCESS, HTTP_NOT_FOUND)


def delete_outcome(http_status: Column) -> Column:
    """Classify a delete response as deleted, not_found or failed."""
    return (
        when(was_deleted(http_status), "deleted")
        .when(http_status == HTTP_NOT_FOUND, "not_found")
        .otherwise("failed")
    )


def is_request_failed(http_status: Column) -> Column:
    """Check for a missing response or any error status, either of which makes a client abort. Never null."""
    return http_status.isNull() | (http_status >= HTTP_MIN_ERROR_STATUS)


def is_gateway_error(http_status: Column) -> Column:
    """Check whether a request failed at the gateway, excluding 404 Not Found. Never null."""
    return is_request_failed(http_status) & ~http_status.eqNullSafe(HTTP_NOT_FOUND)
