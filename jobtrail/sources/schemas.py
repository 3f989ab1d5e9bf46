"""Declared schemas of the recorded tables and their JSON payloads. All timestamps are UTC."""

TABLE_SCHEMAS = {
    # One row per saved version of a workspace's configuration. Null means that the key is absent.
    "job_configs": """
        config_id bigint, workspace string, saved_at timestamp_ntz,
        endpoint string, auth_method string, username string, has_password boolean,
        master string, deploy_mode string, queue string, dynamic_allocation boolean,
        executor_instances int, executor_cores int, executor_memory string, driver_memory string,
        extra_conf array<struct<conf_key string, conf_value string>>,
        reuse_session boolean, other_keys array<string>""",
    # One row per client command invocation: run, logs, list or clean.
    "client_runs": """
        run_id bigint, workspace string, config_id bigint, command string, started_at timestamp_ntz,
        explicit_id bigint, forced_id bigint, saved_text string, saved_text_alt string""",
    # One row per session, holding its latest snapshot.
    "sessions": """
        session_id bigint, state string, kind string, app_id string,
        app_info struct<application_id string, driver_log_url string>,
        owner_name string, proxy_user string, proxy_user_name string,
        config_id bigint, created_at timestamp_ntz, seen_at timestamp_ntz""",
    # One row per "list sessions" response. Rows with the same page_id are duplicates.
    "session_pages": """
        page_id bigint, run_id bigint, gateway string, fetched_at timestamp_ntz,
        http_status int, payload string""",
    # One row per session poll, in phase wait, attach or debug. Rows with the same (session_id, seq) are duplicates.
    "session_polls": """
        session_id bigint, seq bigint, run_id bigint, phase string,
        ts timestamp_ntz, received_at timestamp_ntz, http_status int, state string""",
    # One row per submitted script; a run submits at most one.
    "statements": """
        run_id bigint, session_id bigint, statement_id bigint, submitted_at timestamp_ntz,
        script_name string, code string""",
    # One row per statement poll. Rows with the same (session_id, statement_id, seq) are duplicates.
    "statement_polls": """
        session_id bigint, statement_id bigint, seq bigint,
        ts timestamp_ntz, received_at timestamp_ntz, http_status int, payload string""",
    # One row per archived log line, numbered from 0. Rows with the same (session_id, line_no) are duplicates.
    "session_logs": "session_id bigint, line_no bigint, logged_at timestamp_ntz, line string",
    # One row per "fetch log" response. Rows with the same page_id are duplicates.
    "log_pages": """
        page_id bigint, run_id bigint, session_id bigint, first_line bigint, fetched_at timestamp_ntz,
        http_status int, payload string""",
    # One row per "delete session" response. No primary key.
    "delete_responses": "run_id bigint, session_id bigint, ts timestamp_ntz, http_status int, body string",
    # Rows staged for loading into a table or view; load_id identifies the source batch. No primary key.
    "staged_rows": "load_id bigint, id bigint, txt string",
    # One row per "list sessions" response from gateways with no other records. Duplicates share a page_id.
    "crowded_pages": """
        page_id bigint, command string, gateway string, fetched_at timestamp_ntz,
        http_status int, payload string""",
}

STATEMENT_KEY = ["session_id", "statement_id"]
LINE_KEY = ["session_id", "line_no"]

SESSION_PAGE_FIELDS = """
    sessions array<struct<
        id bigint, state string, kind string, appId string, appInfo struct<applicationId string>,
        owner string, proxyUser string, proxyUserName string>>"""

LISTING_SIZE_FIELDS = "total bigint, sessions array<struct<id bigint>>"

STATEMENT_FIELDS = "state string, output struct<data struct<`text/plain` string>, ename string, evalue string>"

LOG_PAGE_FIELDS = "total bigint, log array<string>"
